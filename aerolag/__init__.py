"""aerolag: flight-delay analytics on Spark.

The library turns landed flight-status and weather responses into a table of
weather-enriched flights, reports delays by airport, route and weather, and
trains, versions and batch-scores delay models with Spark ML. Every job is a
DataFrame plan: the heavy work (JSON parsing, the nearest-reading lookup,
aggregation, model fitting) runs on the executors, and only fitted statistics,
vocabularies and metrics ever reach the driver.

Layout:

* ``functions``  column expressions (time parsing, codes, formatting, JSON leaves)
* ``sources``    table readers and writers (parquet tables, landing files, sinks)
* ``operators``  DataFrame -> DataFrame building blocks
* ``modeling``   feature pipeline, training, evaluation, scoring
* ``plans``      whole jobs, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the load and scoring jobs
"""

__version__ = "0.1.1"
