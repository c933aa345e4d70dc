"""Feature pipeline, model training, evaluation and scoring on Spark ML."""
