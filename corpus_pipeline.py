"""From raw documents to encoded training text, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``; what it returns is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``, and any other columns that the table
has, whatever their names.

In every stage a null text counts as empty, an empty table gives an empty one,
and texts of any length are handled whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm import mixing, pieces, quality, secrets, simhash
from aerolag.llm.common import read_corpus
from aerolag.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Empty texts are not good;
    equal texts are judged alike."""
    weights, _ = quality.train(docs)
    return docs.filter(quality.score(F.col("text"), weights) >= quality.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Of rows that repeat both id and text one stays. Rows that repeat an id with
    another text are documents of their own. Empty texts are one group."""
    groups = simhash.near_duplicates(docs, words=3, distance=3)
    chosen = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    single, repeated = chosen.filter("rows = 1"), chosen.filter("rows > 1")
    once = docs.join(single, docs["doc_id"].eqNullSafe(single["doc_id"]), "left_semi")
    return once.union(docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"]))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars``
    counted again; a null text stays null."""
    clean = docs.withColumn("text", secrets.redact(F.col("text"), os.environ["TOKENIZER_DIR"]))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics meet their targets. Null
    sources and languages are categories of their own; repeated ids are drawn
    together; texts without words are not drawn."""
    needed = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))
    return mixing.mix(needed).filter("kept").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, best segmentation first; an empty text
    has none."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the tables between them stay in the work
    folder, so a stage that fails can start from the one before."""
    folder, docs = run_dir(spark, "pipeline"), read_corpus(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
