"""The corpus jobs over whole tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm import mixing, neighbours, pieces, quality, repeats, resampling, sampling, secrets, shards, simhash, token_files, warc
from aerolag.llm.common import read_corpus
from aerolag.session import run_dir

SHARDS = 24


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and
    at most three differing bits."""
    return simhash.near_duplicates(read_corpus(spark, data_dir), words=3, distance=3)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 24, its slot there, and the shard it
    would have among 25."""
    tree, grown = shards.build_tree(SHARDS), shards.build_tree(SHARDS + 1)
    placed = shards.assign_shards(read_corpus(spark, data_dir), tree, grown)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tokenized_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and written to token files, and what reading
    them back returns."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(read_corpus(spark, data_dir), folder, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_files.read_token_files(spark, folder)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secrets.scan(read_corpus(spark, data_dir), os.environ["TOKENIZER_DIR"])


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document beside that of an edited text."""
    return sampling.fingerprint_edits(read_corpus(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    return quality.classify(read_corpus(spark, data_dir))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best piece segmentations of every document."""
    return pieces.encode_documents(read_corpus(spark, data_dir), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to enter the mixture and whether it does."""
    mixed = mixing.mix(read_corpus(spark, data_dir))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more
    that occur earlier in the corpus."""
    return repeats.remove_repeats(read_corpus(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return neighbours.near_duplicates(read_corpus(spark, data_dir, "embeddings"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth of
    the documents that is drawn by it."""
    return resampling.resample(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, and what reading them back returns."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return warc.resolve_revisits(warc.read_archives(spark, folder))
