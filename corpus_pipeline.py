"""From raw documents to mixed and sharded training data.

Each stage takes the documents that the one before it kept, and returns a table that is
written and read again as the input of the next. ``run`` applies all stages to a folder of
tables. Rows without a ``doc_id`` take part like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontaminate, language, mixing, near_copies, sharding
from clickguard.llm.rows import with_place
from clickguard.session import materialize

SHARDS = 40
PLACE = ["_file", "_row"]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no known language; the labelled documents are the model's sample."""
    found = language.languages(docs.select(F.struct("*").alias("_doc"), "text"), language.fit(docs))
    return found.where("not rejected").select("_doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies. Rows are told apart by where they are
    stored, so different texts under one ``doc_id`` both stay."""
    _, placed = with_place(docs)
    placed = placed.withColumn("_id", F.xxhash64(*PLACE))
    groups = near_copies.near_copies(placed.select(F.col("_id").alias("doc_id"), "text"))
    return placed.join(groups.where("kept").select(F.col("doc_id").alias("_id")), "_id", "left_semi").drop("_id", *PLACE)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.benchmark_hits(docs.select(F.struct("*").alias("_doc"), "text"), benchmark)
    return found.where(F.size("items") == 0).select("_doc.*")


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents in an order that mixes the sources by their target weights."""
    _, placed = with_place(docs)
    due = mixing.mixed(placed.select("source", *PLACE)).select(*PLACE, F.col("slot").alias("_slot"), F.col("place").alias("_place"))
    return placed.join(due, PLACE).orderBy("_slot", "_place").drop(*PLACE, "_slot", "_place")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``; within a shard, slots keep the mixed order."""
    _, placed = with_place(docs)
    found = sharding.shards_of(placed.select("doc_id", *PLACE), ["doc_id", *PLACE], SHARDS, order=("_file", "_row"))
    return placed.drop("shard", "slot").join(found.drop("doc_id"), PLACE).drop(*PLACE)


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mixing", in_mixed_order),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
