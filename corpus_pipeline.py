"""Prepare a training corpus: from raw documents to balanced shards.

Each stage takes what the one before it kept, and its result is written before
the next begins, so a lost executor never sends work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import written
from shelfline.llm.decontaminate import drop_contaminated
from shelfline.llm.mixing import sample_copies, text_words
from shelfline.llm.near_dedup import drop_near_duplicates
from shelfline.llm.quality import filter_quality
from shelfline.llm.sharding import SHARDS, assign_shards, text_bytes
from shelfline.session import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return filter_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the target weights of its source ask for;
    rows with the same id equally often."""
    sizes = docs.select("doc_id", "source", text_words("text").alias("size"))
    copies = sample_copies(written(sizes, "words")).filter("copies > 0")
    taken = copies.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies"))
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def shard_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in contiguous shards of near-equal bytes."""
    sizes = docs.withColumn("size", text_bytes("text"))
    return assign_shards(sizes, "size", ["doc_id"], SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_sources),
    ("shards", shard_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
