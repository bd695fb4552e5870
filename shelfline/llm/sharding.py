"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import running_totals, written
from shelfline.session import table

SHARDS = 40
ROW_BYTES = 16  # counted for each document besides its text


def assign_shards(docs: DataFrame, size: str, order: list[str], n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within it).

    The documents, in the given order, form one long run of bytes that is cut
    at ``n_shards`` equal targets; a document belongs to the shard in which its
    middle lies. So shards are contiguous and differ by a document's size at
    most. Sizes must be above zero. Nulls in the order sort first, rows that tie
    in it may follow each other in any order, and an empty table stays empty.
    """
    placed = running_totals(
        docs.withColumn("_one", F.lit(1).cast("long")), [], order, {"_start": size, "_rank": "_one"}
    )
    total = placed.agg(F.sum(size).alias("_total"))
    middle = F.col("_start") + F.col(size) / 2
    cut = placed.crossJoin(F.broadcast(total)).withColumn(
        "shard",
        F.least(F.lit(n_shards - 1), F.floor(middle / F.col("_total") * n_shards)).cast("int"),
    )
    first = cut.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return (
        cut.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("_rank") - F.col("_first"))
        .select(*docs.columns, "shard", "slot")
    )


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text, none for null, plus a fixed cost for its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, in order of their id.

    ``grown_shard`` is null: with another number of shards, the cuts move.
    """
    docs = table(spark, tables_dir, "documents")
    sizes = written(
        docs.select(
            "doc_id",
            text_bytes("text").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        ),
        "sizes",
    )
    order = ["doc_id", "text_crc32", "size"]
    return assign_shards(sizes, "size", order, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
