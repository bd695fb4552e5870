"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import running_totals, words, written
from shelfline.session import table

WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
SHARE = 1.5  # of all words that the mix takes
MOST_COPIES = 2  # of a document


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """Words that each source contributes: one row per source with its name,
    ``source_size`` and ``target``.

    Sources, by code point with null last, get ``share`` of all words in
    proportion to their weights, but no more than ``most`` times their size;
    what one can't take goes to the others by weight. The table has one row per
    source, so its windows are small however many documents there are.

    With sources sorted by limit per unit of weight, those that reach their
    limit come first, and running sums tell where the sharing settles.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn(
        "weight",
        F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)),
    ).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("limit").over(earlier), F.lit(0)
    )
    unit = left / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    settled = weighted.withColumn("unit", unit).withColumn(
        "full", F.col("unit") * F.col("weight") >= F.col("limit")
    )
    level = F.min(F.when(~F.col("full"), F.struct("limit_rank", "unit"))).over(everything)["unit"]
    return settled.withColumn("limit_rank", F.row_number().over(by_limit)).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit").cast("double"))
        .otherwise(level * F.col("weight"))
        .alias("target"),
    )


def _offset(seed: int) -> Column:
    """One random number from 0 to 1 for each source, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 52)) / float(1 << 52)


def sample_copies(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: adds ``source_size``, ``target``
    and ``copies`` to a table with ``source`` and ``size``.

    Every document of a source expects target / source_size copies. They are
    summed up along the source, from a random offset, and a document is taken
    once for each whole number that its own share crosses. The source is walked
    in order of size, so the words taken come close to the target too.
    """
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    order = ["size", *[c for c in sizes.columns if c not in ("source", "size")]]
    ranked = running_totals(
        sizes.withColumn("_one", F.lit(1).cast("long")), ["source"], order, {"_rank": "_one"}
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    until = lambda rank: F.floor(rank * rate + _offset(seed))
    return ranked.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        *sizes.columns, "source_size", "target",
        (until(F.col("_rank") + 1) - until(F.col("_rank"))).alias("copies"),
    )


def text_words(text: str) -> Column:
    """Number of white-space separated words, none for null."""
    return F.size(words(F.col(text))).cast("long")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the words of ``documents`` takes of
    each document, repeats counted. Null and empty texts have no words."""
    docs = table(spark, tables_dir, "documents")
    sizes = written(docs.select("doc_id", "source", text_words("text").alias("size")), "words")
    return sample_copies(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
