"""Data-quality report of the cleaning chain: how much of each source's
and category's listings the title and label grammar could read.

A falling share after a retailer changes its titles shows where the size
and pack grammar needs new words, before gaps reach the history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.cleaning import clean_listings
from shelfline.session import table


def attribute_coverage(typed: DataFrame) -> DataFrame:
    """Per source and category of cleaned listings: rows, rows with a size
    of known unit, with a pack count, with a dimension, and with a size
    whose unit did not map; plus the share of rows with a size.  One
    aggregation, combined map-side before its shuffle."""
    return typed.groupBy("source", "category").agg(
        F.count("*").alias("listings"),
        F.count("size_unit").alias("with_size"),
        F.count("pack_count").alias("with_pack"),
        F.count("dimension").alias("with_dimension"),
        F.count_if("unit_failed").alias("unit_failed"),
    ).withColumn("size_share", F.col("with_size") / F.col("listings"))


def attribute_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = table(spark, tables_dir, "raw_listings")
    return attribute_coverage(clean_listings(raw, table(spark, tables_dir, "dept_taxonomy")))
