"""Bring saved raw extracts into a cleaned history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import attributes as A
from shelfline.functions import text as T
from shelfline.operators.audit import quarantine_rows
from shelfline.operators.conform import map_departments, missing_to_null
from shelfline.operators.history import STAMP, load_snapshot, read_history
from shelfline.plans.cleaning import attribute_stage, key_stage
from shelfline.session import fresh_dir, parse_offset_instant, small_side, table, utc_text
from shelfline.sources.staged import EXTRACT_COLUMNS, data_lines, field, stage_lines

SOURCE = "C"  # the retailer that all saved extracts come from
LISTING = (
    "product_name", "size_label", "origin", "price_original", "price_discount", "category", "department", "ingested_at",
)
DERIVED = ("match_key", "size_value", "size_unit", "pack_count", "dimension")


def extracted_listings(lines: DataFrame, files: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The distinct cleaned listings of staged lines, each with the time at which it
    was taken: that in its line, or else the time of its file."""
    rows = data_lines(lines).filter("well_formed").select(
        "path", *[field(header).alias(name) for header, name in EXTRACT_COLUMNS],
        parse_offset_instant(field("INGESTION_DATE")).alias("taken_at"),
    ).filter("product_name is not null")
    timed = rows.join(small_side(files.select("path", "modified_at")), "path", "left")
    text = lambda name: T.trim_ws(missing_to_null(F.col(name)))
    listings = timed.select(
        F.lit(SOURCE).alias("source"),
        T.protect_size_labels(T.clean_title(F.col("product_name"), F.lit(SOURCE))).alias("product_name"),
        text("size_label").alias("size_label"), text("origin").alias("origin"),
        A.parse_price(F.col("price_original")).alias("price_original"),
        A.parse_price(F.col("price_discount")).alias("price_discount"),
        "category", F.coalesce("taken_at", "modified_at").alias("ingested_at"),
    ).distinct()
    return map_departments(listings, taxonomy)


def clean_saved_extracts(
    lines: DataFrame, files: DataFrame, taxonomy: DataFrame, history_path: str, rejected_path: str
) -> DataFrame:
    """Clean staged extracts and append to the history table at ``history_path`` the
    rows that it lacks, so running again adds nothing. Lines with a wrong number of
    fields go to ``rejected_path``. Returns the history table."""
    quarantine_rows(lines).write.parquet(rejected_path)
    listings = extracted_listings(lines, files, taxonomy)
    typed = key_stage(attribute_stage(listings.withColumn("_prot", T.fold_ascii(F.col("product_name")))))
    stamp = F.concat(utc_text(F.col("ingested_at"), lines.sparkSession), F.lit(" +0000"))
    load_snapshot(typed.select(*LISTING, *DERIVED, stamp.alias(STAMP)), history_path)
    stored = read_history(lines.sparkSession, history_path)
    return typed.select(*LISTING, *DERIVED) if stored is None else stored.select(*LISTING, *DERIVED)


def clean_saved_extracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_saved_extracts(
        stage_lines(spark, tables_dir), table(spark, tables_dir, "stage_files"), table(spark, tables_dir, "dept_taxonomy"),
        fresh_dir(spark, "extract_history"), fresh_dir(spark, "rejected_lines"),
    )
