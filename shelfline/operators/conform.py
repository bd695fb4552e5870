"""Conforming raw listings: missing values, names, control characters,
column names, per-source batches and the department lookup."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.functions.text import WS, strip_control_chars, trim_ws
from shelfline.profiles import PROFILES
from shelfline.session import small_side, table, utc_text

RAW_COLUMNS = (
    "source", "category", "product_name", "price_original", "price_discount",
    "size_label", "origin", "product_url", "run_id", "scraped_at",
)
# Raw text fields in which scrapers leave placeholders for missing values.
PLACEHOLDER_FIELDS = ("product_name", "price_original", "price_discount", "size_label", "origin")
PLACEHOLDER = rf"(?i)^{WS}*(?:none|nan)?{WS}*$"


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop rows without a product name, and source L's placeholder name '0'."""
    name = F.col("product_name")
    return df.filter(name.isNotNull() & ~((F.col("source") == "L") & (name == "0")))


def drop_unnamed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_unnamed(table(spark, tables_dir, "raw_listings"))


def missing_to_null(c: Column) -> Column:
    """Whole-cell placeholders (blank, 'None', 'nan') become NULL."""
    return F.when(c.rlike(PLACEHOLDER), F.lit(None).cast("string")).otherwise(c)


def normalize_missing(df: DataFrame, fields=PLACEHOLDER_FIELDS) -> DataFrame:
    return df.select(*[missing_to_null(F.col(c)).alias(c) if c in fields else F.col(c) for c in df.columns])


def normalize_missing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_missing(table(spark, tables_dir, "raw_listings"))


def strip_control_chars_all(df: DataFrame) -> DataFrame:
    """Scrub tabs, line breaks and their backslash spellings from every
    text column in one projection."""
    return df.select(
        *[strip_control_chars(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
          else F.col(f.name) for f in df.schema.fields]
    )


def strip_control_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_control_chars_all(table(spark, tables_dir, "raw_listings"))


def warehouse_name(name: str) -> str:
    """Upper case, '.' as '__', runs of spaces and '/' as one '_'."""
    return re.sub(r"[ /]+", "_", name.upper().replace(".", "__"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Warehouse-safe column names, every value as text (instants as UTC
    'yyyy-MM-dd HH:mm:ss').  Names that collide are an error."""
    names = [warehouse_name(c) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"column names collide after normalising: {sorted(dupes)}")
    spark = df.sparkSession
    cols = []
    for f, new in zip(df.schema.fields, names):
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() == "timestamp":
            c = utc_text(c, spark)
        cols.append(c.cast("string").alias(new))
    return df.select(*cols)


def normalize_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_columns(table(spark, tables_dir, "raw_listings"))


def source_batches(raw: DataFrame) -> list[DataFrame]:
    """Each source's rows restricted to the columns that source publishes."""
    return [
        raw.filter(F.col("source") == p.source).select(*p.raw_columns) for p in PROFILES.values()
    ]


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union by column name; columns a batch lacks are NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def union_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    batches = source_batches(table(spark, tables_dir, "raw_listings"))
    cols = ["source", "category", "product_name", "price_original", "price_discount",
            "size_label", "origin", "product_url"]
    return union_batches(*batches).select(*cols)


def category_key(c: Column) -> Column:
    return F.lower(trim_ws(c))


def department_rules(taxonomy: DataFrame) -> DataFrame:
    """(source, trimmed lower-case category) -> department, one rule each."""
    return taxonomy.groupBy("source", category_key(F.col("category")).alias("_cat_key")).agg(
        F.min("department").alias("department")
    )


def map_departments(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add ``department`` by the taxonomy rule with the same source and the
    same category once trimmed and lower-cased; no rule gives NULL.  The
    rule table is a small dimension and is broadcast when its size allows."""
    rules = small_side(department_rules(taxonomy))
    return (
        df.withColumn("_cat_key", category_key(F.col("category")))
        .join(rules, ["source", "_cat_key"], "left")
        .drop("_cat_key")
    )


def map_departments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = table(spark, tables_dir, "raw_listings").select("source", "category").distinct()
    return map_departments(pairs, table(spark, tables_dir, "dept_taxonomy")).select(
        "source", "category", "department"
    )


def own_brand(source: Column) -> Column:
    brands = F.create_map(*[F.lit(x) for p in PROFILES.values() for x in (p.source, p.own_brand)])
    return F.try_element_at(brands, source)


def is_private_label(match_key: Column, source: Column) -> Column:
    """The upper-case match key starts with the source's own brand (a bare
    prefix, no word boundary); a NULL key or another source is false."""
    brand = own_brand(source)
    return F.coalesce(brand.isNotNull() & F.startswith(match_key, brand), F.lit(False))


def flag_private_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = table(spark, tables_dir, "catalog_snapshot")
    return snap.select(
        "source", "match_key", "ingestion_date",
        is_private_label(F.col("match_key"), F.col("source")).alias("is_private_label"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
DROP_UNNAMED_SQL = """
SELECT * FROM raw_listings WHERE product_name IS NOT NULL AND NOT (source = 'L' AND product_name = '0')
"""

UNION_BATCHES_SQL = """
SELECT source, category, product_name, price_original, price_discount, size_label, origin, NULL AS product_url
FROM raw_listings WHERE source = 'C'
UNION ALL
SELECT source, category, product_name, price_original, price_discount, NULL, NULL, product_url
FROM raw_listings WHERE source = 'L'
UNION ALL
SELECT source, category, product_name, price_original, NULL, NULL, NULL, NULL
FROM raw_listings WHERE source = 'S'
"""

MAP_DEPARTMENTS_SQL = """
WITH pairs AS (SELECT DISTINCT source, category FROM raw_listings),
rules AS (SELECT source, lower(trim(category)) AS k, min(department) AS department FROM dept_taxonomy GROUP BY ALL)
SELECT p.source, p.category, r.department FROM pairs p
LEFT JOIN rules r ON r.source = p.source AND r.k = lower(trim(p.category))
"""

FLAG_PRIVATE_LABEL_SQL = """
SELECT source, match_key, ingestion_date,
  coalesce(CASE source WHEN 'C' THEN starts_with(match_key, 'NORTHMART')
                       WHEN 'L' THEN starts_with(match_key, 'PALMGROVE')
                       WHEN 'S' THEN starts_with(match_key, 'CEDARLINE') END, false) AS is_private_label
FROM catalog_snapshot
"""

NORMALIZE_COLUMNS_SQL = """
SELECT source AS SOURCE, category AS CATEGORY, product_name AS PRODUCT_NAME, price_original AS PRICE_ORIGINAL,
       price_discount AS PRICE_DISCOUNT, size_label AS SIZE_LABEL, origin AS ORIGIN, product_url AS PRODUCT_URL,
       run_id AS RUN_ID, strftime(timezone('UTC', scraped_at), '%Y-%m-%d %H:%M:%S') AS SCRAPED_AT
FROM raw_listings
"""
