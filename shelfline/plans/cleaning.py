"""Cleaning chains: raw listings to typed catalogue rows.

One chain serves all three sources; their differences are profile data
turned into column expressions.  The chain is a single projection over the
raw rows plus one broadcast lookup of departments, so it runs inside
generated code; only the raw rows are dealt over tasks before it.

Order of extraction (the grammar overlaps): protect 'size N' labels, take
the dimension, mask it, read sizes, mask them, read pack phrases.  For
source C a size label beats the title, separately for sizes and for packs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import attributes as A
from shelfline.functions import text as T
from shelfline.operators.conform import (
    drop_unnamed, is_private_label, map_departments, normalize_missing,
)
from shelfline.profiles import PRIVATE_LABEL_COMMENT, PROFILES
from shelfline.session import spread, table

# Listings that one task cleans, about. Files hold millions of them, and
# cleaning takes far longer than reading.
ROWS_PER_TASK = 100_000

TYPED_COLUMNS = (
    "source", "category", "department", "product_name", "match_key",
    "price_original", "price_discount", "origin", "size_label", "dimension",
    "size_text", "sizes", "size_value", "size_unit", "unit_failed", "pack_text",
    "pack_count", "is_private_label", "product_url", "run_id", "scraped_at",
)


def _is(source: str) -> Column:
    return F.col("source") == F.lit(source)


def _profile_flag(attr: str) -> Column:
    """A boolean column that is the profile attribute of each row's source."""
    out = F.lit(False)
    for p in PROFILES.values():
        if getattr(p, attr):
            out = out | _is(p.source)
    return out


def title_stage(df: DataFrame) -> DataFrame:
    """Clean, fold and protect the title: columns ``title`` and ``_prot``."""
    title = T.fold_ascii(T.clean_title(F.col("product_name"), F.col("source")))
    return df.withColumn("title", title).withColumn("_prot", T.protect_size_labels(F.col("title")))


def attribute_stage(df: DataFrame) -> DataFrame:
    """Dimension, sizes, packs and the stripped title from ``_prot`` (and
    from the size label for sources that publish one)."""
    prot = F.col("_prot")
    df = (
        df.withColumn("dimension", A.dimension(prot))
        .withColumn("_m1", A.mask_dimensions(prot))
        .withColumn("_t_frags", A.size_fragments(F.col("_m1")))
        .withColumn("_t_sizes", A.parsed_sizes(F.col("_m1")))
        .withColumn("_t_packs", A.pack_phrases(A.mask_sizes(F.col("_m1"))))
    )
    labelled = _profile_flag("has_size_label") & F.col("size_label").isNotNull()
    df = (
        df.withColumn("_l_body", F.when(labelled, A.label_size_text(F.col("size_label"))))
        .withColumn("_l_pack", F.when(labelled, A.label_pack_phrase(F.col("size_label"))))
        .withColumn("_l_frags", F.coalesce(A.size_fragments(F.col("_l_body")), F.array().cast("array<string>")))
        .withColumn("_l_sizes", A.parsed_sizes(F.col("_l_body")))
    )
    # A label wins for sizes only when it holds a size with a known unit.
    label_sizes = F.exists(A.canonical_sizes(F.col("_l_sizes")), lambda z: z["unit"] != F.lit("FAILED"))
    read = F.when(label_sizes, F.col("_l_sizes")).otherwise(F.col("_t_sizes"))
    failed = F.filter(read, lambda size: A.canonical_unit(size["unit"]) == F.lit(A.FAILED_UNIT))
    df = (
        df.withColumn("failed_units", F.transform(failed, lambda size: size["unit"]))
        .withColumn("_frags", F.when(label_sizes, F.col("_l_frags")).otherwise(F.col("_t_frags")))
        .withColumn("_canon", A.canonical_sizes(read))
        .withColumn("_packs", F.when(F.col("_l_pack").isNotNull(), F.array(F.col("_l_pack")))
                    .otherwise(F.col("_t_packs")))
    )
    kept_frags = F.filter(
        F.transform(F.col("_frags"), lambda f, i: F.when(
            F.element_at(F.col("_canon"), i + 1)["unit"] != F.lit("FAILED"), f)),
        lambda f: f.isNotNull(),
    )
    df = (
        df.withColumn("sizes", A.kept_sizes(F.col("_canon")))
        .withColumn("unit_failed", A.any_failed(F.col("_canon")))
        .withColumn("size_value", F.get(F.col("sizes"), 0)["value"])
        .withColumn("size_unit", F.get(F.col("sizes"), 0)["unit"])
        .withColumn("size_text", F.nullif(F.array_join(kept_frags, "+"), F.lit("")))
        .withColumn("pack_text", A.tidy_pack_text(F.col("_packs")))
        .withColumn("pack_count", A.pack_count(F.col("_packs")))
        .withColumn("stripped", A.strip_attributes(prot, _profile_flag("strip_dimensions")))
    )
    return df


def key_stage(df: DataFrame) -> DataFrame:
    """Match key from the stripped title, and the own-brand flag."""
    return df.withColumn("match_key", T.match_key(T.tokenize(F.col("stripped")))).withColumn(
        "is_private_label", is_private_label(F.col("match_key"), F.col("source"))
    )


def price_stage(df: DataFrame) -> DataFrame:
    has_discount = _profile_flag("has_discount")
    return df.withColumn("price_original", A.parse_price(F.col("price_original"))).withColumn(
        "price_discount", F.when(has_discount, A.parse_price(F.col("price_discount")))
    )


def clean_listings(raw: DataFrame, taxonomy: DataFrame, *extra: str) -> DataFrame:
    """Typed, cleaned listings of any mix of sources (see ``TYPED_COLUMNS``).
    ``extra`` names further columns of ``raw`` or of a stage to keep."""
    df = drop_unnamed(normalize_missing(spread(raw, ROWS_PER_TASK)))
    df = title_stage(df)
    df = attribute_stage(df)
    df = key_stage(df)
    df = price_stage(df)
    df = df.withColumn("origin", T.trim_ws(F.col("origin"))).withColumn("product_name", F.col("title"))
    df = map_departments(df, taxonomy)
    return df.select(*TYPED_COLUMNS, *extra)


def _clean_source_job(source: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        raw = table(spark, tables_dir, "raw_listings").filter(F.col("source") == source)
        return clean_listings(raw, table(spark, tables_dir, "dept_taxonomy"))

    job.__name__ = f"clean_{source}_listings_job"
    job.__doc__ = f"Cleaning chain over the raw listings of source {source}."
    return job


clean_labelled_listings_job = _clean_source_job("C")
clean_promo_listings_job = _clean_source_job("L")
clean_simple_listings_job = _clean_source_job("S")


def decimal_text(c: Column) -> Column:
    """Decimal as text without trailing fractional zeros ('500.000' -> '500')."""
    s = c.cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")


SNAPSHOT_COLUMNS = (
    "source", "product_name", "match_key", "price_original", "price_discount", "size_text",
    "size_value", "size_unit", "pack_count", "dimension", "category", "department", "comments",
)


def project_source(typed: DataFrame, *extra: str) -> DataFrame:
    """Cleaned listings in the published layout of the history table: all
    text, the sale price '0' when a source with sale prices shows none (and
    NULL for a source without them), the own-brand label in ``comments``.
    ``extra`` names further columns to keep."""
    has_discount = _profile_flag("has_discount")
    return typed.select(
        "source", "product_name", "match_key",
        F.col("price_original").cast("string").alias("price_original"),
        F.when(has_discount, F.coalesce(F.col("price_discount").cast("string"), F.lit("0")))
        .alias("price_discount"),
        "size_text", decimal_text(F.col("size_value")).alias("size_value"), "size_unit",
        F.col("pack_count").cast("string").alias("pack_count"), "dimension", "category", "department",
        F.when(F.col("is_private_label"), F.lit(PRIVATE_LABEL_COMMENT)).alias("comments"), *extra,
    )


def project_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = table(spark, tables_dir, "raw_listings")
    return project_source(clean_listings(raw, table(spark, tables_dir, "dept_taxonomy")))


# ---------------------------------------------------------------- single steps
def _named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "raw_listings").filter(F.col("product_name").isNotNull())


def clean_titles_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("source", "product_name",
                     T.clean_title(F.col("product_name"), F.col("source")).alias("title"))


def fold_ascii_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("product_name", T.fold_ascii(F.col("product_name")).alias("folded"))


def protect_size_labels_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("product_name", T.protect_size_labels(F.col("product_name")).alias("protected"))


def tokenize_titles_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("product_name", T.tokenize(F.col("product_name")).alias("tokens"))


def extract_dimensions_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("product_name", A.dimension(F.col("product_name")).alias("dimension"))


def extract_size_text_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("product_name", A.size_fragments(F.col("product_name")).alias("size_text"))


def parse_sizes_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select("product_name", A.parsed_sizes(F.col("product_name")).alias("sizes"))


def canonical_units_job(spark, tables_dir):
    df = _named(spark, tables_dir)
    return df.select(
        "product_name", A.canonical_units(A.parsed_sizes(F.col("product_name"))).alias("units")
    )


def drop_failed_sizes_job(spark, tables_dir):
    df = _named(spark, tables_dir).select(
        "product_name", A.canonical_sizes(A.parsed_sizes(F.col("product_name"))).alias("_canon")
    )
    kept = A.kept_sizes(F.col("_canon"))
    return df.select(
        "product_name", kept.alias("sizes"), A.any_failed(F.col("_canon")).alias("unit_failed"),
        F.get(kept, 0)["value"].alias("size_value"), F.get(kept, 0)["unit"].alias("size_unit"),
    )


def parse_prices_job(spark, tables_dir):
    df = table(spark, tables_dir, "raw_listings")
    return df.select(
        "price_original", "price_discount",
        A.parse_price(F.col("price_original")).alias("price_original_value"),
        A.parse_price(F.col("price_discount")).alias("price_discount_value"),
    )


def _chain_columns(spark, tables_dir) -> DataFrame:
    """Raw rows through the title and attribute stages, with the working
    columns kept for inspection."""
    df = spread(table(spark, tables_dir, "raw_listings"), ROWS_PER_TASK)
    return attribute_stage(title_stage(drop_unnamed(normalize_missing(df))))


def build_match_key_job(spark, tables_dir):
    return key_stage(_chain_columns(spark, tables_dir)).select("source", "product_name", "match_key")


def extract_pack_text_job(spark, tables_dir):
    return _chain_columns(spark, tables_dir).select(
        "source", "product_name", F.col("_t_packs").alias("pack_phrases")
    )


def tidy_pack_text_job(spark, tables_dir):
    return _chain_columns(spark, tables_dir).select(
        "source", "product_name", F.col("_packs").alias("pack_phrases"), "pack_text"
    )


def evaluate_pack_count_job(spark, tables_dir):
    return _chain_columns(spark, tables_dir).select("source", "product_name", "pack_text", "pack_count")


def split_size_label_job(spark, tables_dir):
    df = table(spark, tables_dir, "raw_listings").filter(F.col("source") == "C")
    return label_split(normalize_missing(df).select("product_name", "size_label"))


def label_split(df: DataFrame) -> DataFrame:
    """Source C size labels: the first pack phrase and the remaining size text."""
    lab = F.col("size_label")
    return df.select(
        "product_name", "size_label",
        A.label_size_text(lab).alias("label_size_text"),
        A.label_pack_phrase(lab).alias("label_pack_text"),
    )


def coalesce_attributes_job(spark, tables_dir):
    df = _chain_columns(spark, tables_dir).filter(F.col("source") == "C")
    return df.select(
        "product_name", "size_label",
        F.when(F.exists(F.col("_l_sizes"), lambda z: A.canonical_unit(z["unit"]) != F.lit("FAILED")), F.lit("label")).when(F.size("_t_frags") > 0, F.lit("title"))
        .alias("size_from"),
        F.when(F.col("_l_pack").isNotNull(), F.lit("label")).when(F.size("_t_packs") > 0, F.lit("title"))
        .alias("pack_from"),
        "size_text", "sizes", "pack_text", "pack_count",
    )


def strip_attributes_job(spark, tables_dir):
    return _chain_columns(spark, tables_dir).select("source", "product_name", "dimension", "stripped")


# ---------------------------------------------------------------- reference SQL (DuckDB)
PARSE_PRICES_SQL = """
SELECT price_original, price_discount,
  TRY_CAST(nullif(replace(regexp_extract(price_original, '[0-9]{1,3}(?:,[0-9]{3})+(?:\\.[0-9]+)?|[0-9]+(?:\\.[0-9]+)?', 0), ',', ''), '') AS DECIMAL(12,2)) AS price_original_value,
  TRY_CAST(nullif(replace(regexp_extract(price_discount, '[0-9]{1,3}(?:,[0-9]{3})+(?:\\.[0-9]+)?|[0-9]+(?:\\.[0-9]+)?', 0), ',', ''), '') AS DECIMAL(12,2)) AS price_discount_value
FROM raw_listings
"""
