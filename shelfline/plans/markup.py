"""Notice when a retailer's site changed its markup: fields that go missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.extract import fallback_fields, page_cards, promo_fields, simple_fields
from shelfline.session import table

#: Per source, how its cards are read and the fields that they should have.
SOURCE_FIELDS = {
    "C": (fallback_fields, {f: f for f in ("product_name", "price_original", "size_label", "origin")}),
    "L": (promo_fields, {f: f for f in ("product_name", "price_original", "product_url")}),
    "S": (simple_fields, {"product_name": "product_name", "price_original": "price"}),
}


def _field_counts(pages: DataFrame, source: str) -> DataFrame:
    """Per run of one source and field: pages, cards and cards without the field.
    A run without any card has its rows as well."""
    read, fields = SOURCE_FIELDS[source]
    own = pages.filter(F.col("source") == source)
    missing = lambda c: F.count_if(F.coalesce(F.col(c), F.lit("")) == "")
    cards = read(page_cards(own, ("page_id", "source", "run_id")), ("run_id",)).groupBy("run_id").agg(
        F.count("*").alias("cards"), *[missing(c).alias(f"_{field}") for field, c in fields.items()]
    )
    per_field = F.array(*[
        F.struct(F.lit(field).alias("field"), F.coalesce(f"_{field}", F.lit(0)).alias("missing")) for field in fields
    ])
    runs = own.groupBy("run_id").agg(F.count("*").alias("pages")).join(cards, "run_id", "left")
    return runs.select(
        F.lit(source).alias("source"), "run_id", "pages", F.coalesce("cards", F.lit(0)).alias("cards"),
        F.inline(per_field),
    )


def _share(missing: Column, cards: Column) -> Column:
    return F.when(cards > 0, missing / cards)


def markup_drift(pages: DataFrame) -> DataFrame:
    """Per crawl run and field, the share of product cards without the field, and
    the same share over all earlier runs of the source taken together.

    Each page is parsed once, and only counts per run are ordered. A run with
    pages but no card at all is the clearest sign of changed markup; its own
    share is null.
    """
    counts = reduce(DataFrame.unionByName, [_field_counts(pages, source) for source in SOURCE_FIELDS])
    earlier = Window.partitionBy("source", "field").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "source", "run_id", "field", "pages", "cards", "missing",
        _share(F.col("missing"), F.col("cards")).alias("missing_share"),
        _share(F.sum("missing").over(earlier), F.sum("cards").over(earlier)).alias("earlier_share"),
    )


def markup_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markup_drift(table(spark, tables_dir, "fetched_pages"))
