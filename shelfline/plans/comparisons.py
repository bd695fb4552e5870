"""The load history compared over time and between retailers: stretches in
which a product was not listed, and who sells the same products cheaper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.plans.reports import load_day, price, snapshot
from shelfline.session import small_side

CATEGORY = ("source", "category")

#: Kilograms or litres in one of each unit.
UNIT_SIZES = {
    "weight": {"MILLIGRAMS": 1e-6, "GRAMS": 1e-3, "KILOGRAMS": 1.0},
    "volume": {"MILLILITRES": 1e-3, "CENTILITRES": 1e-2, "LITRES": 1.0, "KILOLITRES": 1e3},
}


# ---------------------------------------------------------------- gaps
def listing_gaps(history: DataFrame) -> DataFrame:
    """Per product and category, each longest run of the category's load days on
    which the product was missing after it had been listed.

    Days on which the category wasn't loaded at all say nothing about a product:
    they neither count nor end a gap. ``returned`` tells a product that was sold
    out from one that has not been seen since.

    The load days of each category are numbered, and the numbers of a product's
    successive days show the gap between them, so missing days are never listed
    one by one.
    """
    listed = (
        history.select(*CATEGORY, "match_key", load_day().alias("day"))
        .filter("day is not null").distinct()
    )
    days = Window.partitionBy(*CATEGORY).orderBy("day")
    calendar = history.select(*CATEGORY, load_day().alias("day")).filter("day is not null").distinct().select(
        *CATEGORY, "day",
        F.row_number().over(days).alias("number"),
        F.lag("day").over(days).alias("day_before"),
        F.lead("day").over(days).alias("day_after"),
        F.max("day").over(Window.partitionBy(*CATEGORY)).alias("last_day"),
        F.count("*").over(Window.partitionBy(*CATEGORY)).alias("n_days"),
    )
    listing = Window.partitionBy(*CATEGORY, "match_key").orderBy("day")
    following = listed.join(small_side(calendar), [*CATEGORY, "day"]).withColumns({
        "_next": F.lead("number").over(listing), "_day_before_next": F.lead("day_before").over(listing),
    })
    until = F.coalesce(F.col("_next"), F.col("n_days") + 1)
    return following.withColumn("loads", (until - F.col("number") - 1).cast("bigint")).filter("loads > 0").select(
        *CATEGORY, "match_key", F.col("day_after").alias("gap_start"),
        F.coalesce("_day_before_next", "last_day").alias("gap_end"),
        "loads", F.col("_next").isNotNull().alias("returned"),
    )


def listing_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_gaps(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- retailers
def _of_unit(value: Column, pick) -> Column:
    found = F.lit(None)
    for measure, units in UNIT_SIZES.items():
        for unit, size in units.items():
            found = F.when(value == unit, F.lit(pick(measure, size))).otherwise(found)
    return found


def unit_prices(history: DataFrame) -> DataFrame:
    """Rows with a readable price and size: ``month``, ``source``, ``match_key``,
    ``measure`` (weight or volume) and ``unit_price``, what was paid for a
    kilogram or litre."""
    original, reduced = price(), price("price_discount")
    paid = F.when((reduced > 0) & (reduced < original), reduced).otherwise(original)
    size = F.col("size_value").try_cast("decimal(12,3)")
    packs = F.col("pack_count").try_cast("bigint")
    amount = F.when(packs > 0, packs).otherwise(1) * size * _of_unit(F.col("size_unit"), lambda _, size: size)
    return history.filter((original > 0) & (size > 0)).select(
        F.trunc(load_day(), "month").alias("month"), "source", "match_key",
        _of_unit(F.col("size_unit"), lambda measure, _: measure).alias("measure"),
        (paid / amount).cast("double").alias("unit_price"),
    ).filter("month is not null and measure is not null")


def compare_retailer_prices(history: DataFrame) -> DataFrame:
    """Monthly price level of each pair of retailers: the geometric mean, over the
    products that both sell, of the first one's unit price by the second one's.

    Rows are averaged per product, retailer and month first, so the join pairs at
    most one row per retailer."""
    product = ["month", "match_key", "measure"]
    means = unit_prices(history).groupBy(*product, "source").agg(F.avg("unit_price").alias("price"))
    sold = means.groupBy(*product).agg(F.sort_array(F.collect_list(F.struct("source", "price"))).alias("at"))
    first = sold.filter(F.size("at") > 1).select("month", "at", F.posexplode("at").alias("i", "a"))
    pairs = first.select("month", "a", F.explode(F.slice("at", F.col("i") + 2, F.size("at"))).alias("b"))
    return pairs.groupBy("month", F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")).agg(
        F.count("*").alias("products"), F.exp(F.avg(F.ln(F.col("a.price") / F.col("b.price")))).alias("price_ratio")
    )


def compare_retailer_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_retailer_prices(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
LISTING_GAPS_SQL = """
WITH seen AS (SELECT DISTINCT source, category, match_key, try_cast(left(ingestion_date, 10) AS DATE) AS day
              FROM catalog_snapshot WHERE try_cast(left(ingestion_date, 10) AS DATE) IS NOT NULL),
since AS (SELECT source, category, match_key, min(day) AS first_day, max(day) AS last_seen FROM seen GROUP BY ALL),
days AS (SELECT DISTINCT source, category, day FROM seen),
every AS (SELECT s.*, d.day, n.day IS NOT NULL AS here FROM since s JOIN days d USING (source, category)
          LEFT JOIN seen n ON (n.source, n.category, n.match_key, n.day) = (s.source, s.category, s.match_key, d.day)
          WHERE d.day >= s.first_day),
runs AS (SELECT *, count(*) FILTER (here) OVER (PARTITION BY source, category, match_key ORDER BY day) AS run FROM every)
SELECT source, category, match_key, min(day) AS gap_start, max(day) AS gap_end, count(*) AS loads,
  any_value(last_seen) > max(day) AS returned
FROM runs WHERE NOT here GROUP BY source, category, match_key, run
"""
COMPARE_RETAILER_PRICES_SQL = """
WITH r AS (SELECT source, match_key, try_cast(price_original AS DECIMAL(12,2)) AS o,
    try_cast(price_discount AS DECIMAL(12,2)) AS d, try_cast(size_value AS DECIMAL(12,3)) AS v, size_unit AS u,
    coalesce(nullif(greatest(try_cast(pack_count AS BIGINT), 0), 0), 1) AS packs,
    date_trunc('month', try_cast(left(ingestion_date, 10) AS DATE))::DATE AS month FROM catalog_snapshot),
p AS (SELECT month, source, match_key, u LIKE '%GRAMS' AS weight,
    avg((CASE WHEN d > 0 AND d < o THEN d ELSE o END)::DOUBLE / packs / (v::DOUBLE * CASE u
      WHEN 'MILLIGRAMS' THEN 0.000001 WHEN 'GRAMS' THEN 0.001 WHEN 'MILLILITRES' THEN 0.001
      WHEN 'CENTILITRES' THEN 0.01 WHEN 'KILOLITRES' THEN 1000 ELSE 1 END)) AS price
  FROM r WHERE o > 0 AND v > 0 AND month IS NOT NULL AND u IN ('MILLIGRAMS', 'GRAMS', 'KILOGRAMS', 'MILLILITRES',
    'CENTILITRES', 'LITRES', 'KILOLITRES') GROUP BY ALL)
SELECT a.month, a.source AS source_a, b.source AS source_b, count(*) AS products,
  exp(avg(ln(a.price / b.price))) AS price_ratio
FROM p a JOIN p b ON a.month = b.month AND a.match_key = b.match_key AND a.weight = b.weight AND a.source < b.source
GROUP BY ALL
"""
