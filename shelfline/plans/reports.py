"""Reports over the loaded catalogue history (the snapshot table).

Every report is an aggregation whose grouping keys are spread by hash, and
whose per-group state is small and combined map-side: top-k is taken in
two salted rounds and 'latest row' is a struct minimum, so a product or
department holding a large share of the rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.profiles import PRIVATE_LABEL_COMMENT
from shelfline.session import parse_offset_instant, small_side, table

PRODUCT = ("source", "match_key")


def price(c: str = "price_original") -> Column:
    """A stored price read as decimal(12,2); unreadable text gives NULL."""
    return F.col(c).try_cast("decimal(12,2)")


def load_day() -> Column:
    return F.substring("ingestion_date", 1, 10).try_cast("date")


def instant() -> Column:
    return parse_offset_instant(F.col("ingestion_date"))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "catalog_snapshot")


# ---------------------------------------------------------------- price history
def price_changes(history: DataFrame) -> DataFrame:
    """Each load where a product's price (its smallest readable price at
    that instant) differs from its previous load's."""
    per_load = (
        history.select(*PRODUCT, instant().alias("ingested_at"), price().alias("p"))
        .filter(F.col("p").isNotNull())
        .groupBy(*PRODUCT, "ingested_at").agg(F.min("p").alias("price"))
    )
    w = Window.partitionBy(*PRODUCT).orderBy("ingested_at")
    return (
        per_load.withColumn("previous_price", F.lag("price").over(w))
        .filter(F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price")))
        .select(*PRODUCT, "ingested_at", "previous_price", "price")
    )


def price_changes_job(spark, tables_dir):
    return price_changes(snapshot(spark, tables_dir))


def latest_listing_per_product(history: DataFrame) -> DataFrame:
    """The most recent row of each product: greatest instant, then smallest
    price (NULL last), then smallest name, chosen by one struct minimum per
    product so that the aggregation combines map-side."""
    micros = F.unix_micros(instant())
    order = F.struct(
        F.coalesce(-micros, F.lit(2**63 - 1)).alias("neg_t"),
        price().isNull().alias("no_price"), price().alias("price"),
        F.col("product_name").alias("product_name"), instant().alias("ingested_at"),
    )
    best = history.groupBy(*PRODUCT).agg(F.min(order).alias("b"))
    return best.select(*PRODUCT, "b.product_name", "b.price", "b.ingested_at")


def latest_listing_per_product_job(spark, tables_dir):
    return latest_listing_per_product(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- summaries
def department_price_summary(history: DataFrame) -> DataFrame:
    p = price()
    return history.groupBy("source", "department", load_day().alias("day")).agg(
        F.count("*").alias("listings"), F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        (F.sum(p).cast("double") / F.count(p)).alias("avg_price"),
    )


def department_price_summary_job(spark, tables_dir):
    return department_price_summary(snapshot(spark, tables_dir))


def private_label_share(history: DataFrame) -> DataFrame:
    """Distinct products per source and department, and how many of them
    carry the own-brand label on at least one row.  Distinct keys are taken
    in one aggregation first, so only distinct products are shuffled."""
    keyed = history.groupBy("source", "department", "match_key").agg(
        F.max((F.col("comments") == PRIVATE_LABEL_COMMENT).cast("int")).alias("own")
    )
    return keyed.groupBy("source", "department").agg(
        F.count("match_key").alias("products"),
        F.count(F.when(F.col("own") == 1, F.col("match_key"))).alias("private_products"),
    ).withColumn("share", F.col("private_products") / F.col("products"))


def private_label_share_job(spark, tables_dir):
    return private_label_share(snapshot(spark, tables_dir))


def cross_source_matches(history: DataFrame) -> DataFrame:
    """Match keys seen at two or more retailers, with the price range."""
    per_source = history.groupBy("match_key", "source").agg(
        F.min(price()).alias("lo"), F.max(price()).alias("hi")
    )
    return (
        per_source.groupBy("match_key").agg(
            F.count("*").alias("sources"), F.min("lo").alias("min_price"), F.max("hi").alias("max_price")
        ).filter(F.col("sources") >= 2)
    )


def cross_source_matches_job(spark, tables_dir):
    return cross_source_matches(snapshot(spark, tables_dir))


def discount_depth(history: DataFrame) -> DataFrame:
    o, d = price("price_original"), price("price_discount")
    discounted = o.isNotNull() & d.isNotNull() & (d > 0) & (d < o)
    pct = ((o - d) / o * 100).cast("double")
    return history.groupBy("source", "category").agg(
        F.count("*").alias("rows"),
        F.count_if(discounted).alias("discounted"),
        F.avg(F.when(discounted, pct)).alias("avg_discount_pct"),
    )


def discount_depth_job(spark, tables_dir):
    return discount_depth(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- top-k
TOPK_SALT_BUCKETS = 64


def unit_price_leaders(history: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cheapest products per department and size unit by price
    per unit of size (units not converted), ties by source then key.

    Top-k runs in two rounds: first within hash buckets of the products of
    a group, then over the at most ``k`` survivors of each bucket, so a very
    large group is ranked by many tasks."""
    size = F.col("size_value").try_cast("double")
    rows = history.filter(
        F.col("department").isNotNull() & F.col("size_unit").isNotNull() & price().isNotNull() & (size > 0)
    ).select("department", "size_unit", *PRODUCT, (price().cast("double") / size).alias("unit_price"))
    products = rows.groupBy("department", "size_unit", *PRODUCT).agg(F.min("unit_price").alias("unit_price"))
    order = [F.col("unit_price").asc(), F.col("source").asc(), F.col("match_key").asc()]
    bucket = F.abs(F.xxhash64(*PRODUCT)) % TOPK_SALT_BUCKETS
    first = (
        products.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("department", "size_unit", "_b").orderBy(*order)))
        .filter(F.col("_r") <= k)
    )
    ranked = first.withColumn(
        "rank", F.row_number().over(Window.partitionBy("department", "size_unit").orderBy(*order)).cast("int")
    )
    return ranked.filter(F.col("rank") <= k).select("department", "size_unit", "rank", *PRODUCT, "unit_price")


def unit_price_leaders_job(spark, tables_dir):
    return unit_price_leaders(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- churn and gaps
def product_churn(history: DataFrame) -> DataFrame:
    """Per source and load day: products loaded, new since the previous
    load day, and dropped since then.  Presence is compared with equi-joins
    on (source, day, key), never by collecting a day's products."""
    present = history.select("source", load_day().alias("day"), "match_key").distinct()
    days = present.select("source", "day").distinct()
    w = Window.partitionBy("source").orderBy("day")
    days = days.withColumn("prev_day", F.lag("day").over(w)).withColumn("next_day", F.lead("day").over(w))
    p = present.join(small_side(days), ["source", "day"])
    prev = present.select("source", F.col("day").alias("prev_day"), "match_key", F.lit(1).alias("_in_prev"))
    nxt = present.select("source", F.col("day").alias("next_day"), "match_key", F.lit(1).alias("_in_next"))
    flagged = p.join(prev, ["source", "prev_day", "match_key"], "left").join(
        nxt, ["source", "next_day", "match_key"], "left"
    )
    per_day = flagged.groupBy("source", "day").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("_in_prev").isNull()).alias("new_products"),
    )
    dropped = flagged.filter(F.col("next_day").isNotNull() & F.col("_in_next").isNull()).groupBy(
        "source", F.col("next_day").alias("day")
    ).agg(F.count("*").alias("dropped_products"))
    return per_day.join(dropped, ["source", "day"], "left").select(
        "source", "day", "products", "new_products",
        F.coalesce(F.col("dropped_products"), F.lit(0)).cast("bigint").alias("dropped_products"),
    )


def product_churn_job(spark, tables_dir):
    return product_churn(snapshot(spark, tables_dir))


def load_coverage_gaps(history: DataFrame) -> DataFrame:
    """Calendar days strictly between a source's first and last load day
    with no load."""
    days = history.select("source", load_day().alias("day")).filter(F.col("day").isNotNull()).distinct()
    span = days.groupBy("source").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.filter(F.datediff("hi", "lo") > 1).select(
        "source", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day")
    )
    return calendar.join(days, ["source", "day"], "left_anti")


def load_coverage_gaps_job(spark, tables_dir):
    return load_coverage_gaps(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- price index
def price_index(history: DataFrame) -> DataFrame:
    """Daily chained price index per source and department.

    A product's price on a load day is its smallest readable positive
    price that day.  For each load day of a source after its first, the
    products of a department priced on both that day and the source's
    previous load day are matched; ``ratio`` is the geometric mean of their
    price relatives (a Jevons index) and ``chained_index`` multiplies the
    ratios of all days so far, starting from 1 on the source's first load
    day.  Days without a matched product carry the index unchanged and are
    not listed.  Rows without a department are left out.

    Prices are pre-aggregated to one row per product and day before the
    day-to-day equi-join, and the join key holds the product, so a large
    department spreads over many tasks; only the per-day aggregate (days x
    departments rows) is windowed.
    """
    p = price()
    daily = (
        history.filter(F.col("department").isNotNull())
        .select("source", "department", "match_key", load_day().alias("day"), p.alias("p"))
        .filter(F.col("day").isNotNull() & (F.col("p") > 0))
        .groupBy("source", "department", "match_key", "day").agg(F.min("p").alias("price"))
    )
    load_days = history.select("source", load_day().alias("day")).filter(F.col("day").isNotNull()).distinct()
    prev = load_days.withColumn("prev_day", F.lag("day").over(Window.partitionBy("source").orderBy("day")))
    today = daily.join(small_side(prev), ["source", "day"])
    before = daily.select(
        "source", "department", "match_key", F.col("day").alias("prev_day"), F.col("price").alias("prev_price")
    )
    pairs = today.join(before, ["source", "department", "match_key", "prev_day"])
    per_day = pairs.groupBy("source", "department", "day").agg(
        F.count("*").alias("matched_products"),
        F.avg(F.ln(F.col("price").cast("double") / F.col("prev_price").cast("double"))).alias("log_ratio"),
    )
    running = Window.partitionBy("source", "department").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        "source", "department", "day", "matched_products",
        F.exp("log_ratio").alias("ratio"),
        F.exp(F.sum("log_ratio").over(running)).alias("chained_index"),
    )


def price_index_job(spark, tables_dir):
    return price_index(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- promotions and outliers
def promo_runs(history: DataFrame) -> DataFrame:
    """Runs of consecutive load days of a product on which it was on
    promotion: a day counts when one of its rows that day has a readable
    sale price above 0 and below the regular price.  Days are the product's
    own load days, so a day it was not loaded does not break a run.  Each
    run gives its first and last day, its number of load days and the
    deepest discount in percent.

    Rows are first reduced to one per product and day (combined map-side),
    so the per-product windows see at most one row per load day however
    many rows a product has."""
    o, d = price("price_original"), price("price_discount")
    discounted = F.coalesce(o.isNotNull() & d.isNotNull() & (d > 0) & (d < o), F.lit(False))
    pct = ((o - d) / o * 100).cast("double")
    daily = (
        history.select(*PRODUCT, load_day().alias("day"), discounted.alias("_disc"),
                       F.when(discounted, pct).alias("_pct"))
        .filter(F.col("day").isNotNull())
        .groupBy(*PRODUCT, "day").agg(F.max("_disc").alias("disc"), F.max("_pct").alias("pct"))
    )
    by_day = Window.partitionBy(*PRODUCT).orderBy("day")
    islands = (
        daily.withColumn("_n", F.row_number().over(by_day))
        .filter("disc")
        .withColumn("_run", F.col("_n") - F.row_number().over(by_day))
    )
    return islands.groupBy(*PRODUCT, "_run").agg(
        F.min("day").alias("run_start"), F.max("day").alias("run_end"),
        F.count("*").alias("load_days"), F.max("pct").alias("max_discount_pct"),
    ).drop("_run")


def promo_runs_job(spark, tables_dir):
    return promo_runs(snapshot(spark, tables_dir))


# A load price more than this many times above or below the product's median
# load price is reported as an outlier.
OUTLIER_FACTOR = 10


def price_outliers(history: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Loads whose price is more than ``factor`` times above or below the
    product's median load price, to catch parsing slips such as a dropped
    decimal point or a lost thousands group.  A load's price is the
    product's smallest readable price at that instant, as in the price
    history.  The median is exact; it holds one value per load of a
    product, so its size is bounded by the number of loads, not rows."""
    per_load = (
        history.select(*PRODUCT, instant().alias("ingested_at"), price().alias("p"))
        .filter(F.col("p").isNotNull() & F.col("ingested_at").isNotNull())
        .groupBy(*PRODUCT, "ingested_at").agg(F.min("p").alias("price"))
    )
    medians = per_load.groupBy(*PRODUCT).agg(F.median(F.col("price").cast("double")).alias("median_price"))
    ratio = F.col("price").cast("double") / F.col("median_price")
    return (
        per_load.join(medians, list(PRODUCT))
        .filter((F.col("median_price") > 0) & ((ratio > factor) | (ratio < 1.0 / factor)))
        .select(*PRODUCT, "ingested_at", "price", "median_price", ratio.alias("ratio"))
    )


def price_outliers_job(spark, tables_dir):
    return price_outliers(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- sketches
HLL_LG_K = 14


def approx_distinct_products(history: DataFrame) -> DataFrame:
    """Distinct (source, match_key) per department and month, estimated
    with mergeable HyperLogLog sketches (about 0.8% standard error; small
    groups are counted exactly by the sketch's list mode)."""
    key = F.concat_ws("\u0000", "source", "match_key")
    return history.groupBy("department", F.substring("ingestion_date", 1, 7).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).alias("products")
    )


def approx_distinct_products_job(spark, tables_dir):
    return approx_distinct_products(snapshot(spark, tables_dir))


QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(history: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of readable prices per source
    and department (rank error at most 1/10000 of the group)."""
    p = price()
    q = F.percentile_approx(p, [0.5, 0.9], QUANTILE_ACCURACY)
    return history.groupBy("source", "department").agg(F.count(p).alias("n"), q.alias("q")).select(
        "source", "department", "n",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
    )


def approx_price_quantiles_job(spark, tables_dir):
    return approx_price_quantiles(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each report stated directly in SQL over the snapshot table; tests compare
# the Spark jobs with these.
PRICE_CHANGES_SQL = """
WITH loads AS (
  SELECT source, match_key, strptime(ingestion_date, '%Y-%m-%d %H:%M:%S %z') AS ingested_at,
         min(TRY_CAST(price_original AS DECIMAL(12,2))) AS price
  FROM catalog_snapshot WHERE TRY_CAST(price_original AS DECIMAL(12,2)) IS NOT NULL
  GROUP BY ALL),
seq AS (SELECT *, lag(price) OVER (PARTITION BY source, match_key ORDER BY ingested_at) AS previous_price FROM loads)
SELECT source, match_key, ingested_at, previous_price, price FROM seq
WHERE previous_price IS NOT NULL AND previous_price <> price
"""

LATEST_LISTING_PER_PRODUCT_SQL = """
SELECT source, match_key, product_name, price, ingested_at FROM (
  SELECT source, match_key, product_name, TRY_CAST(price_original AS DECIMAL(12,2)) AS price,
         strptime(ingestion_date, '%Y-%m-%d %H:%M:%S %z') AS ingested_at,
         row_number() OVER (PARTITION BY source, match_key
           ORDER BY strptime(ingestion_date, '%Y-%m-%d %H:%M:%S %z') DESC NULLS LAST,
                    TRY_CAST(price_original AS DECIMAL(12,2)) ASC NULLS LAST, product_name ASC) AS rn
  FROM catalog_snapshot) WHERE rn = 1
"""

DEPARTMENT_PRICE_SUMMARY_SQL = """
SELECT source, department, TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) AS day, count(*) AS listings,
       min(TRY_CAST(price_original AS DECIMAL(12,2))) AS min_price,
       max(TRY_CAST(price_original AS DECIMAL(12,2))) AS max_price,
       avg(TRY_CAST(price_original AS DECIMAL(12,2)))::DOUBLE AS avg_price
FROM catalog_snapshot GROUP BY ALL
"""

PRIVATE_LABEL_SHARE_SQL = """
SELECT source, department, count(DISTINCT match_key) AS products,
       count(DISTINCT match_key) FILTER (WHERE comments = 'WHITE-LABEL-PRODUCT') AS private_products,
       (count(DISTINCT match_key) FILTER (WHERE comments = 'WHITE-LABEL-PRODUCT'))::DOUBLE
         / count(DISTINCT match_key) AS share
FROM catalog_snapshot GROUP BY ALL
"""

CROSS_SOURCE_MATCHES_SQL = """
SELECT match_key, count(DISTINCT source) AS sources,
       min(TRY_CAST(price_original AS DECIMAL(12,2))) AS min_price,
       max(TRY_CAST(price_original AS DECIMAL(12,2))) AS max_price
FROM catalog_snapshot GROUP BY match_key HAVING count(DISTINCT source) >= 2
"""

DISCOUNT_DEPTH_SQL = """
WITH p AS (SELECT source, category, TRY_CAST(price_original AS DECIMAL(12,2)) AS o,
                  TRY_CAST(price_discount AS DECIMAL(12,2)) AS d FROM catalog_snapshot),
f AS (SELECT *, coalesce(o IS NOT NULL AND d IS NOT NULL AND d > 0 AND d < o, false) AS disc FROM p)
SELECT source, category, count(*) AS rows, count(*) FILTER (WHERE disc) AS discounted,
       avg(CASE WHEN disc THEN ((o - d) / o * 100)::DOUBLE END) AS avg_discount_pct
FROM f GROUP BY ALL
"""

UNIT_PRICE_LEADERS_SQL = """
WITH r AS (
  SELECT department, size_unit, source, match_key,
         min(TRY_CAST(price_original AS DECIMAL(12,2))::DOUBLE / TRY_CAST(size_value AS DOUBLE)) AS unit_price
  FROM catalog_snapshot
  WHERE department IS NOT NULL AND size_unit IS NOT NULL
    AND TRY_CAST(price_original AS DECIMAL(12,2)) IS NOT NULL AND TRY_CAST(size_value AS DOUBLE) > 0
  GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY department, size_unit
                                   ORDER BY unit_price, source, match_key) AS rank FROM r)
SELECT department, size_unit, CAST(rank AS INTEGER) AS rank, source, match_key, unit_price FROM k WHERE rank <= 3
"""

PRODUCT_CHURN_SQL = """
WITH p AS (SELECT DISTINCT source, TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) AS day, match_key FROM catalog_snapshot),
d AS (SELECT source, day, lag(day) OVER (PARTITION BY source ORDER BY day) AS prev_day
      FROM (SELECT DISTINCT source, day FROM p))
SELECT d.source, d.day,
  (SELECT count(*) FROM p WHERE p.source = d.source AND p.day = d.day) AS products,
  (SELECT count(*) FROM p WHERE p.source = d.source AND p.day = d.day AND NOT EXISTS (
      SELECT 1 FROM p q WHERE q.source = d.source AND q.day = d.prev_day AND q.match_key = p.match_key)) AS new_products,
  (SELECT count(*) FROM p q WHERE q.source = d.source AND q.day = d.prev_day AND NOT EXISTS (
      SELECT 1 FROM p WHERE p.source = d.source AND p.day = d.day AND p.match_key = q.match_key)) AS dropped_products
FROM d
"""

LOAD_COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT source, TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) AS day FROM catalog_snapshot
           WHERE TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) IS NOT NULL),
s AS (SELECT source, min(day) AS lo, max(day) AS hi FROM d GROUP BY source),
c AS (SELECT source, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM s WHERE hi - lo > 1)
SELECT source, day FROM c WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.source = c.source AND d.day = c.day)
"""

PRICE_INDEX_SQL = """
WITH priced AS (
  SELECT source, department, match_key, TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) AS day,
         TRY_CAST(price_original AS DECIMAL(12,2)) AS p
  FROM catalog_snapshot WHERE department IS NOT NULL),
daily AS (
  SELECT source, department, match_key, day, min(p) AS price FROM priced
  WHERE day IS NOT NULL AND p > 0 GROUP BY ALL),
days AS (
  SELECT DISTINCT source, TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) AS day FROM catalog_snapshot),
prev AS (
  SELECT source, day, lag(day) OVER (PARTITION BY source ORDER BY day) AS prev_day FROM days WHERE day IS NOT NULL),
pairs AS (
  SELECT t.source, t.department, t.day, t.price, b.price AS prev_price
  FROM daily t JOIN prev USING (source, day)
  JOIN daily b ON b.source = t.source AND b.department = t.department AND b.match_key = t.match_key
   AND b.day = prev.prev_day),
per_day AS (
  SELECT source, department, day, count(*) AS matched_products,
         avg(ln(CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE))) AS log_ratio
  FROM pairs GROUP BY ALL)
SELECT source, department, day, matched_products, exp(log_ratio) AS ratio,
       exp(sum(log_ratio) OVER (PARTITION BY source, department ORDER BY day
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS chained_index
FROM per_day
"""

PROMO_RUNS_SQL = """
WITH r AS (
  SELECT source, match_key, TRY_CAST(substr(ingestion_date, 1, 10) AS DATE) AS day,
         TRY_CAST(price_original AS DECIMAL(12,2)) AS o, TRY_CAST(price_discount AS DECIMAL(12,2)) AS d
  FROM catalog_snapshot),
f AS (SELECT *, coalesce(o IS NOT NULL AND d IS NOT NULL AND d > 0 AND d < o, false) AS disc
      FROM r WHERE day IS NOT NULL),
daily AS (SELECT source, match_key, day, bool_or(disc) AS disc,
                 max(CASE WHEN disc THEN CAST((o - d) / o * 100 AS DOUBLE) END) AS pct
          FROM f GROUP BY ALL),
seq AS (SELECT *, row_number() OVER (PARTITION BY source, match_key ORDER BY day) AS n FROM daily),
isl AS (SELECT *, n - row_number() OVER (PARTITION BY source, match_key ORDER BY day) AS grp
        FROM seq WHERE disc)
SELECT source, match_key, min(day) AS run_start, max(day) AS run_end, count(*) AS load_days,
       max(pct) AS max_discount_pct
FROM isl GROUP BY source, match_key, grp
"""

PRICE_OUTLIERS_SQL = """
WITH loads AS (
  SELECT source, match_key, strptime(ingestion_date, '%Y-%m-%d %H:%M:%S %z') AS ingested_at,
         min(TRY_CAST(price_original AS DECIMAL(12,2))) AS price
  FROM catalog_snapshot WHERE TRY_CAST(price_original AS DECIMAL(12,2)) IS NOT NULL
  GROUP BY ALL),
m AS (SELECT source, match_key, median(CAST(price AS DOUBLE)) AS median_price FROM loads GROUP BY ALL)
SELECT l.source, l.match_key, l.ingested_at, l.price, m.median_price,
       CAST(l.price AS DOUBLE) / m.median_price AS ratio
FROM loads l JOIN m USING (source, match_key)
WHERE m.median_price > 0
  AND (CAST(l.price AS DOUBLE) / m.median_price > 10 OR CAST(l.price AS DOUBLE) / m.median_price < 0.1)
"""
