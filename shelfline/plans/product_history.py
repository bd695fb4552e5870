"""What the load history says about single products: versions, sale claims,
pack counts and likely matches at other retailers.

Rows are first combined to one per product and load, map-side, so the ordered
passes see a product's loads only and not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.versions import latest_version, write_version
from shelfline.plans.reports import PRODUCT, instant, price, snapshot
from shelfline.session import fresh_dir, table

STATE = ("price", "product_name", "category")
VERSION_COLUMNS = (*PRODUCT, "valid_from", "valid_to", "product_name", "price", "category", "loads")


# ---------------------------------------------------------------- versions
def load_states(history: DataFrame) -> DataFrame:
    """Each product's state at each load: the row with the smallest price (none
    last), then the smallest name and category."""
    state = F.struct(price().isNull(), price().alias("price"), "product_name", "category")
    states = history.withColumn("at", instant()).filter("at is not null").groupBy(*PRODUCT, "at").agg(
        F.min(state).alias("s")
    )
    return states.select(*PRODUCT, "at", *[f"s.{c}" for c in STATE])


def apply_loads(root: str, history: DataFrame) -> DataFrame:
    """Apply loads to the versioned product table at ``root``, creating it when
    absent, and return the table.

    A version is a longest run of loads in which name, price and category of a
    product stay the same. Only the current version of a product can change: it
    goes on, or ends where a different state begins. Loads no later than a
    product's last applied one are passed over, so repeating a load changes
    nothing. The new table is written beside the old one and then takes its place.
    """
    spark = history.sparkSession
    fresh = load_states(history).select(*PRODUCT, "at", *STATE, F.lit(1).cast("bigint").alias("loads"), F.col("at").alias("last_load"))
    _, stored = latest_version(spark, root)
    kept = None
    if stored is not None:
        current = stored.filter("valid_to is null")
        known = current.select(*PRODUCT, F.col("last_load").alias("_applied"))
        fresh = fresh.join(known, [*PRODUCT], "left").filter("_applied is null or at > _applied").drop("_applied")
        touched = fresh.select(*PRODUCT).distinct()
        changing = current.join(touched, [*PRODUCT], "left_semi")
        kept = stored.filter("valid_to is not null").unionByName(current.join(touched, [*PRODUCT], "left_anti"))
        fresh = fresh.unionByName(changing.withColumnRenamed("valid_from", "at").drop("valid_to"))
    order = Window.partitionBy(*PRODUCT).orderBy("at")
    state = F.struct(*STATE)
    runs = (
        fresh.withColumn("_new", (F.lag(state).over(order).isNull() | ~F.lag(state).over(order).eqNullSafe(state)).cast("int"))
        .withColumn("_run", F.sum("_new").over(order))
        .groupBy(*PRODUCT, "_run", *STATE)
        .agg(F.min("at").alias("valid_from"), F.sum("loads").alias("loads"), F.max("last_load").alias("last_load"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*PRODUCT).orderBy("valid_from")))
        .select(*VERSION_COLUMNS, "last_load")
    )
    return write_version(runs if kept is None else kept.unionByName(runs), root)


def product_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of all products: those of all earlier months are written first,
    then the loads of the latest month are applied to them."""
    history, root = snapshot(spark, tables_dir), fresh_dir(spark, "product_versions")
    latest = history.agg(F.date_trunc("month", F.max(instant()))).first()[0]
    if latest is not None:
        apply_loads(root, history.filter(instant() < F.lit(latest)))
    return apply_loads(root, history).select(*VERSION_COLUMNS)


# ---------------------------------------------------------------- sale claims
def check_sale_claims(history: DataFrame, days: int = 30) -> DataFrame:
    """For each beginning of a sale, whether its price is below the lowest price
    paid for the product in the ``days`` before.

    A product is on sale at a load if one of its rows has a sale price above 0
    and below the original one. The days are a span of time, not of loads.
    """
    original, reduced = price(), price("price_discount")
    sale = F.coalesce((reduced > 0) & (reduced < original), F.lit(False))
    loads = (
        history.select(*PRODUCT, instant().alias("started_at"), original.alias("o"), F.when(sale, reduced).alias("d"))
        .filter("o is not null and started_at is not null")
        .groupBy(*PRODUCT, "started_at")
        .agg(F.min("d").alias("sale_price"), F.min(F.coalesce("d", "o")).alias("paid"))
        .withColumn("_us", F.unix_micros("started_at"))
    )
    order = Window.partitionBy(*PRODUCT).orderBy("_us")
    before = order.rangeBetween(-days * 24 * 3600 * 10**6, -1)
    return (
        loads.withColumn("_previous", F.lag("sale_price").over(order))
        .withColumn("lowest_before", F.min("paid").over(before))
        .filter("sale_price is not null and _previous is null")
        .select(*PRODUCT, "started_at", "sale_price", "lowest_before", (F.col("sale_price") < F.col("lowest_before")).alias("genuine"))
    )


def check_sale_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_sale_claims(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- pack counts
def pack_price_consistency(history: DataFrame) -> DataFrame:
    """Loads where a product's pack price stays and its pack count changes: the
    count was probably read wrongly from one of the titles."""
    count = F.when(F.col("pack_count").rlike(r"^\s*\+?[0-9]+\s*$"), F.col("pack_count").try_cast("bigint"))
    loads = (
        history.select(*PRODUCT, instant().alias("ingested_at"), price().alias("price"), count.alias("pack_count"))
        .filter("ingested_at is not null and price > 0 and pack_count > 0")
        .groupBy(*PRODUCT, "ingested_at").agg(F.min(F.struct("price", "pack_count")).alias("s"))
        .select(*PRODUCT, "ingested_at", "s.price", "s.pack_count")
    )
    order = Window.partitionBy(*PRODUCT).orderBy("ingested_at")

    def item(packs: str) -> Column:
        return F.col("price").cast("double") / F.col(packs)

    return (
        loads.withColumn("_price", F.lag("price").over(order))
        .withColumn("previous_pack_count", F.lag("pack_count").over(order))
        .filter("price = _price and pack_count <> previous_pack_count")
        .select(
            *PRODUCT, "ingested_at", "price", "previous_pack_count", "pack_count",
            item("previous_pack_count").alias("previous_item_price"), item("pack_count").alias("item_price"),
        )
    )


def pack_price_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_price_consistency(table(spark, tables_dir, "multipack_loads"))


# ---------------------------------------------------------------- similar products
def link_similar_products(history: DataFrame, least: tuple[int, int] = (3, 5)) -> DataFrame:
    """Pairs of products of different sources whose match keys share at least
    3 of 5 words (``least``), found without comparing all pairs.

    Words are put in one order, the rarest first. Two sets as similar as that
    must share one of their first words, namely of those that could be missing
    from the other set and one more; so products meet on these words only, and
    only if their numbers of words allow it. A pair that meets on several words
    is kept at the first one.
    """
    part, whole = least
    space = r"[\s\p{Z}\x{85}]+"
    products = history.select(*PRODUCT).filter("source is not null and match_key is not null").distinct()
    word = F.explode(F.array_distinct(F.filter(F.split("match_key", space), lambda w: w != "")))
    words = products.select(*PRODUCT, word.alias("word"))
    ranked = words.join(words.groupBy("word").agg(F.count("*").alias("n")), "word")
    sets = ranked.groupBy(*PRODUCT).agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("w"))
    size = F.size("w")
    first = F.slice("w.word", 1, size - F.ceil(size * part / F.lit(whole)).cast("int") + 1)
    keyed = sets.select(*PRODUCT, F.col("w.word").alias("words"), first.alias("first"))
    keyed = keyed.withColumn("word", F.explode("first"))
    a, b = [keyed.toDF(*[c if c == "word" else f"{c}_{side}" for c in keyed.columns]) for side in "ab"]
    n_a, n_b = F.size("words_a"), F.size("words_b")
    met = a.join(b, "word").filter(
        (F.col("source_a") < F.col("source_b")) & (n_a * whole >= n_b * part) & (n_b * whole >= n_a * part)
        & (F.get(F.array_intersect("first_a", "first_b"), F.lit(0)) == F.col("word"))
    )
    shared = F.size(F.array_intersect("words_a", "words_b")).cast("bigint")
    names = [f"{c}_{side}" for side in "ab" for c in PRODUCT]
    return (
        met.select(*names, shared.alias("shared_words"), (n_a + n_b - shared).alias("_all"))
        .filter(F.col("shared_words") * whole >= F.col("_all") * part)
        .select(*names, "shared_words", (F.col("shared_words") / F.col("_all")).alias("similarity"))
    )


def link_similar_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_similar_products(snapshot(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
_AT = "try_strptime(ingestion_date, '%Y-%m-%d %H:%M:%S %z')"

PRODUCT_VERSIONS_SQL = f"""
WITH r AS (SELECT source, match_key, {_AT} AS t, try_cast(price_original AS DECIMAL(12,2)) AS price, product_name, category
           FROM catalog_snapshot),
s AS (SELECT * FROM r WHERE t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY source, match_key, t ORDER BY price NULLS LAST, product_name, category) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
        OR product_name IS DISTINCT FROM lag(product_name) OVER w OR category IS DISTINCT FROM lag(category) OVER w AS new
      FROM s WINDOW w AS (PARTITION BY source, match_key ORDER BY t)),
g AS (SELECT *, sum(new::int) OVER (PARTITION BY source, match_key ORDER BY t) AS run FROM c),
v AS (SELECT source, match_key, run, min(t) AS valid_from, any_value(product_name) AS product_name,
        any_value(price) AS price, any_value(category) AS category, count(*) AS loads
      FROM g GROUP BY source, match_key, run)
SELECT *, lead(valid_from) OVER (PARTITION BY source, match_key ORDER BY valid_from) AS valid_to FROM v
"""

CHECK_SALE_CLAIMS_SQL = f"""
WITH r AS (SELECT source, match_key, {_AT} AS t, try_cast(price_original AS DECIMAL(12,2)) AS o,
             try_cast(price_discount AS DECIMAL(12,2)) AS d FROM catalog_snapshot),
l AS (SELECT source, match_key, t, min(CASE WHEN d > 0 AND d < o THEN d END) AS sale_price,
        min(CASE WHEN d > 0 AND d < o THEN d ELSE o END) AS paid
      FROM r WHERE o IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
b AS (SELECT *, lag(sale_price) OVER (PARTITION BY source, match_key ORDER BY t) AS previous FROM l)
SELECT *, sale_price < lowest_before AS genuine FROM (
SELECT source, match_key, t AS started_at, sale_price,
  (SELECT min(paid) FROM l WHERE l.source = b.source AND l.match_key = b.match_key AND l.t < b.t
     AND epoch_us(b.t) - epoch_us(l.t) <= 720 * 3600 * 1000000::BIGINT) AS lowest_before
FROM b WHERE sale_price IS NOT NULL AND previous IS NULL)
"""

PACK_PRICE_CONSISTENCY_SQL = f"""
WITH r AS (SELECT source, match_key, {_AT} AS t, try_cast(price_original AS DECIMAL(12,2)) AS price,
             try_cast(pack_count AS BIGINT) AS n FROM multipack_loads),
l AS (SELECT * FROM r WHERE t IS NOT NULL AND price > 0 AND n > 0
      QUALIFY row_number() OVER (PARTITION BY source, match_key, t ORDER BY price, n) = 1),
p AS (SELECT *, lag(price) OVER w AS before, lag(n) OVER w AS m FROM l WINDOW w AS (PARTITION BY source, match_key ORDER BY t))
SELECT source, match_key, t AS ingested_at, price, m AS previous_pack_count, n AS pack_count,
  price::DOUBLE / m AS previous_item_price, price::DOUBLE / n AS item_price
FROM p WHERE price = before AND n <> m
"""

LINK_SIMILAR_PRODUCTS_SQL = r"""
WITH p AS (SELECT DISTINCT source, match_key FROM catalog_snapshot),
w AS (SELECT *, list_distinct(list_filter(regexp_split_to_array(match_key, '[\s\p{Z}]+'), lambda x: x <> '')) AS words FROM p),
u AS (SELECT *, unnest(words) AS word FROM w),
s AS (SELECT a.source AS source_a, a.match_key AS match_key_a, b.source AS source_b, b.match_key AS match_key_b,
        count(*) AS shared_words, any_value(len(a.words) + len(b.words)) AS sizes
      FROM u a JOIN u b ON a.word = b.word AND a.source < b.source GROUP BY ALL)
SELECT *, shared_words / (sizes - shared_words) AS similarity FROM s WHERE 5 * shared_words >= 3 * (sizes - shared_words)
"""
