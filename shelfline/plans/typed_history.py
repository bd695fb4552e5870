"""A typed copy of the all-text load history, for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.reports import instant, load_day, snapshot
from shelfline.profiles import PRIVATE_LABEL_COMMENT
from shelfline.session import dealt_by, fresh_dir

NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"
STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"


def _read(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def _decimal(name: str, kind: str) -> Column:
    text = F.trim(F.col(name), F.lit(" "))
    return _read(text, NUMBER, text.try_cast(kind))


def readings() -> dict[str, Column]:
    """The columns that are text in the history and of another type here."""
    return {
        "price_original": _decimal("price_original", "decimal(12,2)"),
        "price_discount": _decimal("price_discount", "decimal(12,2)"),
        "size_value": _decimal("size_value", "decimal(12,3)"),
        "pack_count": _read(F.col("pack_count"), DIGITS, F.col("pack_count").try_cast("bigint")),
        "ingestion_date": _read(F.col("ingestion_date"), STAMP, instant()),
    }


def readable() -> Column:
    """Whether every typed column of a history row is null or can be read."""
    found = F.lit(True)
    for name, value in readings().items():
        found = found & (F.col(name).isNull() | value.isNotNull())
    return found


def typed_rows(history: DataFrame) -> DataFrame:
    """The readable rows with numbers, instants and days. A price of 0 stands for
    none and gives null; ``load_day`` is the day as written, in its own offset."""
    read, no_price = readings(), F.lit(0).cast("decimal(12,2)")
    same = ("source", "category", "department", "product_name", "match_key")
    return history.filter(readable()).select(
        *same,
        *[F.nullif(read[name], no_price).alias(name) for name in ("price_original", "price_discount")],
        "size_text", read["size_value"].alias("size_value"), "size_unit",
        read["pack_count"].alias("pack_count"), "dimension",
        F.coalesce(F.col("comments") == PRIVATE_LABEL_COMMENT, F.lit(False)).alias("is_private_label"),
        read["ingestion_date"].alias("ingested_at"), load_day().alias("load_day"),
    )


def type_history(history: DataFrame, typed_path: str, rejected_path: str) -> DataFrame:
    """Write the typed history by source and load day, and the rows with a value
    that can't be read, unchanged, to a table of their own. Each row goes to one
    of the two. Returns the typed table."""
    typed, days = typed_rows(history), ["source", "load_day"]
    dealt_by(typed, days).write.partitionBy(*days).parquet(typed_path)
    history.filter(~readable()).write.parquet(rejected_path)
    return history.sparkSession.read.schema(typed.schema).parquet(typed_path).select(*typed.columns)


def type_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_history(
        snapshot(spark, tables_dir), fresh_dir(spark, "typed_history"), fresh_dir(spark, "rejected_history")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
TYPE_HISTORY_SQL = r"""
WITH t AS (SELECT *, trim(price_original, ' ') AS po, trim(price_discount, ' ') AS pd, trim(size_value, ' ') AS sv,
    try_cast(left(ingestion_date, 19) AS TIMESTAMP) AS wall, right(ingestion_date, 5) AS zone FROM catalog_snapshot),
r AS (SELECT *,
    CASE WHEN regexp_full_match(po, '[0-9]+([.][0-9]+)?') THEN try_cast(po AS DECIMAL(12,2)) END AS o,
    CASE WHEN regexp_full_match(pd, '[0-9]+([.][0-9]+)?') THEN try_cast(pd AS DECIMAL(12,2)) END AS d,
    CASE WHEN regexp_full_match(sv, '[0-9]+([.][0-9]+)?') THEN try_cast(sv AS DECIMAL(12,3)) END AS v,
    CASE WHEN regexp_full_match(pack_count, '[0-9]+') THEN try_cast(pack_count AS BIGINT) END AS n,
    CASE WHEN regexp_full_match(ingestion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
      THEN wall - (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
        * (zone[2:3]::INT * 60 + zone[4:5]::INT) * INTERVAL 1 MINUTE END AS moment FROM t)
SELECT source, category, department, product_name, match_key, nullif(o, 0) AS price_original,
  nullif(d, 0) AS price_discount, size_text, v AS size_value, size_unit, n AS pack_count, dimension,
  coalesce(comments = 'WHITE-LABEL-PRODUCT', false) AS is_private_label, moment AS ingested_at, wall::DATE AS load_day
FROM r WHERE (po IS NULL OR o IS NOT NULL) AND (pd IS NULL OR d IS NOT NULL) AND (sv IS NULL OR v IS NOT NULL)
  AND (pack_count IS NULL OR n IS NOT NULL) AND (ingestion_date IS NULL OR moment IS NOT NULL)
"""
