"""ETL bookmarks: per-job context and last update time, read with a
default, upserted from a table of updates, and used to resume a crawl load.

The bookmark table is versioned (see ``shelfline.operators.versions``), so an
interrupted write never leaves a half-updated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.versions import latest_version, write_version
from shelfline.session import fresh_dir, parse_utc, table, utc_text

DEFAULT_CONTEXT = "0"


def read_context(jobs: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Each job's stored context, or '0' when it has no bookmark or a NULL
    one.  Names match exactly."""
    b = bookmarks.select("name", "context")
    return jobs.join(b, "name", "left").select(
        "name", F.coalesce(F.col("context"), F.lit(DEFAULT_CONTEXT)).alias("context")
    )


def read_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs = table(spark, tables_dir, "backfill_ranges").select(F.col("job_name").alias("name")).distinct()
    return read_context(jobs, table(spark, tables_dir, "job_bookmarks"))


def upsert_context(bookmarks: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest update of each name (greatest ``updated_at``, ties
    to the greatest ``update_id``): its context (even NULL) and its time as
    UTC text.  Names without updates keep their row."""
    spark = bookmarks.sparkSession
    winner = updates.groupBy("name").agg(
        F.max(F.struct("updated_at", "update_id", "context")).alias("w")
    ).select(
        "name", F.col("w.context").alias("new_context"),
        utc_text(F.col("w.updated_at"), spark).alias("new_update"),
    )
    joined = bookmarks.join(winner, "name", "full_outer")
    has = F.col("new_update").isNotNull()
    return joined.select(
        "name",
        F.when(has, F.col("new_context")).otherwise(F.col("context")).alias("context"),
        F.when(has, F.col("new_update")).otherwise(F.col("last_update")).alias("last_update"),
    )


def upsert_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "bookmarks")
    write_version(table(spark, tables_dir, "job_bookmarks"), root)
    _, current = latest_version(spark, root)
    return write_version(upsert_context(current, table(spark, tables_dir, "bookmark_updates")), root)


# Bookmark times are UTC text to the second; a fraction of a second follows
# only when the instant has one, so an advanced bookmark equals the latest
# fetch exactly and a rerun does not select that fetch again.
BOOKMARK_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def bookmark_text(ts: Column, spark: SparkSession) -> Column:
    whole = F.unix_micros(ts) % 1_000_000 == 0
    return F.when(whole, utc_text(ts, spark)).otherwise(utc_text(ts, spark, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def bookmark_instant(bookmarks: DataFrame, job: str):
    """The job's bookmark as a UTC instant, or None (missing row, NULL or
    unreadable text).  One scalar comes to the driver."""
    row = bookmarks.filter(F.col("name") == job).select(
        parse_utc(F.col("last_update"), BOOKMARK_FORMAT).alias("t")
    ).first()
    return row["t"] if row else None


def resume_from_bookmark(pages: DataFrame, bookmark_root: str, job: str, out_path: str) -> DataFrame:
    """Select the pages fetched after the job's bookmark (all pages when
    it has none), write the selection, then advance the bookmark to the
    latest selected fetch.  A rerun selects nothing; a stop before the
    bookmark is written repeats the same selection."""
    spark = pages.sparkSession
    _, marks = latest_version(spark, bookmark_root)
    since = bookmark_instant(marks, job) if marks is not None else None
    selected = pages if since is None else pages.filter(F.col("fetched_at") > F.lit(since))
    selected = selected.select("page_id", "source", "run_id", "fetched_at")
    selected.write.mode("overwrite").parquet(out_path)
    done = spark.read.parquet(out_path)
    advanced = done.agg(F.max("fetched_at").alias("t")).filter(F.col("t").isNotNull()).select(
        F.lit(job).alias("name"), bookmark_text(F.col("t"), spark).alias("last_update")
    )
    if not advanced.isEmpty():
        if marks is None:
            new_marks = advanced.select("name", F.lit(None).cast("string").alias("context"), "last_update")
        else:
            kept = marks.filter(F.col("name") != job)
            old = marks.filter(F.col("name") == job).select("name", "context")
            new_marks = kept.unionByName(
                advanced.join(old, "name", "left").select("name", "context", "last_update")
            )
        write_version(new_marks, bookmark_root)
    return done


def resume_from_bookmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "bookmarks")
    write_version(table(spark, tables_dir, "job_bookmarks"), root)
    pages = table(spark, tables_dir, "fetched_pages")
    return resume_from_bookmark(pages, root, "listing_refresh", fresh_dir(spark, "resumed_pages"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
READ_CONTEXT_SQL = """
SELECT j.name, coalesce(b.context, '0') AS context
FROM (SELECT DISTINCT job_name AS name FROM backfill_ranges) j LEFT JOIN job_bookmarks b USING (name)
"""

UPSERT_CONTEXT_SQL = """
WITH w AS (SELECT name, context, updated_at FROM (
             SELECT *, row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, update_id DESC) AS rn
             FROM bookmark_updates) WHERE rn = 1)
SELECT coalesce(b.name, w.name) AS name,
       CASE WHEN w.name IS NOT NULL THEN w.context ELSE b.context END AS context,
       CASE WHEN w.name IS NOT NULL THEN strftime(timezone('UTC', w.updated_at), '%Y-%m-%d %H:%M:%S')
            ELSE b.last_update END AS last_update
FROM job_bookmarks b FULL OUTER JOIN w ON b.name = w.name
"""

RESUME_FROM_BOOKMARK_SQL = """
WITH b AS (SELECT max(try_strptime(last_update || ' +0000', '%Y-%m-%d %H:%M:%S %z')) AS t
           FROM job_bookmarks WHERE name = 'listing_refresh')
SELECT page_id, source, run_id, fetched_at FROM fetched_pages, b WHERE b.t IS NULL OR fetched_at > b.t
"""
