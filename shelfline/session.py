"""Session-level helpers shared by all jobs: table access, work folders,
partition spreading, checked broadcasts and time-zone-safe expressions."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast; larger sides use a shuffle join.
BROADCAST_MAX_ROWS = 200_000

# Rows per output file of a partitioned table; a partition with more rows is
# split over several files, written by several tasks.
ROWS_PER_FILE = 500_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either setting gets a private temporary
    folder, which is then registered as its checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    path = tempfile.mkdtemp(prefix="shelfline-")
    sc.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work folder, one per run."""
    return f"{work_dir(spark)}/shelfline/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Round-robin a table scan over the cluster when its files are too few to
    keep every core busy, or to give each task about ``rows_per_task`` rows.

    Large inputs already split into many partitions pass through without
    a shuffle. Anything but a plain scan passes through as well: counting its
    partitions would run it.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    steps = df._jdf.queryExecution().optimizedPlan().toString()
    if any(step in steps for step in ("Join", "Aggregate", "Repartition", "Distinct", "Window", "MapInArrow")):
        return df
    tasks = max(cores, -(-df.count() // rows_per_task)) if rows_per_task else cores
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks)
    return df


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most
    ``max_rows`` rows; otherwise leave the join to a shuffle strategy."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def dealt_by(df: DataFrame, keys: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Deal rows over tasks before a write partitioned by ``keys``: all rows of
    one partition go to one task, or to ``ceil(rows / rows_per_file)`` tasks if
    there are more.

    A first, cheap pass counts rows per partition over the key columns; the
    result is broadcast behind a size check. Large partitions are split by a
    hash of the whole row, so one hot partition cannot pin a single task, and a
    retried task rewrites exactly the same rows.
    """
    splits = df.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(rows_per_file))).cast("int").alias("_splits")
    )
    side = small_side(splits.withColumnsRenamed({k: f"_of{k}" for k in keys}))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of{key}"))
    salted = df.join(side, same, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_splits"))
    )
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.repartition(tasks, *keys, "_salt").select(*[f"`{c}`" for c in df.columns])


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_wall(ts: Column, spark: SparkSession) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``,
    whatever the session time zone."""
    return F.convert_timezone(
        F.lit(session_zone(spark)), F.lit("UTC"), ts.cast("timestamp_ntz")
    )


def utc_text(ts: Column, spark: SparkSession, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant in UTC."""
    return F.date_format(utc_wall(ts, spark), fmt)


def utc_date(ts: Column, spark: SparkSession) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts, spark))


def parse_utc(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Read wall-clock text as a UTC instant; bad text gives NULL."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def parse_offset_instant(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss +HHMM`` text as an instant."""
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z"))
