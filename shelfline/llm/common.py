"""Column expressions and table helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import fresh_dir

SPACES = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def swap(text: Column, characters: str, by: str) -> Column:
    """A text, empty for null, with each of the given characters replaced. A
    chain of plain replacements is several times faster than a pattern."""
    text = F.coalesce(text, F.lit(""))
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words(text: Column) -> Column:
    """The runs of non-white-space characters of a text; none for null."""
    return F.array_remove(F.split(swap(text, SPACES[1:], " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


@contextmanager
def holding(spark: SparkSession, setting: str, value: str):
    """Give a session setting another value for a while."""
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a result into a new folder of the shared work folder and read it
    back: later steps survive the loss of the executors that made it, and the
    shuffle files behind it are dropped at once."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    with holding(spark, CLEANUP, "true"):
        df.write.parquet(path)
    _made[path.rpartition("/")[2]] = path
    return spark.read.schema(df.schema).parquet(path)


#: Folders that ``written`` made in this process, by their unique names.
_made: dict[str, str] = {}


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``written`` made in this process and
    nothing reads again. Files of any other table stay."""
    files = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    names = {name.split("/")[-2] for name in df.inputFiles()}
    for name in names & _made.keys():
        path = files.Path(_made.pop(name))
        path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str], totals: dict[str, str]
) -> DataFrame:
    """Add running totals over rows in a global order, without bringing any
    group into one task.

    ``totals`` maps each new column to the long column whose values in earlier
    rows of the same group it sums (the row itself is excluded). Rows are
    range-partitioned by ``group`` and ``order``, so a group with a third of
    all rows spreads over many partitions; each partition adds up its own rows,
    and the partitions' totals, a few numbers each, give the offsets. Rows that
    tie in every column of ``order`` may follow each other in any order.
    """
    part = "_part"
    placed = written(
        df.repartitionByRange(*group, *order).withColumn(part, F.spark_partition_id()),
        "ranges",
    )
    keys = [part, *group]
    sums = placed.groupBy(keys).agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}") for n in totals],
    )
    same = F.lit(True)
    for key in keys:
        same = same & placed[key].eqNullSafe(offsets[f"_{key}"])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    own = placed.withColumns(
        {n: F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in totals.items()}
    )
    joined = own.join(offsets, same)
    return joined.select(
        *df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in totals]
    )
