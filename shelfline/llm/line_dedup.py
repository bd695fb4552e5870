"""Delete runs of lines that stood in a document before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import SPACES, let, words, written
from shelfline.session import table

RUN = 3  # lines that a repeated run of very short lines has at least
WORDS = 5  # with which a run of fewer lines, or a single line, counts as well


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _runs(text: Column) -> Column:
    """For every line of ``WORDS`` words, and around shorter lines every ``RUN``
    consecutive lines with text and every fewer with ``WORDS`` words: their
    positions, a hash of them all and the smallest hash of a line, which is their
    fingerprint."""
    hashed = F.filter(
        F.transform(
            _lines(text),
            lambda line, i: F.struct(
                i.alias("at"),
                F.when(F.trim(line, F.lit(SPACES)) != "", F.xxhash64(line)).alias("hash"),
                F.crc32(line.cast("binary")).alias("check"),
                F.size(words(line)).alias("words"),
            ),
        ),
        lambda line: line["hash"].isNotNull(),
    )

    def run(lines: Column, start: Column, length: int) -> Column:
        own = [F.get(lines, start + i) for i in range(length)]
        found = F.struct(
            F.array(*[line["at"] for line in own]).alias("lines"),
            F.xxhash64(*[line["hash"] for line in own], *[line["check"] for line in own]).alias("run"),
            (F.least(*[line["hash"] for line in own]) if length > 1 else own[0]["hash"]).alias("fingerprint"),
        )
        enough = own[-1].isNotNull()
        if length < RUN:
            enough = enough & (sum((line["words"] for line in own), F.lit(0)) >= WORDS)
        if length > 1:  # lines that count by themselves need no longer run
            enough = enough & (F.least(*[line["words"] for line in own]) < WORDS)
        return F.when(enough, found)

    return let(
        hashed,
        lambda lines: F.filter(
            F.flatten(
                F.transform(
                    lines,
                    lambda line, start: F.array(*[run(lines, start, n) for n in range(1, RUN + 1)]),
                )
            ),
            lambda found: found.isNotNull(),
        ),
    )


def repeated_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``version`` and ``removed``: the positions of each document's lines
    that lie in a run seen before, of five or more words or three or more lines.

    The smallest line hash of each run is its fingerprint: equal runs have equal
    ones, so only runs around a fingerprint that occurs elsewhere are compared
    in full. Equal runs that follow each other make up the longer match. The
    first of equal runs, by document id and position, stays.
    """
    runs = written(
        docs.select(
            F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.explode(_runs(F.col(text))).alias("r")
        ).select("id", "version", "r.*").distinct(),
        "runs",
    )
    shared = runs.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1")
    near = runs.join(shared, "fingerprint", "left_semi")
    place = F.struct("id", "version", "lines")
    first = near.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = near.join(first, "run").filter(place > F.col("first"))
    return later.groupBy("id", "version").agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("removed")
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete from each document the runs of lines that an earlier document, or
    the same one further up, has as well. Adds ``n_removed``. A single line is a
    run from five words on; shorter lines go only with repeated neighbours, as
    two lines with five words or as three lines.

    Lines without text are left as they are and don't interrupt a run. Null and
    empty texts stay. Rows equal in id and text count as one document; ids may
    be null and then come first.
    """
    repeated = repeated_lines(docs, doc_id, text)
    removed = repeated.toDF("_id", "_version", "_removed")
    same = docs[doc_id].eqNullSafe(removed["_id"]) & (F.xxhash64(docs[text]) == removed["_version"])
    lines = _lines(docs[text])
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    shorter = let(lines, lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n"))
    return docs.join(removed, same, "left").select(
        *[
            F.when(F.col("_removed").isNotNull(), shorter).otherwise(docs[c]).alias(c) if c == text else docs[c]
            for c in docs.columns
        ],
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat, and how many went."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
