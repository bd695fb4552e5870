"""Remove long byte strings that occur more than once, by refining buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import discard, written
from shelfline.llm.tokens import INVERSES, Piece, combine, mix, pieces, prefix_hashes, span_hashes
from shelfline.session import table

LENGTH = 200  # bytes of a string that may not repeat
GRAM = 64  # bytes that make up an initial bucket


def buckets(piece: Piece) -> np.ndarray:
    """The initial bucket of each position: a hash of its next ``GRAM`` bytes."""
    prefix = prefix_hashes(piece.data)
    size = max(0, len(piece.data) - GRAM + 1)
    return mix((prefix[GRAM:] - prefix[:size]) * INVERSES(size)) if size else prefix[:0]


def refine(initial: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Buckets of whole strings, from those of the initial buckets that tile them."""
    offsets = [*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM]
    tiles = np.stack([initial[starts + offset] for offset in offsets], axis=1).ravel()
    return combine(tiles, len(offsets), np.arange(len(starts)) * len(offsets))


def _least(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` consecutive values."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the strings of each text that follow each other and whose smallest
    initial bucket, the leftmost if there are several, is at the same place.
    Equal strings have equal ones, and two in one text are in two segments."""
    for batch in batches:
        row = 0
        for piece in pieces(batch.column("text")):
            own = batch.slice(row, len(piece))
            row += len(piece)
            counts = np.maximum(np.diff(piece.offsets) - LENGTH + 1, 0)
            if not counts.any():
                continue
            initial = buckets(piece)
            least = _least(initial, LENGTH - GRAM + 1)
            change = np.ones(len(least) + 1, bool)
            change[1:-1] = (least[1:] != least[:-1]) | (initial[: len(least) - 1] == least[:-1])
            inside = np.zeros(len(piece.data) + 1, np.int8)
            np.add.at(inside, piece.offsets[:-1][counts > 0], 1)
            np.add.at(inside, (piece.offsets[:-1] + counts)[counts > 0], -1)
            change[piece.offsets[:-1][counts > 0]] = True
            valid = np.cumsum(inside)[: len(least)] > 0
            starts = np.flatnonzero(change[:-1] & valid)
            text = np.searchsorted(piece.offsets, starts, "right") - 1
            last = (piece.offsets[:-1] + counts)[text]
            ends = np.minimum(np.append(starts[1:], len(least)), last)
            whole = span_hashes(prefix_hashes(piece.data), starts, ends + LENGTH - 1)
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("id").take(at),
                    own.column("version").take(at),
                    pa.array(starts - piece.offsets[text]),
                    pa.array(ends - starts),
                    pa.array(least[starts].view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                ["id", "version", "at", "n", "bucket", "whole"],
            )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The refined bucket of every string of the listed segments, and its place:
    the segment's number, the string's in it, and a bit for segments that stand
    alone. A segment has fewer than 256 strings."""
    for batch in batches:
        row = 0
        for piece in pieces(batch.column("text")):
            segments = batch.column("segments").slice(row, len(piece))
            row += len(piece)
            text = np.repeat(np.arange(len(piece)), segments.value_lengths().to_numpy())
            at, counts, number, alone = (
                segments.flatten().field(name).to_numpy() for name in ("at", "n", "number", "alone")
            )
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(at + piece.offsets[text], counts) + within
            place = np.repeat(number * 512 + alone, counts) + within * 2
            string = refine(buckets(piece), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(string), pa.array(place)], ["string", "place"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated strings out of each text."""
    for batch in batches:
        kept, removed, spans = [], [], []
        row = 0
        for piece in pieces(batch.column("text")):
            for i in range(len(piece)):
                data = piece.data[piece.offsets[i] : piece.offsets[i + 1]]
                runs = batch.column("runs")[row + i]
                if runs.is_valid and len(runs):
                    at, n = (runs.values.field(f).to_numpy() for f in ("at", "n"))
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + n + LENGTH - 1, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    removed.append(int(gone.sum()))
                    kept.append(data[~gone].tobytes())
                else:
                    spans.append(0)
                    removed.append(0)
                    kept.append(data.tobytes())
            row += len(piece)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"],
        )


def _with_lists(texts: DataFrame, rows: DataFrame, name: str, how: str) -> DataFrame:
    """Texts with the rows of each as a list; a text bounds the length of its own."""
    fields = [c for c in rows.columns if c not in ("id", "version")]
    lists = rows.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct(*fields)).alias(name)
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("version").eqNullSafe(F.col("_version"))
    return texts.join(lists, same, how).drop("_id", "_version")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes begin that begin elsewhere as well:
    ``id``, ``version``, the first such position ``at`` and how many follow (``n``).

    Each string is put in the smallest of its initial buckets. A bucket with one
    segment holds no repeats and is dropped, which leaves little of most corpora.
    Segments that are equal as a whole repeat in full. Where those of a bucket
    differ, one of each kind is refined into a bucket per string, named by the
    initial buckets at its later offsets, and only strings that still share one
    repeat. Buckets are counted, never gathered, so one may hold any number.
    """
    schema = "id long, version long, at long, n long, bucket long, whole long"
    segments = written(texts.mapInArrow(_segments, schema), "segments")
    counted = segments.groupBy("bucket").agg(
        F.count("*").alias("size"), (F.min("whole") != F.max("whole")).alias("differ")
    )
    shared = written(segments.join(counted.filter("size > 1"), "bucket").drop("size"), "shared")
    discard(segments)
    kinds = written(
        shared.filter("differ")
        .groupBy("bucket", "whole")
        .agg(F.min(F.struct("id", "version", "at", "n")).alias("first"), F.count("*").alias("size"))
        .select(
            "bucket", "whole", "first.*", (F.col("size") == 1).cast("long").alias("alone"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "kinds",
    )
    alone = kinds.filter("alone = 1")
    equal = shared.join(alone, ["bucket", "whole"], "left_anti").select("id", "version", "at", "n")
    strings = written(
        _with_lists(texts, kinds.drop("bucket", "whole"), "segments", "inner").mapInArrow(
            _strings, "string long, place long"
        ),
        "strings",
    )
    again = strings.groupBy("string").agg(F.count("*").alias("size")).filter("size > 1")
    partly = written(
        strings.filter("place % 2 = 1")
        .join(again, "string", "left_semi")
        .groupBy(F.expr("place div 512").alias("number"))
        .agg(F.sort_array(F.collect_list(F.expr("place % 512 div 2"))).alias("found")),
        "partly",
    )
    discard(strings)
    firsts = F.filter("found", lambda i, k: F.coalesce(F.get("found", k - 1) != i - 1, F.lit(True)))
    lasts = F.filter("found", lambda i, k: F.coalesce(F.get("found", k + 1) != i + 1, F.lit(True)))
    runs = partly.select("number", F.explode(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("run"))
    return equal.union(
        runs.join(alone, "number").select(
            "id", "version", F.expr("at + run.first"), F.expr("run.last - run.first + 1")
        )
    )


def drop_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a 200-byte string which also begins
    elsewhere, in another text or the same one.

    Returns ``id``, ``kept`` (the remaining bytes, which may cut characters),
    ``n_removed`` and ``n_spans``. Strings are judged on the input, so all of
    their occurrences go. Null texts count as empty; rows equal in id and text
    are copies of each other, so their long texts go. An id may be null.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")
    )
    cut = _with_lists(texts, repeated_runs(texts), "runs", "left")
    return cut.mapInArrow(_remove, "id long, kept binary, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document, as sizes and a digest."""
    kept = drop_repeated_strings(table(spark, tables_dir, "documents"))
    return kept.select(
        F.col("id").alias("doc_id"),
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
    )
