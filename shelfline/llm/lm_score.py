"""Score texts with a language model that mixes bit predictors of several contexts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import written
from shelfline.llm.tokens import BASE, VISIBLE, Piece, Words, find, mix, pieces
from shelfline.session import table

ORDERS = (1, 2, 3, 5)  # bytes of context that each predictor sees
NEAR = 3  # bytes of context whose grams stand in one row
SETS = 256 * (len(ORDERS) + 1)  # of mixing weights
PASSES = 6  # over all contexts, to fit the mixing weights
BATCH_ROWS = 1 << 19  # grams that are handled together
FREQUENT = 1 << 18  # words scored from a broadcast table; all others are joined
FREQUENT_GRAMS = 1 << 21  # the same for grams
SPACE = 32
BLANK = int.from_bytes(b" " * (max(ORDERS) + 1))


def end_of_text() -> int:
    """The hash of the token that ends each text: the word without characters."""
    return int(mix(np.zeros(1, np.uint64)).view(np.int64)[0])


def byte_grams(piece: Piece, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts, in sequence, with the five bytes before it, and
    where each text begins among them.

    A gram is a number with the byte itself in its lowest eight bits and the
    bytes before it above, the nearest lowest. Each word ends in a space, a second
    space ends the text, and spaces stand before it.
    """
    sizes = words.ends - words.starts
    word = np.repeat(np.arange(len(sizes)), sizes)
    texts = np.arange(len(piece) + 1)
    firsts = np.concatenate([[0], np.cumsum(sizes)])[words.first] + words.first + texts
    data = np.full(firsts[-1], SPACE, np.int64)
    data[np.arange(len(word)) + (np.arange(len(sizes)) + words.row)[word]] = words.folded[VISIBLE[piece.data]]
    grams = data.copy()
    for back in range(1, max(ORDERS) + 1):
        grams[back:] |= data[:-back] << 8 * back
    for at in range(max(ORDERS)):
        own = (firsts[:-1] + at)[firsts[:-1] + at < firsts[1:]]
        inside = (1 << 8 * (at + 1)) - 1
        grams[own] = grams[own] & inside | BLANK & ~inside
    return grams, firsts


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _learn(batch: pa.RecordBatch, piece: Piece) -> np.ndarray:
    """Which texts of a piece the model learns from."""
    return ~batch.column("held_out").slice(piece.first_row, len(piece)).to_numpy(zero_copy_only=False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch and how often training texts have them."""
    for batch in batches:
        found = []
        for piece in pieces(batch.column("text")):
            learn = _learn(batch, piece)
            words = Words(piece, VISIBLE)
            hashes, of = np.unique(words.hashes, return_inverse=True)
            counts = np.bincount(of, learn[words.row], minlength=len(hashes)).astype(np.int64)
            found.append(pa.table([hashes.view(np.int64), counts], ["hash", "count"]))
            found.append(pa.table([[end_of_text()], [int(learn.sum())]], ["hash", "count"]))
        if found:
            grouped = pa.concat_tables(found).group_by("hash", use_threads=False)
            yield from grouped.aggregate([("count", "sum")]).rename_columns(["hash", "count"]).to_batches()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct grams, how often training texts have them, and how often all do."""

    def batch_of(keys: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(x) for x in (keys >> 1, met * (keys & 1), met)]
        return pa.RecordBatch.from_arrays(columns, ["gram", "count", "met"])

    found, size = [], 0
    for batch in batches:
        for piece in pieces(batch.column("text")):
            grams, firsts = byte_grams(piece, Words(piece, VISIBLE))
            learnt = np.repeat(_learn(batch, piece), np.diff(firsts))
            found.append(np.unique(grams << 1 | learnt, return_counts=True))
            size += len(found[-1][0])
            if size > 8 * BATCH_ROWS:
                found = [totals(*map(np.concatenate, zip(*found)))]
                size = len(found[0][0])
                if size > 4 * BATCH_ROWS:
                    yield batch_of(*found[0])
                    found, size = [], 0
    if found:
        yield batch_of(*totals(*map(np.concatenate, zip(*found))))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Grams, their counts and how often they were met, with all grams of a near
    context together."""
    for batch in batches:
        column = batch.column("grams")
        ends = np.cumsum(column.value_lengths().to_numpy())
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + BATCH_ROWS, "right")))
            yield [x.to_numpy() for x in column.slice(row, end - row).flatten().flatten()]
            row = end


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grams, counts, _ in _contexts(batches):
        columns = map(pa.array, totals(grams & (1 << 8 * NEAR) - 1, counts))
        yield pa.RecordBatch.from_arrays(list(columns), ["gram", "count"])


@dataclass
class Mixer:
    """Bytes after each context shorter than ``NEAR`` with their counts, and
    weights by the bits before and the number of contexts seen before."""

    short: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray

    def bits(self, grams: np.ndarray, counts: np.ndarray, own: int) -> Iterator[tuple]:
        """For each bit of the grams' last bytes, highest first: the bit, its set of
        weights, and each predictor's log odds of a one, from counts of which
        ``own`` is taken out. All grams of a near context must be given."""
        tables = []
        for order in ORDERS:
            keys = grams & (1 << 8 * (order + 1)) - 1
            if order < NEAR:
                known, times = self.short[order]
                at = np.searchsorted(known, keys)
            else:
                known, at = np.unique(keys, return_inverse=True)
                times = np.bincount(at, counts, minlength=len(known))
            tables.append((known, times, at))
        for left in range(7, -1, -1):
            bit = grams >> left & 1
            inputs, contexts = np.empty((len(ORDERS), len(grams))), np.zeros(len(grams), np.int64)
            for k, (known, times, at) in enumerate(tables):
                start = np.diff(known >> left + 1, prepend=-1) != 0
                first, run = np.flatnonzero(start), (np.cumsum(start) - 1)[at]
                seen = np.add.reduceat(times, first)[run] - own
                ones = np.add.reduceat(times * (known >> left & 1), first)[run] - own * bit
                inputs[k] = np.log((ones + 0.4) / (seen - ones + 0.4))
                contexts += seen > 0
            before = (grams & 255 | 256) >> left + 1
            yield bit, before * (len(ORDERS) + 1) + contexts, inputs

    def odds(self, chosen: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return np.einsum("nk,kn->n", self.weights[chosen], inputs)

    def score(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 of the probability of each gram's last byte after the others."""
        total = np.zeros(len(grams))
        for bit, chosen, inputs in self.bits(grams, counts, 0):
            odds = self.odds(chosen, inputs)
            total -= np.logaddexp(0, np.where(bit == 1, -odds, odds))
        return total / np.log(10)


def _slopes(mixer: Mixer) -> Callable:
    """First and second derivatives of the training texts' log probability by each
    set of weights. Every byte is predicted from counts without itself."""

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(ORDERS)
        sums = np.zeros((n + 1, n, SETS))
        for grams, counts, _ in _contexts(batches):
            grams, counts = grams[counts > 0], counts[counts > 0]
            for bit, chosen, inputs in mixer.bits(grams, counts, 1) if len(grams) else ():
                chance = 1 / (1 + np.exp(-mixer.odds(chosen, inputs)))
                error, spread = counts * (bit - chance), counts * chance * (1 - chance)
                for i in range(n):
                    sums[n, i] += np.bincount(chosen, error * inputs[i], SETS)
                    for j in range(i + 1):
                        sums[i, j] += np.bincount(chosen, spread * inputs[i] * inputs[j], SETS)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "value"])

    return slopes


def train_mixer(contexts: DataFrame) -> Mixer:
    """Fit the bit model to the grams of running text.

    Counts of short contexts, of which there are few whatever the input, go to
    every task; those of longer ones stay in the table. The mixing weights
    minimise the coding cost of all training bytes by Newton's method.
    """
    short = contexts.mapInArrow(_count_short, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    grams, counts = (column.to_numpy() for column in short.toArrow().columns)
    n = len(ORDERS)
    mixer = Mixer(
        {k: totals(grams & (1 << 8 * (k + 1)) - 1, counts) for k in ORDERS if k < NEAR}, np.full((SETS, n), 1 / n)
    )
    for _ in range(PASSES):
        found = contexts.mapInArrow(_slopes(mixer), "at long, value double").groupBy("at").agg(F.sum("value")).toArrow()
        sums = np.zeros((n + 1, n, SETS))
        sums.ravel()[found[0].to_numpy()] = found[1].to_numpy()
        lower = np.moveaxis(sums[:n], 2, 0)
        curves = lower + np.tril(lower, -1).transpose(0, 2, 1) + np.eye(n)
        slopes = sums[n].T + 1 / n - mixer.weights  # sets met rarely stay near the mean of all predictors
        mixer.weights += np.clip(np.linalg.solve(curves, slopes[..., None])[..., 0], -1, 1)
    return mixer


def _score_grams(mixer: Mixer) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts, met in _contexts(batches):
            columns = [pa.array(x) for x in (grams, met, mixer.score(grams, counts))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "met", "score"])

    return score


def _most_frequent(scores: DataFrame, limit: int) -> pa.Table:
    """The grams met most often, at most so many, by hash."""
    times = scores.groupBy("met").count().toArrow().sort_by([("met", "descending")])
    fit = np.flatnonzero(np.cumsum(times["count"].to_numpy()) <= limit)
    least = times["met"][int(fit[-1])].as_py() if len(fit) else None
    return scores.filter(F.col("met") >= F.lit(least)).select("hash", "score").toArrow().sort_by("hash")


class Lookup:
    """Finds grams in a sorted array. Most are met at once in a table by hash;
    those that lost their place there to another are searched for."""

    def __init__(self, known: np.ndarray):
        self.known, self.shift = known, np.uint64(62 - len(known).bit_length())
        self.places = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.places[self._slots(known)] = np.arange(len(known))

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(BASE) >> self.shift).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each gram stands, and whether it is there."""
        if not len(self.known):
            return find(self.known, grams)
        at = self.places[self._slots(grams)]
        there = self.known[at] == grams
        others = np.flatnonzero(~there)
        at[others], there[others] = find(self.known, grams[others])
        return at, there


def _score(known: np.ndarray, values: np.ndarray, grams: np.ndarray, gram_scores: np.ndarray) -> Callable:
    """Add up the scores of frequent words and grams; others are listed."""

    def listed(hashes: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(grams)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words, n = Words(piece, VISIBLE), len(piece)
                hashes = words.hashes.view(np.int64)
                at, common = find(known, hashes)
                sums = [np.bincount(words.row[common], v[at[common]], minlength=n) for v in values]
                other_words = listed(hashes[~common], words.row[~common], n)
                own_grams, firsts = byte_grams(piece, words)
                at, common = lookup.find(own_grams)
                found = gram_scores[at] if len(grams) else np.zeros(len(at))
                others = np.flatnonzero(~common)
                found[others] = 0
                sums.append(np.add.reduceat(found, firsts[:-1]))
                other_grams = listed(own_grams[others], np.searchsorted(firsts, others, "right") - 1, n)
                own = batch.slice(piece.first_row, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("id"), own.column("held_out"), pa.array(words.counts), *map(pa.array, sums),
                        other_words, other_grams,
                    ],
                    ["id", "held_out", "n_words", "n_known", "base", "score", "other_words", "other_grams"],
                )

    return score


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of each text under two models of its words, which are
    separated by white space, with A-Z lower-cased, and followed by an end token.

    Both learn from the texts that aren't ``held_out``. ``base_score`` is that of
    word counts plus one. ``score`` reads the text byte by byte: each bit is
    predicted from the one to five bytes before, across words, and the
    predictions are mixed by weights that the bits before it choose. So the
    order of words counts, and new words cost what their letters tell.

    A byte's probability depends on the five bytes before it alone, so it is
    worked out once for each distinct gram of six bytes and looked up in the texts.

    Null texts count as empty: an end token alone. Rows are scored one by one, so
    repeated rows and null ids do no harm.
    """
    texts = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text")
    )
    counted = texts.mapInArrow(_count_words, "hash long, count long").groupBy("hash")
    words = written(counted.agg(F.sum("count").alias("count")), "words")
    n, v = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    bases = words.select(
        "hash", "count",
        (F.col("count") > 0).cast("double").alias("known"),
        F.log10((F.col("count") + 1) / F.lit(float(n + v + 1))).alias("base"),
    )
    near = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * NEAR) - 1)).alias("near")
    counted = texts.mapInArrow(_count_grams, "gram long, count long, met long").groupBy(near, "gram")
    grams = counted.agg(F.sum("count").alias("count"), F.sum("met").alias("met"))
    contexts = written(
        grams.groupBy("near").agg(F.collect_list(F.struct("gram", "count", "met")).alias("grams")), "contexts"
    )
    scores = written(
        contexts.mapInArrow(_score_grams(train_mixer(contexts)), "hash long, met long, score double"), "scores"
    )
    frequent = bases.orderBy(F.desc("count"), "hash").limit(FREQUENT).toArrow().sort_by("hash")
    values = np.array([frequent[c].to_numpy() for c in ("known", "base")])
    frequent_grams = _most_frequent(scores, FREQUENT_GRAMS)
    schema = (
        "id long, held_out boolean, n_words long, n_known double, base double, score double, "
        "other_words array<long>, other_grams array<long>"
    )
    score = _score(frequent["hash"].to_numpy(), values, *(c.to_numpy() for c in frequent_grams.columns))
    parts = written(texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "parts")

    def others(column: str, known: DataFrame, sums: list[str]) -> DataFrame:
        listed = parts.select("row", F.explode(column).alias("hash")).join(known, "hash")
        return listed.groupBy("row").agg(*[F.sum(c).alias(f"other_{c}") for c in sums])

    end = bases.filter(F.col("hash") == end_of_text()).first()
    total = lambda own, other, last=0.0: F.col(own) + F.coalesce(f"other_{other}", F.lit(0.0)) + F.lit(last)
    every = parts.join(others("other_words", bases, ["known", "base"]), "row", "left")
    return every.join(others("other_grams", scores, ["score"]), "row", "left").select(
        F.col("id").alias(doc_id), "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        total("n_known", "known", end["known"] if end else 0.0).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        total("base", "base", end["base"] if end else 0.0).alias("base_score"),
        total("score", "score").alias("score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(table(spark, tables_dir, "documents"), held_out)
