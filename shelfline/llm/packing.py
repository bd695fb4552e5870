"""Pack tokenized documents into training sequences of one length, without padding."""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm.tokens import Piece, pieces
from shelfline.session import table

LENGTH = 4096  # tokens in a sequence
END = 2  # token after each document
POOL = 1 << 20  # tokens from which a task fills its sequences
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 1 << 19  # words whose tokens a worker remembers
TOGETHER = 200  # new words encoded in one call

#: Bytes by what the tokenizer surely splits at: 0 white space, 1 ASCII letters, 2 ASCII
#: digits and signs, 3 all others, which may belong to either side.
KIND = np.array(
    [0 if b in b" \t\n\v\f\r" else 3 if b >= 128 or b == ord("'") else 1 if chr(b).isalpha() else 2
     for b in range(256)], np.uint8
)
SCHEMA = "start long, ids array<int>, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts. A word always has the same tokens, so each distinct
    one is encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        words = self.tokenizer.get_vocab(with_added_tokens=False)
        self.last = np.zeros(max(words.values()) + 1, bool)  # tokens that end a word
        self.last[[i for word, i in words.items() if word.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        #: The number of each known word; the ids of all of them, and where each one's end.
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _store(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        first = len(self.known)
        self.known.update(zip(words, range(first, first + len(words))))
        self.ends.frombytes((ends + len(self.ids)).tobytes())
        self.ids.frombytes(ids.tobytes())

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if word.isalpha()]
        rest = [word for word in words if not word.isalpha()]
        groups = [plain[i : i + TOGETHER] for i in range(0, len(plain), TOGETHER)]
        for group, found in zip(groups, self._encode([" ".join(group) for group in groups])):
            ids = np.array(found, np.uint32)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(group):
                self._store(group, ids, ends)
            else:  # lower-casing has split a letter
                rest.extend(group)
        found = self._encode(rest)
        self._store(rest, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([*map(len, found)], dtype=np.int64))

    def __call__(self, piece: Piece) -> list[np.ndarray]:
        """The ids of each text of a piece."""
        if b"<|" in piece.data.tobytes():  # may be a special token, whose signs aren't split
            cut = piece.offsets.tolist()
            texts = [piece.data[a:b].tobytes().decode() for a, b in zip(cut, cut[1:])]
            return [np.array(ids, np.uint32) for ids in self._encode(texts)]
        kind = np.zeros(len(piece.data) + 2, np.uint8)
        kind[1:-1] = KIND[piece.data]
        before, after = kind[:-1], kind[1:]
        edge = ((before == 0) != (after == 0)) | ((before ^ after) == 3)
        edge[piece.offsets] = True
        edges = np.flatnonzero(edge)
        visible = after[edges[:-1]] > 0
        starts, ends = edges[:-1][visible], edges[1:][visible]
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(piece.data[kind[1:-1] > 0])
        ).dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        self._learn([name for name in names if name not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        at = numbers[words.indices.to_numpy()]
        known = np.frombuffer(self.ends, np.int64)
        counts = known[at + 1] - known[at]
        total = np.append(0, np.cumsum(counts))
        ids = np.frombuffer(self.ids, np.uint32)[np.arange(total[-1]) + np.repeat(known[at] - total[:-1], counts)]
        return np.split(ids, total[np.searchsorted(starts, piece.offsets[1:-1])])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One for all tasks of a Python worker, so that they share the known words."""
    return WordTokens(path)


def fill(capacity: int, lengths: Iterable[tuple[int, int]]) -> dict[int, int]:
    """How many pieces of each length come closest to a capacity without going
    beyond it; ``lengths`` gives the lengths and how many pieces there are.

    Bit n of ``sums`` says whether some pieces add up to n. The search ends once
    they fill the capacity; the choices are read backwards from the best sum.
    """
    sums, steps, room = 1, [], (1 << capacity + 1) - 1
    for length, count in lengths:
        left, batch = min(count, capacity // length), 1
        while left and not sums >> capacity:
            batch = min(batch, left)
            steps.append((length, batch, sums))
            sums |= sums << length * batch & room
            left, batch = left - batch, batch * 2
        if sums >> capacity:
            break
    best, chosen = sums.bit_length() - 1, {}
    for length, batch, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] = chosen.get(length, 0) + batch
            best -= length * batch
    return chosen


class Pool:
    """Pieces of documents that wait for a place, by their length."""

    def __init__(self):
        self.by_length: dict[int, list] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, doc, ids: np.ndarray, start: int) -> None:
        """Let the tokens of a document from ``start`` on wait."""
        length = len(ids) - start
        if length:
            if length not in self.by_length:
                self.by_length[length] = []
                insort(self.lengths, length)
            self.by_length[length].append((doc, ids, start))
            self.tokens += length

    def take(self, length: int, most: int) -> tuple:
        """The first ``most`` tokens of a piece of this length; the rest waits on."""
        waiting = self.by_length[length]
        doc, ids, start = waiting.pop()
        if not waiting:
            del self.by_length[length]
            del self.lengths[bisect_left(self.lengths, length)]
        self.tokens -= length
        if length > most:
            self.add(doc, ids, start + most)
        return doc, ids, start, min(length, most)

    def sequence(self, capacity: int) -> list[tuple]:
        """Pieces that fill one sequence: the longest, those that fit best beside
        it and, if they leave room, the beginning of one more."""
        longest = self.lengths[-1]
        chosen = [self.take(longest, capacity)]
        room = capacity - chosen[0][3]
        shorter = self.lengths[: bisect_right(self.lengths, room)]
        best = fill(room, ((n, len(self.by_length[n])) for n in reversed(shorter)))
        for length, count in best.items():
            chosen.extend(self.take(length, length) for _ in range(count))
            room -= length * count
        if room:
            chosen.append(self.take(self.lengths[bisect_left(self.lengths, room)], room))
        return chosen

    def sequences(self, length: int, keep: int) -> Iterator[list[tuple]]:
        """Full sequences until fewer than ``keep`` tokens wait. The last ones may
        be shorter, by powers of two, so that they need no padding either."""
        while self.tokens > keep:
            yield self.sequence(length if self.tokens >= length else 1 << self.tokens.bit_length() - 1)


def _pack(path: str, length: int, end: int) -> Callable:
    def rows(sequence: list[tuple], number: int) -> Iterator[tuple]:
        offset = 0
        for doc, ids, start, size in sequence:
            yield doc, start, ids[start : start + size], len(ids), number, offset
            offset += size

    def batch(packed: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        doc, start, ids, tokens, number, offset = zip(*packed)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
        longs = [pa.array(column, pa.int64()) for column in (start, tokens, number, offset)]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, id_type), longs[0], lists, *longs[1:]],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pool, id_type = word_tokens(path), Pool(), pa.int64()
        number = TaskContext.get().partitionId() << 40
        last = np.array([end], np.uint32)
        packed: list[tuple] = []

        def sequences() -> Iterator[list[tuple]]:
            nonlocal id_type
            for arrived in batches:
                docs = arrived.column(0)
                id_type = docs.type
                for piece in pieces(arrived.column(1)):
                    own = docs.slice(piece.first_row, len(piece)).to_pylist()
                    for doc, ids in zip(own, encode(piece)):
                        pool.add(doc, np.concatenate([ids, last]), 0)
                    yield from pool.sequences(length, POOL)
            yield from pool.sequences(length, 0)

        for sequence in sequences():
            packed.extend(rows(sequence, number))
            number += 1
            if number % (POOL // length) == 0:
                yield batch(packed, id_type)
                packed = []
        if packed:
            yield batch(packed, id_type)

    return pack


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Place the tokens of all documents in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a vocabulary file with word ends, which every
    executor can read. Each document is its tokens and ``end``; a null or empty
    text is ``end`` alone, and repeated rows are packed each time. Each row of
    the result is a piece of a document: its ``ids``, where it starts in the
    document (``start``, of ``doc_tokens``) and in the sequence (``offset``). An
    empty table gives no rows; other columns don't matter.

    Each task packs the documents that it reads, choosing from about ``POOL``
    waiting tokens, so nothing is shuffled and memory stays the same for any
    input. A sequence takes the longest waiting piece and those lengths that
    fill the rest most closely; a document is cut only where it is longer than
    the room or where no lengths fill it. Every sequence is full. A task's last
    tokens make sequences whose lengths are powers of two.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        _pack(tokenizer, length, end), f"doc_id {id_type}, {SCHEMA}"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ids of each piece by their number and checksum."""
    for batch in batches:
        ids = batch.column("ids")
        values, cut = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy())).tolist()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(cut, cut[1:])]
        sizes = pc.cast(ids.value_lengths(), pa.int64())
        names = ["doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), sizes, pa.array(sums, pa.int64()), *map(batch.column, names)],
            ["doc_id", "start", "length", "ids_crc32", *names],
        )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document are placed."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(table(spark, tables_dir, "documents"), path).mapInArrow(
        _checksums,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )
