"""Packing: every token lies in one full sequence, and fillings are the best there are."""

import collections
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfline.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def made_up(n=300):
    """Invented texts of very different lengths, with signs that are hard to split."""
    rng = random.Random(7)
    words = ["it's", "\"'re-read'", "2024", "naïve", "İstanbul", "x'", "été", "a.b", "--", "漢字", "’tis", "<|ab|>", "a\x1cb"]
    words += ["".join(rng.choices("abcdeXY", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [rng.choice([" ", "\n", " ", "\t "]).join(rng.choices(words, k=rng.choice([1, 5, 50, 400]))) for _ in range(n)]
    texts += [None, "", " \n", "one " * 20_000, "<|endoftext|> kept <|ENDOFTEXT|>", "x" * 9000]
    return [(i, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 0)]


@pytest.mark.parametrize("length", [64, 4096])
def test_round_trip(spark, path, monkeypatch, length):
    docs = made_up()
    df = spark.createDataFrame(docs, "doc_id long, text string, start int").repartition(3)
    rows = packing.pack_documents(df, path, length).collect()
    own, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _ in docs[:-1]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        found = sorted(own[doc_id], key=lambda r: r.start)
        copies = 2 if doc_id == 0 else 1
        assert sum(len(r.ids) for r in found) == copies * len(ids)
        assert all(r.ids == ids[r.start : r.start + len(r.ids)] and r.doc_tokens == len(ids) for r in found)
        if copies == 1:
            assert list(itertools.chain.from_iterable(r.ids for r in found)) == ids
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = list(itertools.accumulate(len(r.ids) for r in pieces))
        assert [r.offset for r in pieces] == [0, *ends[:-1]]
        assert ends[-1] == length or ends[-1] < length and ends[-1].bit_count() == 1
    assert sum(sum(len(r.ids) for r in s) < length for s in sequences.values()) <= 3 * length.bit_length()


def test_fill_comes_closest():
    rng = random.Random(1)
    for _ in range(300):
        lengths = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(0, 4))}
        capacity = rng.randint(1, 60)
        each = [range(count + 1) for count in lengths.values()]
        sums = [sum(n * k for n, k in zip(lengths, counts)) for counts in itertools.product(*each)]
        chosen = packing.fill(capacity, lengths.items())
        assert all(count <= lengths[n] for n, count in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= capacity)


def test_few_documents_are_cut(spark, path):
    """Of many short documents hardly any is cut."""
    rng = random.Random(4)
    docs = [(i, "word " * rng.randint(1, 700)) for i in range(3000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(df, path).count()
    assert pieces <= 3000 + 15


def test_empty_table(spark, path):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_checksums_of_all_documents(spark, sf001):
    rows = packing.packed_pieces(spark, sf001).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:200]:
        ids = np.array(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
