"""Quality rules that run as a short-circuit cascade, cheapest rejections first."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import SPACES, let, words
from shelfline.session import table

WINDOW = 5  # words in a window that counts as repeated
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000  # documents on which the rules are timed
SAMPLE_CHARS = 20_000  # of the longest document among them


def _lines(text: Column) -> Column:
    split = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.filter(split, lambda line: F.trim(line, F.lit(SPACES)) != "")


def _covered(starts: Column) -> Column:
    """Words covered by the windows that begin at the given ascending starts."""
    steps = F.transform(
        starts,
        lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))),
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _bit(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(63)).cast("int")


def _repeated_starts(hashes: Column) -> Column:
    """Positions whose hash occurs at another position as well, ascending.

    A bit mask of the repeated hashes first leaves out most other positions, so
    that few have to be sorted together with their position.
    """
    repeated = let(
        F.sort_array(hashes), lambda h: F.filter(h, lambda x, i: x == F.get(h, i - 1))
    )
    mask = F.aggregate(
        repeated,
        F.lit(0).cast("long"),
        lambda bits, h: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(h))),
    )
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    near = let(mask, lambda bits: F.filter(placed, lambda row: F.getbit(bits, _bit(row["h"])) == 1))
    twice = let(
        F.sort_array(near),
        lambda rows: F.filter(
            rows,
            lambda row, i: F.coalesce(F.get(rows, i - 1)["h"] == row["h"], F.lit(False))
            | F.coalesce(F.get(rows, i + 1)["h"] == row["h"], F.lit(False)),
        ),
    )
    return F.sort_array(F.transform(twice, lambda row: row["i"]))


def repeated_words(found: Column) -> Column:
    """Words, given as an array, that lie in a window of five found twice or more."""
    starts = F.sequence(F.lit(0), F.size(found) - WINDOW)
    hashes = F.transform(
        starts, lambda at: F.xxhash64(*[F.get(found, at + i) for i in range(WINDOW)])
    )
    repeats = let(
        hashes,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(_repeated_starts(h), _covered)
        ),
    )
    return F.when(F.size(found) > WINDOW, repeats).otherwise(F.lit(0))


#: Measures of the words of a text, given as an array.
OF_WORDS: dict[str, Callable[[Column], Column]] = {
    "n_words": F.size,
    "word_chars": lambda found: F.length(F.array_join(found, "")),
    "n_repeat_words": repeated_words,
}
#: Measures of the text itself. A null text measures like an empty one.
OF_TEXT: dict[str, Callable[[Column], Column]] = {
    "n_symbols": lambda text: F.length(
        F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", "")
    ),
    "n_lines": lambda text: F.size(_lines(text)),
    "n_dup_lines": lambda text: let(
        _lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` is true. It gets a function that
    returns the column of a measure by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 10),
    Rule("repeated_words", lambda m: m("n_repeat_words") * 100 > m("n_words") * 20),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: m("n_symbols") * 10 > m("n_words")),
    Rule("repeated_lines", lambda m: m("n_dup_lines") * 2 > m("n_lines")),
    Rule("word_length", lambda m: ~m("word_chars").between(m("n_words") * 2, m("n_words") * 20)),
)


def of_text(text: Column, found: Column) -> Callable[[str], Column]:
    """Measures computed from a text and its words where a rule asks for them."""

    def measure(name: str) -> Column:
        value = OF_TEXT[name](text) if name in OF_TEXT else OF_WORDS[name](found)
        return value.cast("long")

    return measure


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add every measure as a long column; each text is cut into words once."""
    of_words = let(
        words(F.col(text)),
        lambda found: F.struct(*[f(found).cast("long").alias(n) for n, f in OF_WORDS.items()]),
    )
    of_text = {n: f(F.col(text)).cast("long") for n, f in OF_TEXT.items()}
    return (
        docs.withColumns({"_of_words": of_words, **of_text})
        .select("*", "_of_words.*")
        .drop("_of_words")
    )


def first_rejection(rules: Sequence[Rule], measure: Callable[[str], Column]) -> Column:
    """The first rule that rejects a document, null if none does. Later rules,
    and the measures that only they need, are not evaluated."""
    first, *rest = rules
    chain = F.when(first.rejects(measure), F.lit(first.name))
    for rule in rest:
        chain = chain.when(rule.rejects(measure), F.lit(rule.name))
    return chain


def cascade(text: str, rules: Sequence[Rule]) -> Column:
    """``first_rejection`` over a text column, which is cut into words once."""
    return let(
        words(F.col(text)),
        lambda found: first_rejection(rules, of_text(F.col(text), found)),
    )


def order_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """The rules by rejections per second, most first, as measured on a sample
    of ``sample_rows`` rows. The order decides how much work the cascade saves,
    never which documents it rejects.

    The sample comes from the first partitions that fill it, without documents
    beyond ``SAMPLE_CHARS``, so its size is bounded whatever the table's."""
    short = F.coalesce(F.length(text), F.lit(0)) <= SAMPLE_CHARS
    rows = docs.select(F.col(text).cast("string")).filter(short).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, f"`{text}` string").persist()
    try:
        rows = max(1, sample.count())
        gain = {}
        for rule in rules:
            test = sample.agg(F.count(cascade(text, [rule])))
            began = time.perf_counter()
            rejected = test.first()[0]
            gain[rule.name] = (rejected / rows) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: (-gain[rule.name], rule.name))


def filter_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Keep the documents that pass every rule, with their columns as they are.

    Null and empty texts have no words and fail the rule on few words. Repeated
    rows are judged alike; an empty table stays empty.
    """
    return docs.filter(cascade(text, order_rules(docs, text, rules)).isNull())


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it is fit for training.

    ``base_failed`` tells whether one of the two base rules rejects it, ``kept``
    whether it passes all rules. A null text has no words, so it fails.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ordered = order_rules(docs)
    return with_measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        first_rejection(BASE_RULES, F.col).isNotNull().alias("base_failed"),
        first_rejection(ordered, F.col).isNull().alias("kept"),
    )
