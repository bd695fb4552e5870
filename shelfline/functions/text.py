"""Title text: white space, apostrophes, ASCII folding, size-label
protection, tokens and the cross-run match key."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space: ASCII, information separators, NEL and every Unicode space.
WS = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]"
# Line breaks and no-break spaces (what source S turns into plain spaces).
BREAKS_AND_NBSP = r"[\n\r\x{85}\x{2028}\x{2029}\x{a0}\x{2007}\x{202f}]"

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
# English number words below twenty, and the tens.
BELOW_TWENTY = (
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
    "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
    "seventeen", "eighteen", "nineteen",
)
TENS = ("", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety")
# Scale words of three-digit groups, least significant first.  Longer numbers
# go on in trillions: "two thousand trillion".
SCALES = ("", "thousand", "million", "billion")
SCALE_CYCLE = "trillion"


def collapse_ws(c: Column) -> Column:
    """Runs of white space become one space; ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(c, WS + "+", " "), r"^ | $", "")


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def clean_title(name: Column, source: Column) -> Column:
    """Per-source title tidy-up.

    C and L: drop apostrophes and collapse all white space.  S: drop
    apostrophes, turn line breaks and no-break spaces into spaces and commas
    into hyphens, then trim the ends only.
    """
    no_apos = F.regexp_replace(name, "'", "")
    simple = trim_ws(
        F.translate(F.regexp_replace(no_apos, BREAKS_AND_NBSP, " "), ",", "-")
    )
    return F.when(source == "S", simple).otherwise(collapse_ws(no_apos))


# Latin letters with a stroke or bar, which have no decomposition.
FOLD_STROKES = {
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L", "ħ": "h",
    "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ƀ": "b", "ɨ": "i", "ı": "i",
}
# Latin letters that fold to two letters.
FOLD_LIGATURES = (("ß", "ss"), ("ẞ", "SS"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"))


def _folding_table() -> tuple[str, str]:
    """One-to-one folds of accented Latin letters, derived from Unicode
    decomposition over the Latin blocks.  Accented ligatures fold to the plain
    ligature, which is spelled out afterwards."""
    folds = dict(FOLD_STROKES)
    ligatures = {letter for letter, _ in FOLD_LIGATURES}
    for cp in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        base = FOLD_STROKES.get(base, base)
        if base != ch and ((base.isascii() and base.isalpha()) or base in ligatures):
            folds[ch] = base
    return "".join(folds), "".join(folds.values())


FOLD_FROM, FOLD_TO = _folding_table()


def fold_ascii(c: Column) -> Column:
    """Accented Latin letters to their base letters; other scripts unchanged.
    Combining marks go last, when every letter they may follow is folded."""
    out = F.translate(c, FOLD_FROM, FOLD_TO)
    for k, v in FOLD_LIGATURES:
        out = F.replace(out, F.lit(k), F.lit(v))
    return F.regexp_replace(out, r"(?<=[A-Za-z])\p{Mn}+", "")


def protect_size_labels(c: Column) -> Column:
    """Spell the digit of 'size N' / 'stage N' so it is not read as a measure.

    One rewrite per digit; titles without either word (nearly all) skip
    them after a single case-insensitive search."""
    out = c
    for digit, word in enumerate(DIGIT_WORDS):
        out = F.regexp_replace(
            out,
            rf"(?i)(?<![\p{{L}}\p{{N}}_])(size|stage)({WS}+){digit}(?![0-9.\p{{L}}])",
            rf"$1$2{word}",
        )
    lowered = F.lower(c)
    mentions = (F.position(F.lit("size"), lowered) > 0) | (F.position(F.lit("stage"), lowered) > 0)
    return F.when(mentions, out).otherwise(c)


NUMBER_TOKEN = r"[0-9]+(?:\.[0-9]+)*"


def tokenize(c: Column) -> Column:
    """Word and number tokens: a hyphen between digits reads 'TO', other
    hyphens split words, and digits split from letters (decimals stay whole)."""
    ranged = F.regexp_replace(c, r"(?<=[0-9])-(?=[0-9])", " TO ")
    spaced = F.replace(ranged, F.lit("-"), F.lit(" "))
    return F.regexp_extract_all(
        spaced, F.lit(rf"{NUMBER_TOKEN}|[^0-9\s\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+"), F.lit(0)
    )


def _words_below_1000(g: Column) -> Column:
    """English words for an integer column 0..999 (empty for 0)."""
    below20 = F.array(*[F.lit(w) for w in BELOW_TWENTY])
    tens = F.array(*[F.lit(w) for w in TENS])
    h = (g / 100).cast("int")
    r = g % 100
    two = F.when(r < 20, F.element_at(below20, r + 1)).otherwise(
        F.concat_ws(" ", F.element_at(tens, (r / 10).cast("int") + 1),
                    F.when(r % 10 > 0, F.element_at(below20, r % 10 + 1)))
    )
    return F.concat_ws(
        " ",
        F.when(h > 0, F.concat(F.element_at(below20, h + 1), F.lit(" hundred"))),
        F.when((h > 0) & (r > 0), F.lit("and")),
        F.when(r > 0, two),
    )


def spell_number(tok: Column) -> Column:
    """English spelling of a non-negative decimal numeral of any length: the
    whole part in words ('one hundred and five'), each further part digit by
    digit after 'point' ('one point five'); zeros that end a single fraction
    are dropped, those of a version-like '1.2.30' are kept."""
    digits = F.array(*[F.lit(w) for w in DIGIT_WORDS])
    parts = F.split(tok, r"\.")
    whole = F.regexp_replace(F.get(parts, F.lit(0)), "^0+(?=[0-9])", "")
    single = F.size(parts) == 2
    fractions = F.filter(
        F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda part: F.when(single, F.regexp_replace(part, "0+$", "")).otherwise(part),
        ),
        lambda part: part != "",
    )

    def by_digit(s: Column) -> Column:
        return F.array_join(
            F.transform(F.split(s, ""), lambda d: F.element_at(digits, d.cast("int") + 1)), " "
        )

    count = F.ceil(F.length(whole) / 3).cast("int")
    padded = F.lpad(whole, count * 3, "0")
    cycle = len(SCALES)

    def group_words(at: Column) -> Column:
        group = F.substr(padded, at * 3 + 1, F.lit(3)).cast("int")
        place = count - 1 - at  # 0 for the last three digits
        scale = F.get(F.array(*[F.lit(w) for w in SCALES]), place % cycle)
        # A run of groups ends with its 'trillion's, unless all of it is zero.
        first = F.greatest(at - (cycle - 1), F.lit(0))
        run = F.substr(padded, first * 3 + 1, (at - first + 1) * 3)
        ends_run = (place > 0) & (place % cycle == 0) & run.rlike("[1-9]")
        # "one thousand and five": 'and' before a last group below 100.
        last = (place == 0) & (at > 0) & (group < 100)
        return F.concat_ws(
            " ",
            F.when(last & (group > 0), F.lit("and")),
            F.when(group > 0, _words_below_1000(group)),
            F.when((group > 0) & (scale != ""), scale),
            F.when(ends_run, F.array_join(F.array_repeat(F.lit(SCALE_CYCLE), (place / cycle).cast("int")), " ")),
        )

    groups = F.transform(F.sequence(F.lit(0), count - 1), group_words)
    in_words = F.when(whole == "0", F.lit("zero")).otherwise(
        F.array_join(F.filter(groups, lambda words: words != ""), " ")
    )
    return F.concat_ws(
        " ", in_words, F.transform(fractions, lambda part: F.concat(F.lit("point "), by_digit(part)))
    )


def match_key(tokens: Column) -> Column:
    """Cross-run product key from title tokens: numbers spelled in English,
    '%' as PERCENT, commas dropped, upper case, single spaces."""
    words = F.transform(
        tokens,
        lambda t: F.when(t.rlike(rf"^{NUMBER_TOKEN}$"), spell_number(t)).otherwise(t),
    )
    joined = F.array_join(words, " ")
    joined = F.replace(joined, F.lit("%"), F.lit(" PERCENT "))
    joined = F.replace(joined, F.lit(","), F.lit(""))
    return F.upper(collapse_ws(joined))


CONTROL_CHARS = r"[\t\n\r]"
ESCAPED_CONTROL_CHARS = r"\\[tnr]"


def strip_control_chars(c: Column) -> Column:
    """Delete tabs, line breaks and their backslash spellings (``\\t``,
    ``\\n``, ``\\r``).  Deleting an escape can join a backslash to the next
    letter; the few cells where that happens are read character by character,
    and a letter that completes an escape takes the backslash before it along,
    until none is left."""
    out = F.regexp_replace(F.regexp_replace(c, CONTROL_CHARS, ""), ESCAPED_CONTROL_CHARS, "")
    reduced = F.aggregate(
        F.split(out, ""),
        F.lit(""),
        lambda kept, char: F.when(
            char.isin("t", "n", "r") & kept.endswith("\\"), F.left(kept, F.length(kept) - 1)
        ).otherwise(F.concat(kept, char)),
    )
    return F.when(out.rlike(ESCAPED_CONTROL_CHARS), reduced).otherwise(out)
