"""Attributes mined from titles and size labels: dimensions, sizes and
units, pack phrases and counts, and prices.

The grammar overlaps ('x' marks dimensions, multipacks and counts), so
extraction always runs in one order: dimensions first, then sizes, then
packs, each masked out of the text before the next is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import WS, collapse_ws
from shelfline.profiles import DIMENSION_UNIT_WORDS, FAILED_UNIT, SIZE_UNIT_WORDS, UNIT_ALIASES

NUM = r"[0-9]+(?:\.[0-9]+)?"
NOT_LETTER = r"(?!\p{L})"

# A size: number or range, optional space, unit word not followed by a letter.
SIZE_PATTERN = rf"(?i)({NUM}(?:-{NUM})?){WS}*({'|'.join(SIZE_UNIT_WORDS)}){NOT_LETTER}"

_DIM_UNIT = rf"(?:{'|'.join(DIMENSION_UNIT_WORDS)}){NOT_LETTER}"
# A dimension: two or three numbers joined by 'x'; the last carries a length
# unit and earlier ones may.
DIMENSION_PATTERN = (
    rf"(?i){NUM}(?:{WS}*{_DIM_UNIT})?{WS}*x{WS}*{NUM}"
    rf"(?:(?:{WS}*{_DIM_UNIT})?{WS}*x{WS}*{NUM})?{WS}*{_DIM_UNIT}"
)

_B = r"(?<![\p{L}0-9.])"      # a number that does not continue a word or number
_E = r"(?![\p{L}0-9])"         # ... and is not continued by one
_X = r"[x\x{d7}]"              # 'x' or the multiplication sign
_PACK_WORDS = (
    r"pieces|pcs|pc|pkts|pkt|packets|packet|bunches|bunch|sheets|rolls|"
    rf"tea{WS}*bags|teabags|bags|sachets|cups|count|pack|pk"
)
# Pack phrases, in order of preference at one position:
#   '2 x 3 x 4', '2 x 10pcs'   products
#   '3+1'                      offers, summed
#   'pack of 6'
#   '12 pcs', '20 tea bags', '9 pieces per kg'
#   'x 4'  and  '6 x'          the multiplier left once the size is masked
#   '6s'
PACK_PATTERN = "(?i)" + "|".join(
    [
        rf"{_B}[0-9]+(?:{WS}*{_X}{WS}*[0-9]+)+(?:{WS}*(?:pieces|pcs|pc|pkts|pkt|packets|packet))?{_E}",
        rf"{_B}[0-9]+{WS}*\+{WS}*[0-9]+{_E}",
        rf"(?<!\p{{L}})pack{WS}+of{WS}+[0-9]+(?:{WS}*(?:pieces|pcs))?{_E}",
        rf"{_B}[0-9]+{WS}*(?:{_PACK_WORDS})(?:{WS}+per{WS}+kg)?{_E}",
        rf"(?<![\p{{L}}0-9]){_X}{WS}*[0-9]+{_E}",
        rf"{_B}[0-9]+{WS}*{_X}(?![\p{{L}}0-9])",
        rf"{_B}[0-9]+s{NOT_LETTER}",
    ]
)

# Words that only introduce a size in a label: 'Size:', 'Approx.'.
LABEL_NOISE = rf"(?i)(?<!\p{{L}})(?:size{WS}*:|approx\.?|approximately|about){WS}*"

# Placeholder that keeps a dimension's place while sizes and packs are removed.
_DIM_MARK = "\u0001"


# ---------------------------------------------------------------- dimensions
def dimension(title: Column) -> Column:
    """First 'A x B [x C] unit' in the title, as written, else NULL."""
    return F.nullif(F.regexp_extract(title, DIMENSION_PATTERN, 0), F.lit(""))


def mask_dimensions(title: Column) -> Column:
    return F.regexp_replace(title, DIMENSION_PATTERN, " ")


# ---------------------------------------------------------------- sizes
def size_fragments(text: Column) -> Column:
    """Every size fragment, in order, as written."""
    return F.regexp_extract_all(text, F.lit(SIZE_PATTERN), F.lit(0))


def parsed_sizes(text: Column) -> Column:
    """array<struct<value decimal(12,3), unit string>>: magnitude (NULL for a
    range) and upper-cased unit word of each size fragment."""
    nums = F.regexp_extract_all(text, F.lit(SIZE_PATTERN), F.lit(1))
    units = F.regexp_extract_all(text, F.lit(SIZE_PATTERN), F.lit(2))
    return F.transform(
        nums,
        lambda n, i: F.struct(
            F.when(F.position(F.lit("-"), n) > 0, F.lit(None).cast("decimal(12,3)"))
            .otherwise(n.try_cast("decimal(12,3)"))
            .alias("value"),
            F.upper(F.element_at(units, i + 1)).alias("unit"),
        ),
    )


def _unit_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in UNIT_ALIASES.items() for x in kv])


def canonical_unit(unit_word: Column) -> Column:
    """Canonical unit name of an upper-case unit word, else FAILED."""
    return F.coalesce(F.try_element_at(_unit_map(), unit_word), F.lit(FAILED_UNIT))


def canonical_units(sizes: Column) -> Column:
    return F.transform(sizes, lambda s: canonical_unit(s["unit"]))


def canonical_sizes(sizes: Column) -> Column:
    """Sizes with canonical units, failed units still present as FAILED."""
    return F.transform(
        sizes, lambda s: F.struct(s["value"].alias("value"), canonical_unit(s["unit"]).alias("unit"))
    )


def kept_sizes(canonical: Column) -> Column:
    return F.filter(canonical, lambda s: s["unit"] != F.lit(FAILED_UNIT))


def any_failed(canonical: Column) -> Column:
    return F.exists(canonical, lambda s: s["unit"] == F.lit(FAILED_UNIT))


def mask_sizes(text: Column) -> Column:
    return F.regexp_replace(text, SIZE_PATTERN, " ")


# ---------------------------------------------------------------- packs
def pack_phrases(masked: Column) -> Column:
    """Every pack phrase of text whose dimensions and sizes are masked."""
    return F.regexp_extract_all(masked, F.lit(PACK_PATTERN), F.lit(0))


def tidy_pack(phrase: Column) -> Column:
    """A pack phrase reduced to its arithmetic: the numbers joined by ' + '
    for offers and by ' x ' otherwise ('2 x 10pcs' -> '2 x 10',
    'Pack of 6' -> '6', '3+1' -> '3 + 1', '6s' -> '6')."""
    nums = F.regexp_extract_all(phrase, F.lit("[0-9]+"), F.lit(0))
    return F.when(F.position(F.lit("+"), phrase) > 0, F.array_join(nums, " + ")).otherwise(
        F.array_join(nums, " x ")
    )


def tidy_pack_text(phrases: Column) -> Column:
    """All phrases of a title in tidy form, joined by ' x ' (NULL when none)."""
    return F.nullif(F.array_join(F.transform(phrases, tidy_pack), " x "), F.lit(""))


def evaluate_pack(tidy: Column) -> Column:
    """Count of a tidy pack text: sum of the numbers of an offer
    ('3 + 1' -> 4), else their product ('2 x 3 x 4' -> 24).  Overflow gives
    NULL."""
    nums = F.transform(
        F.regexp_extract_all(tidy, F.lit("[0-9]+"), F.lit(0)), lambda n: n.try_cast("bigint")
    )
    is_sum = F.position(F.lit("+"), tidy) > 0
    total = F.aggregate(nums, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x))
    product = F.aggregate(nums, F.lit(1).cast("bigint"), lambda acc, x: F.try_multiply(acc, x))
    return F.when(F.size(nums) == 0, F.lit(None).cast("bigint")).when(is_sum, total).otherwise(product)


def pack_count(phrases: Column) -> Column:
    """One count for all pack phrases: each phrase evaluated, the results
    multiplied (a multipack of multipacks)."""
    counts = F.transform(phrases, lambda p: evaluate_pack(tidy_pack(p)))
    return F.when(F.size(phrases) == 0, F.lit(None).cast("bigint")).otherwise(
        F.aggregate(counts, F.lit(1).cast("bigint"), lambda acc, x: F.try_multiply(acc, x))
    )


def strip_attributes(title: Column, remove_dimensions: Column) -> Column:
    """The title without its size and pack phrases.  Dimensions are removed
    too when ``remove_dimensions`` is true, otherwise kept in place."""
    masked = mask_sizes(F.regexp_replace(title, DIMENSION_PATTERN, _DIM_MARK))
    masked = F.regexp_replace(masked, PACK_PATTERN, " ")
    dims = F.regexp_extract_all(title, F.lit(DIMENSION_PATTERN), F.lit(0))
    between = F.split(masked, _DIM_MARK, -1)
    in_place = F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(dims, i), F.lit("")))), ""
    )
    restored = F.when(remove_dimensions, F.replace(masked, F.lit(_DIM_MARK), F.lit(" "))).otherwise(in_place)
    # Drop joiners left alone ('500g+1L' -> '+') and collapse spaces.
    restored = F.regexp_replace(restored, rf"(?<!\S)[+\x{{d7}}/&,-]+(?!\S)", " ")
    return collapse_ws(restored)


# ---------------------------------------------------------------- labels
def label_body(label: Column) -> Column:
    """A size label without its introducing words ('Size: 6 x 330ml' ->
    '6 x 330ml', 'Approx. 2kg' -> '2kg')."""
    return collapse_ws(F.regexp_replace(label, LABEL_NOISE, " "))


def label_pack_phrase(label: Column) -> Column:
    """The first pack phrase of a size label, read after its sizes are
    masked ('6 x 330ml' -> '6 x', '9 pieces per KG', 'Pack of 4')."""
    return F.nullif(
        F.regexp_extract(mask_sizes(label_body(label)), PACK_PATTERN, 0), F.lit("")
    )


def label_size_text(label: Column) -> Column:
    """The label's size part once the first pack phrase is taken out."""
    body = label_body(label)
    first_pack = F.regexp_extract(mask_sizes(body), PACK_PATTERN, 0)
    rest = F.when(F.length(first_pack) > 0, F.replace(body, first_pack, F.lit(" "))).otherwise(body)
    return F.nullif(collapse_ws(rest), F.lit(""))


# ---------------------------------------------------------------- prices
PRICE_PATTERN = r"[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?"


def parse_price(text: Column) -> Column:
    """First amount in price text ('AED 1,299.00' -> 1299.00) as
    decimal(12,2), rounded half up; no number gives NULL."""
    raw = F.regexp_extract(text, PRICE_PATTERN, 0)
    return F.nullif(F.replace(raw, F.lit(","), F.lit("")), F.lit("")).try_cast("decimal(12,2)")
