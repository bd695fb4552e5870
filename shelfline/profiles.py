"""Source profiles and fixed vocabularies.

The three retailers differ only in data: their card markup, their own brand,
how their titles are tidied and which raw fields they publish.  Everything
else in the library is shared.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    source: str
    own_brand: str            # upper-case prefix of the match key of own-brand goods
    collapse_spaces: bool     # C and L collapse white space; S only trims
    commas_to_hyphens: bool   # S writes commas in titles as hyphens
    has_size_label: bool      # C publishes a separate size label
    has_discount: bool        # C and L publish a sale price next to the regular one
    strip_dimensions: bool    # S removes dimensions from the title as well
    raw_columns: tuple[str, ...]


PROFILES: dict[str, Profile] = {
    "C": Profile(
        "C", "NORTHMART", True, False, True, True, False,
        ("source", "category", "product_name", "price_original", "price_discount",
         "size_label", "origin"),
    ),
    "L": Profile(
        "L", "PALMGROVE", True, False, False, True, False,
        ("source", "category", "product_name", "price_original", "price_discount",
         "product_url"),
    ),
    "S": Profile(
        "S", "CEDARLINE", False, True, False, False, True,
        ("source", "category", "product_name", "price_original"),
    ),
}

# Unit words accepted after a number in a size, upper-cased, and the canonical
# unit each one maps to.  Words not listed here (KCAL, GMS, LBS, ...) are FAILED.
UNIT_ALIASES: dict[str, str] = {
    "G": "GRAMS", "GM": "GRAMS", "GRAMS": "GRAMS",
    "KG": "KILOGRAMS",
    "MG": "MILLIGRAMS",
    "L": "LITRES", "LT": "LITRES", "LTR": "LITRES", "LTRS": "LITRES",
    "LITRE": "LITRES", "LITER": "LITRES",
    "ML": "MILLILITRES",
    "CL": "CENTILITRES",
    "KL": "KILOLITRES",
    "OZ": "OUNCE",
    "GAL": "GALLONS", "GALLON": "GALLONS", "GALLONS": "GALLONS",
    "LB": "POUNDS",
}
FAILED_UNIT = "FAILED"

# Unit words recognised in titles and labels (a superset of the aliases so
# that unknown units are seen and reported as failed).
SIZE_UNIT_WORDS = (
    "gallons", "gallon", "grams", "litre", "liter", "kcal", "ltrs", "ltr", "gms",
    "gal", "lbs", "gm", "kg", "mg", "ml", "cl", "lt", "kl", "oz", "lb", "g", "l",
)

# Length units that may follow the numbers of a dimension.
DIMENSION_UNIT_WORDS = ("inch", "sqft", "cm", "mm", "in", "m")

# Label written in the history table's comments column for own-brand goods.
PRIVATE_LABEL_COMMENT = "WHITE-LABEL-PRODUCT"

# Zone in which load stamps are shown.
STAMP_ZONE = "Asia/Dubai"
