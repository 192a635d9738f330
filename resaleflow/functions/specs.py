"""Spec extraction from listing text as column expressions.

Every spec depends only on title and description, so extraction is one
projection per row: regular expressions read the raw ``blob`` and keyword rules
read its folded form. The fold is computed once into a helper column and
reused by every keyword rule.

Regular expressions use Java's ``(?U)`` so that ``\\s``, ``\\d`` and ``\\b`` are
Unicode-aware (a no-break space is white space) and ``(?i)`` folds case across
Unicode (``BATERÍA`` matches ``batería``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.catalog import (
    ACCESSORY_WORDS,
    BOX_WORDS,
    COLOR_CHOICES,
    CONDITION_TIERS,
    MODEL_YEAR,
    WARRANTY_WORDS,
)
from resaleflow.functions.text import blob, contains_any, fold, fold_text

# Model: 'iphone', a generation, then an optional variant, first match wins.
MODEL_PATTERN = r"(?iU)iphone\s*(se|11|12|13|14|15|16)\s*(pro\s*max|pro|plus|mini|max)?"
# Variant spellings (white space collapsed, lower case) and their family suffix.
VARIANT_NAMES: dict[str, str] = {"pro max": "Pro Max", "pro": "Pro", "plus": "Plus", "mini": "mini", "max": "Pro Max"}

# Storage: a 1-4 digit amount followed by GB or TB.
STORAGE_PATTERN = r"(?iU)(\d{1,4})\s*(gb|tb)"
# Bare storage: a canonical capacity standing alone and not a percentage.
STORAGE_BARE_PATTERN = r"(?U)\b(64|128|256|512)\b(?!\s*%)"
STORAGE_SIZES = (64, 128, 256, 512, 1024)

# Battery health patterns, tried in order, each at its first match only.
BATTERY_PATTERNS: list[str] = [
    r"(?iU)bater[íi]a[^0-9]{0,12}(\d{2,3})\s*%",
    r"(?iU)(\d{2,3})\s*%[^a-z]{0,4}(?:de\s*)?bater",
    r"(?iU)salud[^0-9]{0,12}(\d{2,3})\s*%",
    r"(?iU)battery[^0-9]{0,12}(\d{2,3})\s*%",
]
BATTERY_RANGE = (50, 100)

SPEC_COLUMNS: list[str] = [
    "model_family", "model_year", "is_iphone", "storage_gb", "battery_pct",
    "color", "condition_label", "has_box", "has_warranty", "has_accessories",
]


def _lit_map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def model_family(text: Column) -> Column:
    """Model family of the first model mention in the raw text, or NULL.

    The long text is scanned once for the first mention; generation and
    variant are then read from that short match.
    """
    first = F.regexp_extract(text, MODEL_PATTERN, 0)
    gen = F.regexp_extract(first, MODEL_PATTERN, 1)
    raw_variant = F.regexp_extract(first, MODEL_PATTERN, 2)
    variant = F.trim(F.regexp_replace(F.lower(raw_variant), r"(?U)\s+", " "))
    suffix = F.try_element_at(_lit_map(VARIANT_NAMES), variant)
    number = F.when(F.lower(gen) == "se", F.lit("SE")).otherwise(gen)
    family = F.concat(F.lit("iPhone "), number, F.coalesce(F.concat(F.lit(" "), suffix), F.lit("")))
    return F.when(first != "", family)


def model_year(family: Column) -> Column:
    """Release year of a known family, else NULL."""
    return F.try_element_at(_lit_map(MODEL_YEAR), family).cast("int")


def storage_gb(text: Column) -> Column:
    """First GB/TB amount that is a real capacity, else a bare capacity, else NULL.

    All amount matches come from one scan of the text; each short match is
    then split into number and unit.
    """
    matches = F.regexp_extract_all(text, F.lit(STORAGE_PATTERN), 0)
    values = F.transform(
        matches,
        lambda m: F.regexp_extract(m, STORAGE_PATTERN, 1).try_cast("int")
        * F.when(F.lower(F.regexp_extract(m, STORAGE_PATTERN, 2)) == "tb", 1024).otherwise(1),
    )
    sized = F.filter(values, lambda v: v.isin(*STORAGE_SIZES))
    bare = F.regexp_extract(text, STORAGE_BARE_PATTERN, 1)
    return F.coalesce(F.get(sized, 0), F.when(bare != "", bare.try_cast("int"))).cast("int")


def battery_pct(text: Column) -> Column:
    """Battery health from the first pattern whose first match lies in [50, 100]."""
    lo, hi = BATTERY_RANGE
    candidates = []
    for pattern in BATTERY_PATTERNS:
        raw = F.regexp_extract(text, pattern, 1)
        value = F.when(raw != "", raw.try_cast("int"))
        candidates.append(F.when(value.between(lo, hi), value))
    return F.coalesce(*candidates).cast("int")


def exact_color(norm: Column) -> Column:
    """Canonical colour of the first synonym contained in the folded text."""
    expr = None
    for syn, canon in COLOR_CHOICES:
        cond = F.contains(norm, F.lit(syn))
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr


def condition_label(norm: Column) -> Column:
    """Highest condition tier with a phrase contained in the folded text."""
    expr = None
    for grade, phrases in CONDITION_TIERS:
        folded = sorted({fold_text(p) for p in phrases})
        cond = contains_any(norm, folded)
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr.cast("int")


def keyword_flag(norm: Column, words: list[str]) -> Column:
    """True when the folded text contains any of ``words`` (folded too)."""
    return contains_any(norm, sorted({fold_text(w) for w in words}))


def with_text_columns(df: DataFrame, title: str = "title", description: str = "description") -> DataFrame:
    """Add ``_blob`` (raw text) and ``_norm`` (folded text) helper columns."""
    b = blob(F.col(title), F.col(description))
    return df.withColumn("_blob", b).withColumn("_norm", fold(F.col("_blob")))


def extract_specs_exact(df: DataFrame, title: str = "title", description: str = "description") -> DataFrame:
    """Add the ten spec columns using exact rules only (colour may stay NULL)."""
    t = with_text_columns(df, title, description)
    text, norm = F.col("_blob"), F.col("_norm")
    fam = model_family(text)
    t = t.withColumn("model_family", fam)
    t = t.select(
        *df.columns,
        "_norm",
        "model_family",
        model_year(F.col("model_family")).alias("model_year"),
        (F.col("model_family").isNotNull() | F.contains(F.lower(text), F.lit("iphone"))).alias("is_iphone"),
        storage_gb(text).alias("storage_gb"),
        battery_pct(text).alias("battery_pct"),
        exact_color(norm).alias("color"),
        condition_label(norm).alias("condition_label"),
        keyword_flag(norm, BOX_WORDS).alias("has_box"),
        keyword_flag(norm, WARRANTY_WORDS).alias("has_warranty"),
        keyword_flag(norm, ACCESSORY_WORDS).alias("has_accessories"),
    )
    return t


def extract_specs(df: DataFrame, title: str = "title", description: str = "description", fuzzy: bool = True) -> DataFrame:
    """Add the ten spec columns; a missing colour is filled by fuzzy matching."""
    from resaleflow.functions.fuzzy import fill_color

    t = extract_specs_exact(df, title, description)
    if fuzzy:
        t = t.withColumn("color", F.coalesce(F.col("color"), fill_color(F.col("_norm"), F.col("color"))))
    return t.drop("_norm")
