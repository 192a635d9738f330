"""Accessory, spare-part and wanted-post detection from the title alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.catalog import ACCESSORY_PHRASES, PART_FIRST_WORDS
from resaleflow.functions.text import contains_any, fold


def is_accessory(title: Column) -> Column:
    """True when the folded title contains an accessory phrase or starts with a part noun.

    The first word is the text before the first space of the trimmed, folded
    title. Phrases match as plain substrings, also inside words.
    """
    norm = fold(title)
    first = F.substring_index(F.regexp_replace(norm, r"(?U)^\s+|\s+$", ""), " ", 1)
    return contains_any(norm, ACCESSORY_PHRASES) | first.isin(*PART_FIRST_WORDS)


def drop_accessories(df: DataFrame, title: str = "title") -> DataFrame:
    """Rows whose title is not an accessory, spare part or wanted post."""
    return df.filter(~is_accessory(F.col(title)))
