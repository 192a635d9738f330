"""Text normalisation as JVM-side column expressions.

Sellers write the same word many ways: ``Batería``, ``BATERIA``, ``bateria``
with a no-break space in front. Keyword rules therefore read a *folded* text:
NFKD decomposition, combining marks removed, lower-cased.

Spark has no Unicode normaliser, so the fold is compiled from Python's
``unicodedata`` tables into three column operations that stay inside
whole-stage code generation:

* ``translate`` for every code point whose folded form is one character
  (``á`` -> ``a``, no-break space -> space) or nothing (combining marks);
* an Arrow-batched expansion of the rare strings that contain a code point
  folding to several characters (ligatures, ``㎇`` -> ``GB``);
* ``lower``.

Hangul syllables are left composed: their jamo decomposition contains no
combining marks and no Latin letters, so no keyword rule can see the
difference, and leaving them out keeps the lookup map small.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HANGUL_FIRST, _HANGUL_LAST = 0xAC00, 0xD7A3


def fold_char(c: str) -> str:
    """Fold one character: NFKD, then drop characters with a combining class."""
    return "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x))


def fold_text(text: str | None) -> str:
    """Python version of :func:`fold`, used for constants and tests."""
    return "".join(fold_char(c) for c in (text or "")).lower()


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Build (matching, replacement, multi-char map) for the fold.

    Only code points with a decomposition or a combining class can change, so
    the scan skips everything else cheaply.
    """
    src: list[str] = []
    dst: list[str] = []
    deleted: list[str] = []
    multi: dict[str, str] = {}
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF or _HANGUL_FIRST <= cp <= _HANGUL_LAST:
            continue
        c = chr(cp)
        if not unicodedata.decomposition(c) and not unicodedata.combining(c):
            continue
        f = fold_char(c)
        if f == c:
            continue
        if len(f) == 1:
            src.append(c)
            dst.append(f)
        elif not f:
            deleted.append(c)
        else:
            multi[c] = f
    # translate() deletes matching characters that have no replacement, so the
    # deletions go after the one-to-one pairs.
    return "".join(src) + "".join(deleted), "".join(dst), multi


@functools.lru_cache(maxsize=1)
def _multi_char_keys() -> str:
    return "".join(sorted(_fold_tables()[2]))


def _expand_multi(texts: pd.Series) -> pd.Series:
    multi = _fold_tables()[2]
    return pd.Series([None if t is None else "".join(multi.get(c, c) for c in t) for t in texts])


_expand_multi_udf = F.pandas_udf(_expand_multi, T.StringType())


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.char_length(text)


def fold(col: Column) -> Column:
    """Accent- and compatibility-folded, lower-cased text; NULL becomes ''.

    The one-to-one part is a ``translate`` inside generated code. Strings that
    contain a character folding to several characters are found by comparing
    lengths after deleting those characters, and only they are expanded in an
    Arrow-batched helper; every other row passes NULL to it. ASCII text, which
    only ``lower`` can change, skips both lookups.
    """
    matching, replacement, _ = _fold_tables()
    text = F.coalesce(col.cast("string"), F.lit(""))
    s = F.when(_is_ascii(text), text).otherwise(F.translate(text, matching, replacement))
    keys = _multi_char_keys()
    needs = ~_is_ascii(s) & (F.char_length(F.translate(s, keys, "")) != F.char_length(s))
    s = F.coalesce(_expand_multi_udf(F.when(needs, s)), s)
    return F.lower(s)


def blob(title: Column, description: Column) -> Column:
    """``title + ' \\n ' + description`` with NULL read as ''."""
    return F.concat(
        F.coalesce(title.cast("string"), F.lit("")),
        F.lit(" \n "),
        F.coalesce(description.cast("string"), F.lit("")),
    )


def contains_any(text: Column, phrases: list[str]) -> Column:
    """True when ``text`` contains any phrase as a plain substring."""
    cond = F.lit(False)
    for p in phrases:
        cond = cond | F.contains(text, F.lit(p))
    return cond


def round_half_up(col: Column, digits: int) -> Column:
    """Half-up rounding of the decimal value to ``digits`` places (2.675 -> 2.68)."""
    return F.round(col, digits)
