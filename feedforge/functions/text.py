"""Text clean-up shared by every feed."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge._shipping import ship_by_value

ship_by_value(__name__)

# Every Unicode white-space character (without a list, Spark's trim only removes ASCII spaces).
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Arabic-Indic (U+0660-U+0669) and Extended Arabic-Indic (U+06F0-U+06F9) digits, with
# the ASCII digits they stand for.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"
ASCII_FOR_ARABIC_INDIC = "01234567890123456789"

# Text that sources send instead of a missing value.
DEFAULT_SENTINELS = ("", "null", "0000-00-00")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def nullify_sentinels(c: Column, tokens: tuple[str, ...] = DEFAULT_SENTINELS) -> Column:
    """NULL when the trimmed, lower-cased text is one of ``tokens``; otherwise the value as is."""
    text = strip_ws(c)
    # Lower-casing is dear and never shortens a text, so only texts as short as a token with letters need it.
    longest = max((len(t) for t in tokens if t.lower() != t.upper()), default=0)
    probe = F.when(F.length(text) <= longest, F.lower(text)).otherwise(text)
    return F.when(~probe.isin(*[t.lower() for t in tokens]), c)


def ascii_digits(c: Column) -> Column:
    """Rewrite Arabic-Indic digits as ASCII digits."""
    return F.translate(c, ARABIC_INDIC_DIGITS, ASCII_FOR_ARABIC_INDIC)


@cache
def accented_letters() -> tuple[str, str]:
    """Letters that decompose into one letter and combining marks, and those letters, for every script."""
    marked, plain = [], []
    for code in range(sys.maxunicode + 1):
        if unicodedata.decomposition(chr(code))[:1] not in ("", "<"):
            base = [c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.category(c).startswith("M")]
            if len(base) == 1:
                marked.append(chr(code))
                plain += base
    return "".join(marked), "".join(plain)


def spelling_key(name: Column) -> Column:
    """Equal for names that differ at most in case, accents and white space at either end.

    Hangul syllables are compared as they are written.
    """
    plain = F.regexp_replace(F.translate(name, *accented_letters()), r"\p{M}+", "")
    # Upper case first: some letters have several lower-case forms.
    return strip_ws(F.lower(F.upper(plain)))


def _nfkc_value(v):
    return unicodedata.normalize("NFKC", v) if isinstance(v, str) else v


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (full-width letters and signs become ASCII).

    Spark has no built-in for this, so it is an Arrow-batched pandas UDF.
    """
    return s.map(_nfkc_value)
