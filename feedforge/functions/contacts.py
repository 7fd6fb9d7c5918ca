"""Email, phone and status normalisers used before identity matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.text import ascii_digits, nfkc, strip_ws

# local@domain.tld with an ASCII local part, a letters/digits/dots/hyphens domain and a
# top-level domain of two or more letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Status texts, compared after trimming and upper-casing.
TRUE_STATUSES = ("ACTIVE", "ENABLED", "1", "TRUE", "ACT", "Y", "YES")
FALSE_STATUSES = ("INACTIVE", "DISABLED", "0", "FALSE", "INA", "N", "NO")


def normalize_email(c: Column, unicode: bool = True, as_written: bool = False) -> Column:
    """Lower-cased address, or NULL when blank or not ``local@domain.tld``.

    By default the text is NFKC-normalised (full-width ``＠`` becomes ``@``) and trimmed of
    Unicode white space before it is validated. ``as_written=True`` validates the raw text
    first, so a padded address becomes NULL.
    """
    if as_written:
        trimmed = F.trim(c)
        return F.when(c.isNull() | (trimmed == ""), F.lit(None)).when(
            c.rlike(EMAIL_PATTERN), F.lower(trimmed)
        )
    v = strip_ws(nfkc(c) if unicode else c)
    return F.when(v.rlike(EMAIL_PATTERN), F.lower(v))


def normalize_phone(
    c: Column, country_code: str = "966", unicode: bool = True, as_written: bool = False
) -> Column:
    """Digits-only phone in international form.

    Keeps the digits (Arabic-Indic digits count), then a leading ``05`` becomes
    ``<cc>5`` and exactly nine digits starting with 5 get the country code. No digits
    left gives NULL; ``as_written=True`` keeps the empty string instead.
    """
    text = c.cast("string")
    if unicode:
        text = ascii_digits(nfkc(text))
    digits = F.regexp_replace(text, r"[^0-9]", "")
    if as_written:
        digits = F.when(F.trim(c.cast("string")) != "", digits)
    else:
        digits = F.when(digits != "", digits)
    local = F.regexp_replace(digits, r"^05", f"{country_code}5")
    return F.regexp_replace(local, r"^(5[0-9]{8})$", f"{country_code}$1")


def normalize_status(c: Column) -> Column:
    """True, false or NULL from the many status spellings of the source systems."""
    u = F.upper(strip_ws(c.cast("string")))
    return F.when(u.isin(*TRUE_STATUSES), F.lit(True)).when(
        u.isin(*FALSE_STATUSES), F.lit(False)
    )
