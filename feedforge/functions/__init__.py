"""Column -> Column normalisers. Every function here stays inside the JVM except ``nfkc``."""

from feedforge.functions.casts import (
    digits_to_long,
    numeric_text_to_double,
    safe_cast_with_default,
)
from feedforge.functions.contacts import normalize_email, normalize_phone, normalize_status
from feedforge.functions.keys import surrogate_key
from feedforge.functions.text import nfkc, nullify_sentinels, strip_ws
from feedforge.functions.times import instant_to_local, to_local_time

__all__ = [
    "digits_to_long",
    "instant_to_local",
    "nfkc",
    "normalize_email",
    "normalize_phone",
    "normalize_status",
    "nullify_sentinels",
    "numeric_text_to_double",
    "safe_cast_with_default",
    "strip_ws",
    "surrogate_key",
    "to_local_time",
]
