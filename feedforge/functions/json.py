"""Strict JSON validation and typed scalar extraction on Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.casts import DATE_TEXT
from feedforge.functions.text import strip_ws
from feedforge.functions.times import to_local_time

NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Dead-letter error types, in the order they are tested.
NULL_JSON = "NULL_JSON"
EMPTY_JSON = "EMPTY_JSON"
INVALID_JSON_FORMAT = "INVALID_JSON_FORMAT"
DEAD_LETTER_TYPES = (NULL_JSON, EMPTY_JSON, INVALID_JSON_FORMAT)
DEAD_LETTER_MESSAGE = "JSON validation failed"


def strict_parse(text: Column) -> tuple[Column, Column]:
    """Parse JSON text once; return ``(is_valid, document)``.

    Spark's parser accepts trailing text after a complete value. The text is therefore
    parsed inside ``[<text>,"<md5 of text>"]``: it is one complete value exactly when the
    wrapper parses and its second element is that hash (text cannot forge its own hash).
    Single quotes, truncation and repeated keys fail the parse. ``{}`` and ``[]`` are valid.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    valid = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.lit(False))
    document = F.when(valid, F.try_variant_get(wrapped, "$[0]", "variant"))
    return valid, document


def dead_letter_type(text: Column, valid: Column) -> Column:
    """Error type of an invalid document, NULL for a valid one."""
    return (
        F.when(text.isNull(), F.lit(NULL_JSON))
        .when(strip_ws(text) == "", F.lit(EMPTY_JSON))
        .when(~valid, F.lit(INVALID_JSON_FORMAT))
    )


def _leaf(doc: Column, path: str) -> tuple[Column, Column]:
    leaf = F.try_variant_get(doc, path, "variant")
    return leaf, F.schema_of_variant(leaf)


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _value_text(doc: Column, path: str) -> Column:
    """The value at ``path`` as text, an object or array as its JSON."""
    return F.try_variant_get(doc, path, "string")


def json_text(doc: Column, path: str) -> Column:
    """A scalar at ``path`` as text; NULL when missing, JSON null, an object or an array."""
    text = _value_text(doc, path)
    # Only a text that looks like an object or array needs a look at the value's kind, which costs more.
    looks_like_container = text.startswith("{") | text.startswith("[")
    return F.when(looks_like_container, F.when(~_is_container(_leaf(doc, path)[1]), text)).otherwise(text)


def json_number(doc: Column, path: str) -> Column:
    """A JSON number, or text holding one, at ``path`` as a double; NULL otherwise."""
    text = strip_ws(_value_text(doc, path))
    # Numbers beyond the range of a double have no digits as text.
    beyond = _leaf(doc, path)[1].rlike(NUMERIC_KINDS)
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double")).when(beyond, F.try_variant_get(doc, path, "double"))


def json_exact_decimal(doc: Column, path: str, precision: int = 18, scale: int = 4) -> Column:
    """A JSON number or numeric text as ``decimal(precision, scale)`` from its exact digits.

    The value's decimal text is cast, so no binary rounding happens; rounding is half up
    and values out of range give NULL.
    """
    leaf, kind = _leaf(doc, path)
    as_text = strip_ws(F.try_variant_get(leaf, "$", "string"))
    target = f"decimal({precision},{scale})"
    numeric = kind.rlike(NUMERIC_KINDS) | ((kind == "STRING") & as_text.rlike(NUMERIC_TEXT))
    return F.when(numeric, as_text.try_cast(target))


def json_true(doc: Column, path: str) -> Column:
    """True only for JSON ``true`` or the text ``'true'``; anything else, or absence, is false."""
    return F.coalesce(_value_text(doc, path) == "true", F.lit(False))


def json_date(doc: Column, path: str) -> Column:
    """A ``yyyy-MM-dd`` text at ``path`` as a date; other shapes give NULL."""
    s = json_text(doc, path)
    return F.when(s.rlike(DATE_TEXT), s.try_cast("date"))


def json_local_time(doc: Column, path: str, zone: str, source_zone: str = "UTC") -> Column:
    """A time text at ``path`` as a local wall clock (see ``to_local_time``)."""
    return to_local_time(json_text(doc, path), zone, source_zone)


def safe_json_extract(doc_text: Column, path: str, kind: str = "STRING") -> Column:
    """Scalar at ``path`` of JSON text as STRING, NUMERIC, FLOAT64, INT64, BOOL, DATE or DATETIME.

    Bad JSON, a missing path, a container or a failed cast gives NULL; unknown kinds are STRING.
    """
    _, doc = strict_parse(doc_text)
    kind = kind.upper()
    if kind == "NUMERIC":
        return json_exact_decimal(doc, path, 38, 9)
    if kind == "FLOAT64":
        return json_number(doc, path)
    if kind == "INT64":
        s = json_text(doc, path)
        return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("bigint"))
    if kind == "BOOL":
        s = json_text(doc, path)
        return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))
    if kind == "DATE":
        return json_date(doc, path)
    if kind == "DATETIME":
        s = json_text(doc, path)
        shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
        return F.when(s.rlike(shape), s.try_cast("timestamp_ntz"))
    return json_text(doc, path)
