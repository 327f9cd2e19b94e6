"""Column expressions that read the JSON payload of an event.

The payload is parsed once per row with a declared schema (``from_json``);
the three fields keep their JSON type as VARIANT values so that the rules
below can tell a string from a number, a JSON null, an object or an array:

- a field is read as text only when it is a top-level JSON scalar; JSON
  null, objects, arrays and missing keys give NULL, as does every field of a
  NULL, malformed or non-object payload;
- ids are compared as exact text (no trimming or case folding), and a numeric
  id reads as the number is written: ``1.50`` stays ``1.50``;
- the watched percentage is a double when it is a JSON number or a string
  holding a plain decimal numeral such as ``"85.5"``; anything else is NULL.

A payload is malformed if it departs from the JSON standard (single quotes,
``NaN``) or if anything but white space follows the object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.sources import schemas

WATCH_EVENT = "video_duration_watched"
LIKE_EVENT = "like_video"
SHARE_EVENT = "share_video"
ENGAGEMENT_EVENTS = (WATCH_EVENT, LIKE_EVENT, SHARE_EVENT)
MAX_VALID_PERCENTAGE = 100.0

# A signed decimal numeral: digits with an optional fraction, or a bare fraction.
_DECIMAL_NUMERAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


# Closes the array that a payload is parsed in, so trailing text breaks it.
_END = ',{"_end":true}]'
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(params: Column | str, items: T.ArrayType = schemas.PAYLOAD_ITEMS) -> Column:
    """The payload parsed, followed by the mark after it; see ``payload_of``."""
    text = F.col(params) if isinstance(params, str) else params
    return F.from_json(F.concat(F.lit("["), text, F.lit(_END)), items, _STRICT)


def payload_of(parsed: Column) -> Column:
    """Struct of ``user_id``, ``video_id`` and ``percentage_watched`` as
    VARIANT; NULL when the payload is not one well-formed JSON object."""
    return F.when((F.size(parsed) == 2) & parsed[1]["_end"], parsed[0])


def json_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value: STRING, OBJECT<...>, ARRAY<...>,
    VOID for JSON null, a numeric type name or BOOLEAN; NULL when absent."""
    return F.schema_of_variant(value)


def _is_container_or_null(value: Column) -> Column:
    kind = json_kind(value)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == F.lit("VOID"))


def _is_number(value: Column) -> Column:
    kind = json_kind(value)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _as_written(value: Column, params: Column, key: str) -> Column:
    """A numeric field as its digits stand in the payload: of the numbers that
    follow the key anywhere, the last one equal to the parsed value."""
    written = F.regexp_extract_all(params, F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    number = F.try_variant_get(value, "$", "double")
    return F.try_element_at(F.filter(written, lambda x: x.try_cast("double") == number), F.lit(-1))


def scalar_text(value: Column, params: Column, key: str) -> Column:
    """The top-level JSON scalar ``key`` as text; NULL for JSON null, objects,
    arrays, missing keys and fields of a payload that is not a JSON object."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(
        value.isNotNull() & ~_is_container_or_null(value),
        F.when(_is_number(value), F.coalesce(_as_written(value, params, key), text)).otherwise(text),
    )


def is_json_string(value: Column) -> Column:
    """True when the field is present and a JSON string."""
    return F.coalesce(json_kind(value) == F.lit("STRING"), F.lit(False))


def percentage_value(value: Column) -> Column:
    """The watched percentage as a double: a JSON number, or a JSON string
    holding a decimal numeral; NULL otherwise."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(_is_number(value), F.try_variant_get(value, "$", "double")).when(
        is_json_string(value) & text.rlike(_DECIMAL_NUMERAL), text.try_cast("double")
    )


def valid_watch(event: Column, percentage: Column) -> Column:
    """A watch counts when the event is exactly the watch event and the
    percentage is present and at most 100; negative values count."""
    return F.coalesce(
        (event == F.lit(WATCH_EVENT)) & (percentage <= F.lit(MAX_VALID_PERCENTAGE)),
        F.lit(False),
    )
