"""Typed access to fields of JSON request bodies, on Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json``; fields are then read with
``try_variant_get`` and classified with ``schema_of_variant``. Everything
stays inside whole-stage code generation -- no Python runs per row.

Two regimes are offered:

- ``coerced_int``: the lenient rules of the pricing service. A field is an
  integer if it is a JSON integer, a JSON number with zero fraction (``2.0``,
  ``2e0``), ``true`` (1), ``false`` (0), or a string holding such a number
  (``"7"``, ``"2.0"``).
- ``is_strict_int``: the record validator's rule. Only JSON integers and
  booleans are integers; nothing is coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\n\r"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
LONG_LIMIT = 9.223372036854776e18
# A JSON number: optional minus, integer part without leading zeros,
# optional fraction, optional exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
JSON_INTEGER = r"^-?(0|[1-9][0-9]*)$"


def parse_object(body: Column) -> tuple[Column, Column]:
    """Parse a body that must be exactly one JSON object.

    Returns ``(variant, is_object)``. White space around the object is allowed;
    anything else around it, malformed text, empty text, NULL and non-objects
    give ``is_object`` false.
    """
    trimmed = F.trim(body, F.lit(JSON_WHITESPACE))
    # The parser ignores text after a document. As the element of a list, a
    # body with anything behind its object is malformed or has a second
    # element; only a body that closes the list itself could pass, and inside
    # an object that one is malformed too.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    variant = F.try_variant_get(parsed, "$[0]", "variant")
    one = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    closed = F.when(body.contains("]"), F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull()).otherwise(True)
    is_object = trimmed.startswith("{") & trimmed.endswith("}") & variant.isNotNull() & one & closed
    return variant, F.coalesce(is_object, F.lit(False))


def field(variant: Column, key: str) -> Column:
    """The top-level field ``key`` of a JSON object, as a VARIANT (NULL when absent)."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(variant, f"$['{escaped}']", "variant")


def _integral_double(d: Column) -> Column:
    return F.when((d == F.floor(d)) & (F.abs(d) < F.lit(LONG_LIMIT)), d.cast("bigint"))


def coerced_int(value: Column) -> Column:
    """Lenient integer value of a VARIANT field, or NULL when it is not acceptable."""
    kind = F.schema_of_variant(value)
    as_string = F.try_variant_get(value, "$", "string")
    as_double = F.try_variant_get(value, "$", "double")
    string_double = F.when(as_string.rlike(JSON_NUMBER), as_string.try_cast("double"))
    return (
        F.when(kind.isin(*INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.try_variant_get(value, "$", "decimal(38,0)").try_cast("bigint"))
        .when(kind == "DOUBLE", _integral_double(as_double))
        .when(
            kind == "STRING",
            F.when(as_string.rlike(JSON_INTEGER), as_string.try_cast("bigint")).otherwise(_integral_double(string_double)),
        )
    )


def is_strict_int(value: Column) -> Column:
    """True when the VARIANT field is a JSON integer (64-bit) or a boolean."""
    kind = F.schema_of_variant(value)
    return F.coalesce(kind.isin(*INTEGER_TYPES, "BOOLEAN"), F.lit(False))


def is_of_type(value: Column, type_name: str) -> Column:
    """Schema check of a VARIANT field for the record validator.

    ``type_name`` is one of ``integer``, ``number``, ``string``, ``boolean``,
    ``object``, ``array``. As in Python's ``isinstance``, booleans are integers,
    and integers are not floats.
    """
    kind = F.schema_of_variant(value)
    checks = {
        "integer": kind.isin(*INTEGER_TYPES, "BOOLEAN"),
        "float": (kind == "DOUBLE") | kind.startswith("DECIMAL"),
        "number": kind.isin(*INTEGER_TYPES, "BOOLEAN", "DOUBLE") | kind.startswith("DECIMAL"),
        "string": kind == "STRING",
        "boolean": kind == "BOOLEAN",
        "object": kind.startswith("OBJECT"),
        "array": kind.startswith("ARRAY"),
    }
    if type_name not in checks:
        raise ValueError(f"unknown type {type_name!r}; expected one of {sorted(checks)}")
    return F.coalesce(checks[type_name], F.lit(False))
