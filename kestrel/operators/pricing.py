"""Bulk pricing of logged requests: parse, validate, check quantity, quote.

The service prices one request at a time: it coerces ``product_id`` and
``quantity`` to integers, rejects the request when that fails, rejects a
quantity below one, and quotes ``unit_price x quantity``. Here the same rules
run as one narrow projection over a whole table or stream, so pricing never
shuffles; only removing replayed requests does.

Statuses: ``ok``, ``invalid_request`` (the body does not parse) and
``invalid_quantity`` (quantity <= 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.json_fields import coerced_int, field, is_of_type, parse_object

OK = "ok"
INVALID_REQUEST = "invalid_request"
INVALID_QUANTITY = "invalid_quantity"
DEFAULT_UNIT_PRICE = 10.0
REQUEST_FIELDS = ("product_id", "quantity")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: replays are exact copies of their request, so
    de-duplicating whole rows keeps one per ``request_id``. Grouping on all
    (narrow, already parsed) columns runs as a hash aggregate with map-side
    de-duplication, where ``dropDuplicates`` on the id would sort."""
    return requests.distinct()


def parse_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``product_id``, ``quantity`` (bigint) and ``status`` from the JSON body.

    Both fields must be present and acceptable integers (see
    ``kestrel.functions.json_fields.coerced_int``); otherwise status is
    ``invalid_request`` and both are NULL. Values are not range-checked.
    """
    variant, is_object = parse_object(F.col(body_col))
    pid = coerced_int(field(variant, "product_id"))
    qty = coerced_int(field(variant, "quantity"))
    parsed = is_object & pid.isNotNull() & qty.isNotNull()
    return (
        requests.drop(*[c for c in ("product_id", "quantity", "status") if c in requests.columns])
        .withColumn("_parsed", F.struct(pid.alias("p"), qty.alias("q"), parsed.alias("ok")))
        .withColumn("product_id", F.when(F.col("_parsed.ok"), F.col("_parsed.p")))
        .withColumn("quantity", F.when(F.col("_parsed.ok"), F.col("_parsed.q")))
        .withColumn("status", F.when(F.col("_parsed.ok"), F.lit(OK)).otherwise(F.lit(INVALID_REQUEST)))
        .drop("_parsed")
    )


def check_quantity(parsed: DataFrame) -> DataFrame:
    """Mark parsed requests: ``accepted`` is quantity >= 1; failures get ``invalid_quantity``.

    Rows that failed parsing keep their status and get ``accepted`` false.
    """
    accepted = (F.col("status") == OK) & (F.col("quantity") > 0)
    return parsed.withColumn("accepted", accepted).withColumn(
        "status",
        F.when((F.col("status") == OK) & ~accepted, F.lit(INVALID_QUANTITY)).otherwise(F.col("status")),
    )


def quote(checked: DataFrame, unit_price: float | Column = DEFAULT_UNIT_PRICE) -> DataFrame:
    """Add ``total_price = unit_price x quantity`` for ok rows, NULL otherwise.

    ``unit_price`` is a number or a Column (for example a catalogue price
    joined beside the request); no rounding is applied.
    """
    price = unit_price if isinstance(unit_price, Column) else F.lit(float(unit_price))
    return checked.withColumn(
        "total_price", F.when(F.col("status") == OK, price.cast("double") * F.col("quantity"))
    )


def price_requests(requests: DataFrame, unit_price: float | Column = DEFAULT_UNIT_PRICE, body_col: str = "body") -> DataFrame:
    """Parse, check and quote every request (no de-duplication)."""
    return quote(check_quantity(parse_requests(requests, body_col)), unit_price)


def split_priced(priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(responses with ``product_id, total_price``, rejected requests with ``status`` as reason)."""
    ok = priced.filter(F.col("status") == OK)
    rejected = priced.filter(F.col("status") != OK)
    return ok, rejected


def validate_records(records: DataFrame, schema: dict[str, str], body_col: str = "body") -> DataFrame:
    """Add ``valid``: the body is one JSON object holding every key with its type.

    ``schema`` maps keys to type names (``integer``, ``float``, ``number``,
    ``string``, ``boolean``, ``object``, ``array``). Nothing is coerced; extra
    keys pass; booleans are integers, as in Python's ``isinstance``.
    """
    variant, is_object = parse_object(F.col(body_col))
    valid = is_object
    for key, type_name in schema.items():
        valid = valid & is_of_type(field(variant, key), type_name)
    return records.withColumn("valid", F.coalesce(valid, F.lit(False)))
