"""Validation of JSON scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
    xxhash64,
)

from leadtime.functions.numbers import finite
from leadtime.operators.frames import with_columns_evaluated_once

ZIP, LAT, LNG = FIELDS = ("seller_zip_code_prefix", "customer_lat", "customer_lng")

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
DIGITS_PATTERN = r"\A\d+\z"


def decode(requests: DataFrame) -> DataFrame:
    """Parse each request's ``body`` into three typed fields, and set ``error`` for invalid requests.

    The error is ``malformed`` unless the body is exactly one standard JSON object, ``missing_field`` if a field is
    absent or null, and ``bad_value`` if the ZIP is not an integer or a coordinate is not a finite number. Numbers may
    be given as strings. Rejected requests have null fields. Only they retain their body, to reduce later shuffle size.

    Spark's JSON parser imposes two limitations: a body is ``malformed`` if any field is nested about 1,000 levels deep
    or is a number of over 1,000 digits, and a ZIP counts as an integer if its fraction is too small for 18 decimals.
    """
    parsed = with_columns_evaluated_once(
        requests, {"_parsed": _parse_with_checksum(col("body"))}
    )
    raw_fields, sentinel = (get("_parsed", index) for index in (0, 1))
    coordinates = {name: _parse_coordinate(raw_fields[name]) for name in (LAT, LNG)}
    typed = with_columns_evaluated_once(
        parsed, {ZIP: _format_zip(raw_fields[ZIP])} | coordinates
    )
    typed = with_columns_evaluated_once(typed, {ZIP: _parse_integer(col(ZIP))})

    is_single_object = raw_fields.isNotNull() & sentinel["seal"].eqNullSafe(
        _checksum(col("body"))
    )
    error = (
        when(~is_single_object, "malformed")
        .when(
            raw_fields[ZIP].isNull()
            | raw_fields[LAT].isNull()
            | raw_fields[LNG].isNull(),
            "missing_field",
        )
        .when(isnull(ZIP) | isnull(LAT) | isnull(LNG), "bad_value")
    )
    is_valid = isnull("error")
    masked_cols = {name: when(is_valid, col(name)) for name in FIELDS} | {
        "body": when(~is_valid, col("body"))
    }
    return typed.withColumn("error", error).withColumns(masked_cols).drop("_parsed")


def decode_deduplicated(requests: DataFrame) -> DataFrame:
    """Decode requests and deduplicate by ``request_id``. Partial aggregation drops duplicates before the shuffle."""
    return decode(requests).dropDuplicates(["request_id"])


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(isnull("error")).drop("body", "error")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(isnotnull("error")).select(
        "request_id", "received_at", "body", "error"
    )


def _checksum(body: Column) -> Column:
    return xxhash64(body).cast("string")


def _parse_with_checksum(body: Column) -> Column:
    """Parse the JSON array ``[body, sentinel]``, reading every field as a string.

    Spark ignores trailing content after the first JSON value. The sentinel holds the body's checksum, so it cannot
    appear in the body itself, and is the second element only if the body is exactly one JSON value.
    """
    wrapped_json = concat(
        lit("["), body, lit(',{"seal":"'), _checksum(body), lit('"}]')
    )
    schema = f"array<struct<{ZIP}: string, {LAT}: string, {LNG}: string, seal: string>>"
    return from_json(wrapped_json, schema, STRICT_JSON_OPTIONS)


def _parse_coordinate(text: Column) -> Column:
    return when(text.rlike(JSON_NUMBER_PATTERN), finite(text.try_cast("double")))


def _format_zip(text: Column) -> Column:
    """Return an all-digit ZIP unchanged, and any other numeric ZIP as JSON, so that strings keep their quotes.

    ``9350.0`` is a valid ZIP but ``"9350.0"`` is not, and they are indistinguishable once parsed as strings. Only these
    rare bodies are parsed a second time.
    """
    zip_json = to_json(from_json("body", f"{ZIP} variant", STRICT_JSON_OPTIONS)[ZIP])
    return when(text.rlike(DIGITS_PATTERN), text).when(
        text.rlike(JSON_NUMBER_PATTERN), zip_json
    )


def _parse_integer(text: Column) -> Column:
    as_decimal = text.try_cast("decimal(38, 18)")
    as_long = as_decimal.try_cast("long")
    return coalesce(
        text.try_cast("long"),
        when((as_long == as_decimal) & (as_long == text.try_cast("double")), as_long),
    )
