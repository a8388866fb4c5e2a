"""Tests for request validation. All request bodies are synthetic, and many are intentionally malformed."""

import json
import math
import random
import re
from decimal import Decimal

from leadtime.operators.requests import FIELDS, decode
from leadtime.plans.scoring import validate_requests
from tests.support import create_df, read_rows

JSON_VALUES = (
    *(
        "9350",
        "-5",
        "0",
        "-0",
        "9350.0",
        "9.35e3",
        "935E+1",
        "9350.5",
        "1e-30",
        "1e999",
        "-23.57698293467452",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "9007199254740993.0",
        "1" * 50,
    ),
    *(
        '"09350"',
        '"9350.0"',
        '"-5"',
        '"+5"',
        '" 5"',
        '"5\\n"',
        '"1e3"',
        '"-23.5"',
        '"NaN"',
        '"Infinity"',
        '""',
    ),
    *(
        '"\\u0039"',
        '"٥"',
        '"5d"',
        '"0x10"',
        '"' + "0" * 45 + '7"',
        '"null"',
        "null",
        "true",
        "[1]",
        "{}",
    ),
    *('{"a": 1, "a": 2}', "NaN", "Infinity", "09350", "+5", ".5", "5.", "'5'", "five"),
)


def make_request_body(zip_code="9350", lat="-23.5", lng="-46.5", extra=""):
    return f'{{"seller_zip_code_prefix": {zip_code}, "customer_lat": {lat}, "customer_lng": {lng}{extra}}}'


def reference_decode(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_zip_code(value):
        value = (
            Decimal(value)
            if isinstance(value, str) and re.fullmatch("[0-9]+", value)
            else value
        )
        in_long_range = isinstance(value, Decimal) and -(2**63) <= value < 2**63
        return int(value) if in_long_range and value == int(value) else None

    def parse_coordinate(value):
        is_numeric_str = isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
        )
        return (
            float(value)
            if (is_numeric_str or isinstance(value, Decimal))
            and math.isfinite(float(value))
            else None
        )

    try:
        request = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        request = None
    if not isinstance(request, dict):
        return None, None, None, "malformed"
    raw_values = [request.get(name) for name in FIELDS]
    if any(value is None for value in raw_values):
        return None, None, None, "missing_field"
    parsed_values = (
        parse_zip_code(raw_values[0]),
        parse_coordinate(raw_values[1]),
        parse_coordinate(raw_values[2]),
    )
    return (
        (None, None, None, "bad_value")
        if None in parsed_values
        else (*parsed_values, None)
    )


def assert_decode_matches_reference(spark, bodies):
    requests_df = create_df(
        spark, "text string, body string", [(body, body) for body in bodies]
    ).repartition(2)
    for text, *actual in decode(requests_df).select("text", *FIELDS, "error").collect():
        assert tuple(actual) == reference_decode(text), text


def test_decode_matches_reference_for_edge_case_values(spark):
    assert_decode_matches_reference(
        spark,
        [
            make_request_body(**{name: value})
            for name in ("zip_code", "lat")
            for value in JSON_VALUES
        ],
    )


def test_decode_requires_single_valid_json_object(spark):
    valid_body = make_request_body()
    extras = (
        ",",
        ', "customer_lat": null',
        ', "seller_zip_code_prefix": 7.0',
        ', "a": {"customer_lat": 1}',
        " /**/",
    )
    extras += (
        ', "a": NaN',
        ', "a": [1,]',
        ', "a": "\t"',
        ', "a": "\\x"',
        ', "seal": "1"',
        f', "a": "{"x" * 99_999}"',
    )
    bodies = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "{}",
        "[]",
        f"[{valid_body}]",
        f"\n {valid_body}\r\n",
        valid_body[:-1],
        valid_body.upper(),
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            valid_body,
            f",{valid_body}",
            "]",
            "}",
            " x",
            ',{"seal":"1"}]',
            "\x00",
        )
    ] + ["﻿" + valid_body]
    assert_decode_matches_reference(
        spark, bodies + [make_request_body(extra=extra) for extra in extras]
    )


def test_decode_matches_reference_for_fuzzed_bodies(spark):
    rng, bodies = random.Random(5), []
    for _ in range(3000):
        body = make_request_body(
            rng.choice(["9350", '"09350"', "9350.0"]),
            extra=', "cart": {"units": [1, "a"]}',
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body) + 1)
            body = (
                body[:position]
                + rng.choice(["", *'{}[]",:.-+e05 \\'])
                + body[position + rng.randint(0, 1) :]
            )
        bodies.append(body)
    assert_decode_matches_reference(spark, bodies)


def test_each_request_is_stored_once_as_accepted_or_rejected(spark, config):
    validate_requests(spark, config)
    validate_requests(spark, config)
    bodies_by_id = {
        row["request_id"]: row["body"]
        for row in read_rows(config.data_dir, "delivery_requests")
    }
    accepted = spark.read.parquet(config.path("accepted_requests")).collect()
    rejected = spark.read.parquet(config.path("rejected_requests")).collect()
    assert sorted(row.request_id for row in accepted + rejected) == sorted(bodies_by_id)
    assert all(None not in row for row in accepted)
    assert rejected and all(
        row.error and row.body == bodies_by_id[row.request_id] for row in rejected
    )
