"""Tests for the payload wire format. The malformed payloads are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests import brute_force
from tests.building import make_edge_case_feed, event, feed, create_dataframe, payload
from tests.comparing import assert_same_rows, collect_rows
from tillflow.functions.payload import encode_payload, field_types, outline
from tillflow.operators.decode import decode_events
from tillflow.schema import EVENT_COLUMNS

SALE = event("T1")


def decode(spark, *payloads):
    rows = [(p.encode() if isinstance(p, str) else p,) for p in payloads]
    return collect_rows(
        decode_events(create_dataframe(spark, rows, payload="binary"), "payload")
    )


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [*make_edge_case_feed(), dict.fromkeys(EVENT_COLUMNS)]
    encoded = feed(spark, rows).select(encode_payload().alias("payload"))
    assert all(
        list(json.loads(text)) == list(EVENT_COLUMNS)
        for (text,) in collect_rows(encoded)
    )
    assert_same_rows(decode_events(encoded, "payload"), brute_force.fields(rows))


def test_type_mismatch_nulls_only_affected_field(spark):
    bad_fields = [
        ("quantity", "3"),
        ("quantity", 2.5),
        ("quantity", [1]),
        ("op_seq", 2**31),
        ("op_seq", {"quantity": 7}),
        ("unit_price", "n/a"),
        ("unit_price", {"cents": 400}),
        ("event_ts", "2026-13-01T00:00:00"),
        ("event_ts", 1_772_442_000),
    ]
    decoded = decode(
        spark, *(payload(SALE, **{name: value}) for name, value in bad_fields)
    )
    assert decoded == brute_force.fields(SALE | {name: None} for name, _ in bad_fields)


def test_malformed_payload_decodes_to_all_null_row(spark):
    valid_json = payload(SALE)
    malformed = [
        None,
        "",
        "hello",
        "null",
        valid_json[:-1],
        f"[{valid_json}]",
        valid_json + valid_json,
        valid_json + " junk",
        valid_json + "}",
        valid_json + "]",
        valid_json + ",",
        f"{valid_json},{valid_json}",
        f"{valid_json},{valid_json}]",
        valid_json + ', "more": 1',
        valid_json.replace('"', "'"),
        valid_json.encode().replace(b"north", b"n\xffrth"),
        payload(SALE, quantity="three")[:-1],
    ]
    assert decode(spark, *malformed) == [(None,) * 10] * len(malformed)


def test_field_names_are_case_sensitive_and_string_fields_serialize_other_types_as_json(
    spark,
):
    text = ' {"OP": "INSERT", "store_id": 17, "product_id": {"a": [1]}, "event_id": "\\u00e9 "} '
    expected = {"store_id": "17", "product_id": '{"a":[1]}', "event_id": "é "}
    assert decode(spark, text) == brute_force.fields(
        [dict.fromkeys(EVENT_COLUMNS) | expected]
    )


def test_field_types_distinguishes_quoted_from_unquoted_values(spark):
    data = {
        "a": "1",
        "b": 1,
        "c": "true",
        "d": False,
        "e": None,
        'f"': {"g": 1},
        "": [],
        "h": "{",
    }
    types = [
        "string",
        "number",
        "string",
        "boolean",
        "null",
        "object",
        "array",
        "string",
    ]
    df = create_dataframe(spark, [(json.dumps(data),)], payload="string")
    types_df = df.select(F.inline(field_types("payload")))
    assert collect_rows(types_df) == list(zip(data, types, strict=True))


def test_outline_preserves_field_types_and_payload_validity(spark):
    rng = random.Random(1)
    valid = json.dumps(
        {"a1": "x", 'b": 12,': 12.5, "c": ["d", ': "e'], "f": {"g": -70}, "h": 10}
    )
    offsets = (rng.randrange(len(valid)) for _ in range(2_000))
    mutated = [
        valid[:n] + rng.choice('"\\:,.01 \t}e') + valid[n + n % 2 :] for n in offsets
    ]
    df = create_dataframe(
        spark, [(text,) for text in (valid, *mutated)], payload="string"
    )
    types_df = df.select(field_types("payload"), field_types(outline("payload")))
    expected, actual = zip(
        *collect_rows(types_df.toDF("expected", "found")), strict=True
    )
    assert actual == expected
    assert 100 < expected.count(None) < len(expected) - 100
