"""Tests for the time, money and payment group column functions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import INFINITY, NAN, create_dataframe
from tests.comparing import assert_same_rows
from tillflow.functions.events import payment_group
from tillflow.functions.money import format_currency, is_finite, round_to_cents
from tillflow.functions.time import (
    MINUTE,
    floor_time,
    iso_text,
    local_day,
    parse_iso_time,
    utc_day,
    valid_time_zone,
)


def assert_maps(spark, column_fn, data_type, expected, name="value"):
    df = create_dataframe(spark, [(value,) for value in expected], **{name: data_type})
    assert_same_rows(df.withColumn("result", column_fn(F.col(name))), expected.items())


def test_floor_time_rounds_down_to_window_start(spark):
    expected = {
        datetime(2026, 3, 4, 14, 23, 11): datetime(2026, 3, 4, 14, 20),
        datetime(2026, 3, 4, 14, 24, 59, 999_999): datetime(2026, 3, 4, 14, 20),
        datetime(2026, 3, 4, 14, 25): datetime(2026, 3, 4, 14, 25),
        datetime(1969, 12, 31, 23, 58): datetime(1969, 12, 31, 23, 55),
        None: None,
    }
    assert_maps(spark, lambda ts: floor_time(ts, 5 * MINUTE), "timestamp", expected)


def test_floor_time_requires_positive_window_length(spark):
    with pytest.raises(ValueError, match="positive length"):
        floor_time("event_ts", timedelta(0))


def test_utc_day_and_iso_text_ignore_session_time_zone(spark):
    early = datetime(2026, 3, 8, 0, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 55)
    assert_maps(
        spark, utc_day, "timestamp", {early: early.date(), pre_epoch: pre_epoch.date()}
    )
    expected = {early: "2026-03-08T00:30:00", pre_epoch: "1969-12-31T23:55:00"}
    assert_maps(spark, iso_text, "timestamp", expected)


def test_local_day_handles_dst_transition(spark):
    expected = {
        datetime(2026, 3, 8, 4, 30): date(2026, 3, 7),
        datetime(2026, 3, 9, 4, 30): date(2026, 3, 9),
    }
    assert_maps(
        spark,
        lambda ts: local_day(ts, F.lit("America/New_York")),
        "timestamp",
        expected,
    )


def test_valid_time_zone_accepts_only_iana_names(spark):
    invalid = dict.fromkeys(["Mars/Olympus", "+02:00", "PST", "europe/paris", "", None])
    assert_maps(
        spark, valid_time_zone, "string", {"Europe/Paris": "Europe/Paris"} | invalid
    )


def test_parse_iso_time_defaults_to_utc_without_offset(spark):
    valid = {
        "2026-03-02T09:05:07": datetime(2026, 3, 2, 9, 5, 7),
        "2026-03-02 09:05:07.000001": datetime(2026, 3, 2, 9, 5, 7, 1),
        "2026-03-02T09:05:07Z": datetime(2026, 3, 2, 9, 5, 7),
        "2026-03-02T09:05:07-05:00": datetime(2026, 3, 2, 14, 5, 7),
        "2026-03-02T09:05+0130": datetime(2026, 3, 2, 7, 35),
        "2026-03-02": datetime(2026, 3, 2),
    }
    invalid = [
        "2026-02-30T09:00:00",
        "2026-03-02T25:00:00",
        "2026",
        "09:05:07",
        "now",
        "",
        None,
    ]
    assert_maps(spark, parse_iso_time, "string", valid | dict.fromkeys(invalid))


def test_format_currency_includes_cents_and_thousands_separators(spark):
    cases = {
        1234.5: "$1,234.50",
        -5.0: "$-5.00",
        -0.001: "$0.00",
        -INFINITY: "$-inf",
        None: None,
    }
    assert_maps(
        spark, lambda value: format_currency(round_to_cents(value)), "double", cases
    )


def test_is_finite_is_false_for_nan_and_infinity(spark):
    expected = {-1e300: True, NAN: False, INFINITY: False, -INFINITY: False, None: None}
    assert_maps(spark, is_finite, "double", expected)


def test_payment_group_normalizes_only_ascii_case_and_spaces(spark):
    groups = {" CARD ": "card", "cash\t": "other", "ＣＡＳＨ": "other"}
    groups |= {"  ": "unknown", None: "unknown"}
    assert_maps(spark, lambda _: payment_group(), "string", groups, name="payment_type")
