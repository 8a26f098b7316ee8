"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from tillflow.plans.catalog import all_queries


@pytest.fixture
def plan(spark, sample_data):
    return lambda name: get_physical_plan(
        all_queries()[name](spark, str(sample_data / "sf0.001"))
    )


def steps(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_metrics_plan_prunes_scan_and_applies_group_limit_before_shuffle(plan):
    plan_text = plan("windowed_store_sales")
    assert "IsNotNull(transaction_id)" in plan_text
    assert not re.search("event_id|product_id|payment_type", plan_text)
    assert steps(plan_text).index("WindowGroupLimit") < steps(plan_text).index(
        "Exchange"
    )


def test_decoding_skips_shuffle_when_scan_has_enough_partitions(spark, sample_data):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    decoded_df = all_queries()["decode_topic_payloads"](
        session, str(sample_data / "sf0.001")
    )
    assert not re.search("Exchange|Python|Pandas", get_physical_plan(decoded_df))


def test_decoding_parses_payload_once_and_pushes_down_topic_filter(plan):
    plan_text = plan("decode_topic_payloads")
    assert plan_text.count("from_json") == 1
    assert "EqualTo(topic,till-changes)" in plan_text
