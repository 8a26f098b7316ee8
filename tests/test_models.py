"""Tests for the ML models on held-out synthetic data with known patterns and edge-case rows."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from tests import brute_force
from tests.building import at, make_edge_case_feed, event, received, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tillflow.plans.models.forecast import forecast_store_daily_sales
from tillflow.plans.models.nowcast import nowcast_settled_revenue
from tillflow.plans.models.peer_groups import cluster_stores_by_daypart
from tillflow.plans.models.void_risk import void_risk_scores
from tillflow.sinks.tables import ResultTables

LAST_WEEK = datetime(2026, 3, 23)


def with_edge_case_rows(events):
    return received(events) + make_edge_case_feed()


def make_sale_events(sales):
    return [event(f"X{i:06d}", **fields) for i, fields in enumerate(sales)]


def test_forecast_beats_weekday_mean_baseline_without_data_leakage(spark, tmp_path):
    rng = np.random.default_rng(1)
    weekday_rates = [10, 9, 10, 12, 18, 24, 6]
    sales = make_sale_events(
        {"store_id": f"S{store}", "event_ts": at(days=day)}
        for store in range(20)
        for day in range(28)
        for _ in range(rng.poisson(weekday_rates[day % 7] * (1 + store / 10)))
    )
    rows = with_edge_case_rows(sales)
    full_df = forecast_store_daily_sales(
        spark, write_tables(tmp_path / "all", till_events=rows)
    )
    result = collect_rows(full_df)

    counts = Counter(
        (s["store_id"], s["event_ts"].date()) for s in brute_force.live(rows)
    )
    train_stores = {
        s for s, day in counts if date(2026, 3, 2) <= day < LAST_WEEK.date()
    } - {None}
    forecast_days = [LAST_WEEK.date() + timedelta(days=n) for n in range(7)]
    expected = [
        (
            s,
            day,
            counts[s, day],
            sum(counts[s, day - timedelta(weeks=w)] for w in (1, 2, 3)) / 3,
        )
        for s in train_stores
        for day in forecast_days
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] < math.inf for row in result)
    assert sum(abs(row[4] - row[2]) for row in result) < sum(
        abs(row[3] - row[2]) for row in result
    )

    past = with_edge_case_rows(sale for sale in sales if sale["event_ts"] < LAST_WEEK)
    past_df = forecast_store_daily_sales(
        spark, write_tables(tmp_path / "past", till_events=past)
    )
    assert_same_rows(past_df.drop("actual_count"), full_df.drop("actual_count"))


def test_stores_are_clustered_by_local_hour_and_assigned_to_nearest_centroid(
    spark, tmp_path
):
    rng = random.Random(2)
    peak_hours = [6, 11, 16, 21]
    zones = {
        f"S{n:02d}": ("UTC", "Asia/Tokyo", "America/New_York")[n % 3] for n in range(12)
    }

    def sample_sale_time(store_index, zone):
        hour = peak_hours[store_index % 4] + rng.choice([-1, 0, 0, 1])
        local_ts = datetime(2026, 3, rng.randrange(2, 20), hour, tzinfo=ZoneInfo(zone))
        return local_ts.astimezone(UTC).replace(tzinfo=None)

    sales = make_sale_events(
        {"store_id": store, "event_ts": sample_sale_time(store_index, zone)}
        for store_index, (store, zone) in enumerate(zones.items())
        for _ in range(100)
    )
    rows, zones["north"] = with_edge_case_rows(sales), "Africa/Johannesburg"
    all_zones = zones | {"south": "Nowhere", "shut": "UTC"}
    stores = [(store, store, None, zone) for store, zone in all_zones.items()]
    data_dir = write_tables(tmp_path / "data", till_events=rows, stores=stores)
    result = sorted(
        collect_rows(cluster_stores_by_daypart(spark, data_dir, str(tmp_path / "out")))
    )

    histograms = {store: np.zeros(24) for store in zones}
    for sale in brute_force.live(rows):
        if zone := zones.get(sale["store_id"]):
            local_ts = sale["event_ts"].replace(tzinfo=UTC).astimezone(ZoneInfo(zone))
            histograms[sale["store_id"]][local_ts.hour] += 1
    assert [row[:3] for row in result] == [
        (s, h.sum(), h.argmax()) for s, h in histograms.items()
    ]
    assert [row[3] for row in result[:12]] == [1, 2, 3, 4] * 3
    profiles = np.array([counts / counts.sum() for counts in histograms.values()])
    means = np.array(
        [profiles[[row[3] == n for row in result]].mean(axis=0) for n in (1, 2, 3, 4)]
    )
    for (*_, cluster_no, distance), profile in zip(result, profiles, strict=True):
        distances = np.linalg.norm(means - profile, axis=1)
        assert (cluster_no, distance) == (
            distances.argmin() + 1,
            pytest.approx(distances.min()),
        )
    stored = (
        ResultTables(spark, str(tmp_path / "out"))
        .read("mean_profiles")
        .orderBy("cluster_no")
    )
    assert np.allclose([row.mean_profile for row in stored.collect()], means)


def area_under_roc(scores, labels):
    positives = np.array(scores)[list(labels)]
    negatives = np.array(scores)[[not x for x in labels]]
    return (
        (positives[:, None] > negatives).mean()
        + (positives[:, None] >= negatives).mean()
    ) / 2


def test_void_risk_beats_amount_baseline_without_label_leakage(spark, tmp_path):
    rng, events = random.Random(3), []
    for i in range(16_000):
        store = rng.randrange(4)
        price = round(rng.lognormvariate(3.5, 0.8), 2)
        sale = {"store_id": f"S{store}", "unit_price": price, "event_ts": at(i * 145)}
        events.append(event(f"X{i}", **sale))
        if rng.random() < (0.03, 0.06, 0.15, 0.35)[store] * (price / 35) ** 0.4:
            events.append(event(f"X{i}", "DELETE", 2, **sale))
    rows = with_edge_case_rows(events)
    out_dir = str(tmp_path / "out")
    scores_df = void_risk_scores(
        spark, write_tables(tmp_path / "all", till_events=rows), out_dir
    )
    ids, _, amounts, labels, risks = zip(*collect_rows(scores_df), strict=True)

    expected = []
    for transaction_id, history in brute_force.events_by_transaction(rows).items():
        arrivals = [e["arrived_at"] for e in history if e["op"] == "INSERT"]
        if arrivals and min(arrivals) >= LAST_WEEK:
            expected.append((transaction_id, history[0]["op"] == "DELETE"))
    assert_same_rows(zip(ids, labels, strict=True), expected)
    assert all(0 <= risk <= 1 for risk in risks)
    assert area_under_roc(risks, labels) > area_under_roc(amounts, labels) + 0.1
    assert np.mean(risks) == pytest.approx(np.mean(labels), rel=0.15)
    quality = ResultTables(spark, out_dir).read("quality").first()
    assert quality.area_under_roc == pytest.approx(area_under_roc(risks, labels))

    unlabelled = [
        row for row in rows if row["op"] == "INSERT" or row["arrived_at"] < LAST_WEEK
    ]
    unlabelled_df = void_risk_scores(
        spark, write_tables(tmp_path / "blind", till_events=unlabelled[::-1])
    )
    assert_same_rows(unlabelled_df.drop("is_voided"), scores_df.drop("is_voided"))


def test_nowcast_accounts_for_late_voids_and_sales_delayed_by_outage(spark, tmp_path):
    outage = (at(days=16, hours=2), at(days=17))
    events = []
    for sale in make_sale_events(
        {"store_id": store, "event_ts": at(days=day, minutes=10 * step)}
        for store in ("steady", "flaky")
        for day in range(21)
        for step in range(60)
    ):
        ts = sale["event_ts"]
        is_delayed = sale["store_id"] == "flaky" and outage[0] <= ts < outage[1]
        events.append(sale | {"arrived_at": outage[1] if is_delayed else ts})
        if sale["transaction_id"].endswith("0"):
            events.append(
                sale | {"op": "DELETE", "op_seq": 2, "arrived_at": at(days=ts.day - 1)}
            )
    rows = with_edge_case_rows(events)
    nowcast = nowcast_settled_revenue(
        spark, write_tables(tmp_path, till_events=rows)
    ).collect()

    def sum_revenue(sales, store, day):
        matching = (
            s for s in sales if (s["store_id"], s["event_ts"].date()) == (store, day)
        )
        return pytest.approx(sum(filter(math.isfinite, brute_force.amounts(matching))))

    for row in nowcast:
        known_sales = brute_force.live(
            r for r in rows if r["arrived_at"].date() <= row.sale_day
        )
        assert row.known_revenue == sum_revenue(known_sales, row.store_id, row.sale_day)
        assert row.settled_revenue == sum_revenue(
            brute_force.live(rows), row.store_id, row.sale_day
        )
        assert math.isfinite(row.predicted_revenue)
    eval_rows = [
        r
        for r in nowcast
        if r.store_id in ("steady", "flaky") and r.sale_day < LAST_WEEK.date()
    ]
    assert [(r.store_id, r.sale_day.day) for r in eval_rows if r.likely_offline] == [
        ("flaky", 18)
    ]
    model_error = sum(abs(r.predicted_revenue - r.settled_revenue) for r in eval_rows)
    assert model_error < 0.1 * sum(
        abs(r.known_revenue - r.settled_revenue) for r in eval_rows
    )


@pytest.mark.parametrize(
    ("size", "error_share"), [("sf0.001", 1), ("sf0.01", 1), ("sf0.1", 0.95)]
)
def test_nowcast_is_no_worse_than_end_of_day_baseline(
    spark, sample_data, tmp_path, size, error_share
):
    nowcast_settled_revenue(spark, str(sample_data / size), str(tmp_path))
    errors = ResultTables(spark, str(tmp_path)).read("errors").first()
    assert errors.model_error <= error_share * errors.baseline_error + 0.005
