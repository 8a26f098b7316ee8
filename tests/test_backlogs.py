"""Tests that streaming output is unchanged by a backlog, with many partitions and compactions."""

import pytest

from tests.building import make_edge_case_feed, make_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql
from tests.overlapping import submit_cases
from tillflow.plans.catalog import all_queries, sql_definition
from tillflow.streaming import replay
from tillflow.streaming.job import StreamingJob

STREAMING_QUERIES = [
    "archive_events_by_day",
    "merge_with_added_field",
    "state_change_feed",
    "stream_arrival_rates",
    "stream_batch_progress_log",
    "stream_category_leaderboard",
    "stream_drop_redeliveries",
    "stream_finalized_windows",
    "stream_into_existing_tables",
    "stream_match_voids_to_sales",
    "stream_rolling_hour_sales",
    "stream_running_store_totals",
    "stream_store_activity_sessions",
    "stream_store_freshness",
    "stream_void_rate_alerts",
]


def drain_all_at_once(job, source, checkpoint_path, deliveries):
    deliveries.release_all()
    job.run(source, checkpoint_path)
    return job.tables.snapshot()


@pytest.fixture(scope="module")
def backlog_runs(request, spark, tmp_path_factory):
    batched_events = [
        row | {"batch_no": (0, 1, 2, 3, 5, 6, 7)[index // 58]}
        for index, row in enumerate(make_edge_case_feed())
    ]
    tables = make_edge_case_tables() | {"till_events": batched_events}
    data_dir = write_tables(tmp_path_factory.mktemp("backlog"), **tables)

    def check_query(name):
        query = all_queries()[name]
        assert_matches_sql(query(spark, data_dir), data_dir, sql_definition(query))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "_run_with_a_stop", drain_all_at_once)
        patch.setattr(StreamingJob, "_layout", {"ids": 50, "days": 2})
        patch.setattr(StreamingJob, "follow_up", lambda job: job.compact(min_writes=4))
        yield from submit_cases(request, check_query)


@pytest.mark.parametrize("case", STREAMING_QUERIES)
def test_backlog_output_matches_live_feed(backlog_runs, case):
    backlog_runs[case].result()
