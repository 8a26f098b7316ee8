"""Find the best earlier row within a lookback horizon, without a per-key cross join.

Time is split into buckets as long as the horizon, so a candidate can match probes in at most two
buckets. Candidates and probes are aggregated to one row per key and timestamp, and a running
minimum over each bucket resolves all of its probes at once. The work is linear even for hot keys.

Probes need ``probe_ts``. Candidates need ``candidate_ts`` and ``match``, the value to return. Both
lookups return the probes with the selected ``match``, which is null if no candidate is in range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.time import floor_time, to_micros, shift_time, window_number


def _build_timeline(
    probes: DataFrame, boundaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and timestamp, with each value column's minimum and a probe flag."""
    value_columns = [
        name for name in boundaries.columns if name not in (*keys, "probe_ts")
    ]
    probe_flags = probes.select(*keys, "probe_ts", F.lit(True).alias("_asked"))
    return (
        boundaries.unionByName(probe_flags, allowMissingColumns=True)
        .groupBy(*keys, "probe_ts")
        .agg(*(F.min(name).alias(name) for name in (*value_columns, "_asked")))
    )


def _span(keys: Sequence[str], horizon: timedelta) -> WindowSpec:
    return Window.partitionBy(*keys, window_number("probe_ts", horizon))


def _match_probes(
    probes: DataFrame, timeline: DataFrame, keys: Sequence[str], best_match: Column
) -> DataFrame:
    matches = timeline.withColumn("match", best_match).filter(
        F.col("_asked") & F.isnotnull("match")
    )
    return probes.join(
        matches.select(*keys, "probe_ts", "match"), [*keys, "probe_ts"], "left"
    )


def prefilter_probes(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Keep probes with a candidate in the same or previous time bucket; no others can match.

    When candidates are sparse, this removes most probes before the shuffles of the full lookup.
    """
    bucket = window_number("candidate_ts", horizon)
    candidate_buckets = candidates.select(
        *keys, F.explode(F.array(bucket, bucket + 1)).alias("_span")
    )
    bucketed_probes = probes.withColumn("_span", window_number("probe_ts", horizon))
    return bucketed_probes.join(
        candidate_buckets.distinct(), [*keys, "_span"], "left_semi"
    ).drop("_span")


def min_match_within(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Add the minimum ``match`` of candidates in ``[probe_ts - horizon, probe_ts]`` to each probe.

    A candidate's validity interval starts in one bucket and ends in the next, so the result is the
    minimum over the intervals that have already started or have yet to end in the probe's bucket.
    """
    interval = F.array("candidate_ts", shift_time("candidate_ts", horizon))
    boundaries = candidates.select(
        "*", F.posexplode(interval).alias("_end", "probe_ts")
    ).select(
        *keys,
        "probe_ts",
        F.when(F.col("_end") == 0, F.col("match")).alias("_opens"),
        F.when(F.col("_end") == 1, F.col("match")).alias("_closes"),
    )
    timeline = _build_timeline(probes, boundaries, keys)
    bucket_window = _span(keys, horizon)
    best_match = F.least(
        F.min("_opens").over(bucket_window.orderBy("probe_ts")),
        F.min("_closes").over(bucket_window.orderBy(F.desc("probe_ts"))),
    )
    return _match_probes(probes, timeline, keys, best_match)


def asof_join_before(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Add the ``match`` of the latest candidate strictly before each probe, within ``horizon``.

    Ties are broken by the smallest ``match``. Candidates also need ``usable_after``, and match only
    probes that are later than that timestamp.
    """
    valid_from = shift_time(
        F.greatest("candidate_ts", "usable_after"), timedelta(microseconds=1)
    )
    valid_to = shift_time("candidate_ts", horizon)
    carryover_ts = F.greatest(valid_from, floor_time(valid_to, horizon))
    boundaries = candidates.filter(valid_from <= valid_to).select(
        *keys,
        F.explode(F.array(valid_from, carryover_ts)).alias("probe_ts"),
        F.struct((-F.unix_micros("candidate_ts")).alias("negated_time"), "match").alias(
            "_offer"
        ),
    )
    nearest = F.min("_offer").over(_span(keys, horizon).orderBy("probe_ts"))
    timeline = _build_timeline(probes, boundaries, keys).withColumn("_nearest", nearest)
    age = F.unix_micros("probe_ts") + F.col("_nearest.negated_time")
    return _match_probes(
        probes,
        timeline,
        keys,
        F.when(age <= to_micros(horizon), F.col("_nearest.match")),
    )
