"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.joins import join_null_safe
from tillflow.storage.scratch import materialize

_BAND_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in_n: Column, seed: int
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of each stratum, rounded up, and add ``stratum_size``.

    ``key`` must be unique, and ``one_in_n`` is an expression over the stratum columns. The rows
    with the lowest seeded key hashes are selected. To avoid sorting a stratum, the hashes are
    counted in 4,096 bands: bands below the cutoff are included in full, and only the band
    containing the cutoff is ranked. ``df`` is read three times.
    """
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), key)).withColumn(
        "_band", F.shiftright("_ticket", 64 - _BAND_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    sample_size = F.call_function("div", F.col("stratum_size") + one_in_n - 1, one_in_n)
    rows_in_lower_bands = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    cutoffs = materialize(
        hashed.groupBy(*strata, "_band")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_places", sample_size - rows_in_lower_bands)
        .filter(F.col("_places").between(1, F.col("count")))
        .select(*strata, "stratum_size", "_places", F.col("_band").alias("_cut"))
    )
    candidates = join_null_safe(hashed, cutoffs, strata)
    at_cutoff = (
        candidates.filter(F.col("_band") == F.col("_cut"))
        .withColumn(
            "_place", F.row_number().over(stratum_window.orderBy("_ticket", key))
        )
        .filter(F.col("_place") <= F.col("_places"))
    )
    below_cutoff = candidates.filter(F.col("_band") < F.col("_cut"))
    columns = [*df.columns, "stratum_size"]
    return below_cutoff.select(*columns).unionByName(at_cutoff.select(*columns))
