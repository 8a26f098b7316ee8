"""Build DataFrames and columns from small Python values without starting a Python worker."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schema import Columns, to_ddl


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single array, map or struct literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def single_row_df(
    spark: SparkSession, record: Mapping[str, Any], schema: Columns
) -> DataFrame:
    """Create a DataFrame from a single record, such as a run's metrics."""
    row = nested_literal(record, to_ddl(schema)).alias("record")
    return spark.range(1, numPartitions=1).select(row).select("record.*")


def empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
