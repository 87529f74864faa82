"""The ``Plan`` type and timestamp normalization for plan results."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampType

from lateflow.functions.times import to_utc_ntz

Plan = Callable[[SparkSession, str], DataFrame]


def to_utc_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert each ``TIMESTAMP`` column to a UTC ``TIMESTAMP_NTZ``, which is independent of the time zone."""
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    return df.withColumns({name: to_utc_ntz(name) for name in timestamp_cols})


def in_utc(plan: Plan) -> Plan:
    """Decorate a plan to return its timestamps as UTC wall-clock times, matching the dataset."""

    @wraps(plan)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return to_utc_timestamp_ntz(plan(spark, data_dir))

    return wrapper
