"""DataFrame sizing helpers for choosing query plans. These choices never affect results."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_BYTES_PER_VALUE = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold. Requires a full scan.

    Uses the uncompressed size, which can be 50 times Spark's estimate from compressed file sizes.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and measure_size(df)[1] <= threshold


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and uncompressed size in bytes of ``df``, computed in a single pass."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    row_count, total_bytes = df.selectExpr(
        "count(*)", f"sum({row_size_sql})"
    ).collect()[0]
    return row_count, total_bytes or 0


def repartition_small_input(df: DataFrame, file_bytes: int) -> DataFrame:
    """Repartition ``df`` by its first column, an ID, if it has too few input splits to use the available cores.

    Parsing JSON costs far more than this shuffle. Large inputs already have enough splits and are left unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, file_bytes // _MIN_BYTES_PER_TASK)
    num_splits = file_bytes // _MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_tasks, df.columns[0]) if num_tasks >= 2 * num_splits else df
    )


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for the size in bytes of ``expr`` within a row."""
    terms = [f"{_BYTES_PER_VALUE}L"]
    if isinstance(data_type, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(data_type, StructType):
        terms += [
            _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        item_size_sql = _byte_size_sql("item", data_type.elementType)
        terms.append(
            f"coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size_sql}), 0)"
        )
    return " + ".join(terms)
