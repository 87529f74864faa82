"""Readers for a dataset: a folder that stores each pipeline input as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lateflow.schema import MESSAGE_SCHEMA, ORDER_COLUMNS, TABLE_SCHEMA
from lateflow.sources.parquet_folders import read_with_merged_schema
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.sizes import repartition_small_input

_STORED_ORDER_FIELDS = [TABLE_SCHEMA[name] for name in ORDER_COLUMNS]

# Inputs with a fixed schema. Parquet timestamps without a time zone are read as UTC instants.
SCHEMAS = {
    "raw_orders": StructType(_STORED_ORDER_FIELDS),
    "late_orders": StructType(
        [
            *StructType().add("record_id", "long").add("run_id", "long"),
            *_STORED_ORDER_FIELDS,
        ]
    ),
    "order_messages": MESSAGE_SCHEMA,
    "landing_files": StructType()
    .add("file_path", "string")
    .add("modified_ts", "timestamp")
    .add("content", "string"),
    "backfill_runs": (
        StructType()
        .add("run_id", "long")
        .add("scheduled_ts", "timestamp")
        .add("started_ts", "timestamp")
        .add("finished_ts", "timestamp")
        .add("attempts", "integer")
        .add("outcome", "string")
    ),
    "allowed_values": StructType()
    .add("field_name", "string")
    .add("allowed_value", "string"),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input, which is either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def input_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of the named input's files in bytes."""
    return SharedPath(spark, input_path(data_dir, name)).total_bytes()


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input, merging the schemas of its files if it has no fixed schema."""
    if name not in SCHEMAS:
        return read_with_merged_schema(spark, input_path(data_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input for JSON parsing or serialization, repartitioning small inputs to use all cores."""
    return repartition_small_input(
        load(spark, data_dir, name), input_bytes(spark, data_dir, name)
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input containing JSON as a stream, with all rows in the first micro-batch."""
    stream = stream_parquet(spark, input_path(data_dir, name), SCHEMAS[name])
    return repartition_small_input(stream, input_bytes(spark, data_dir, name))


def stream_parquet(
    spark: SparkSession, path: Location, schema: StructType
) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    source = SharedPath(spark, path)
    parent, _, name = str(source).rpartition("/")
    # Spark only streams from directories and globs, so pass a single file as a glob that matches only that file.
    return spark.readStream.schema(schema).parquet(
        f"{parent}/{{{name}}}" if source.is_file() else str(source)
    )
