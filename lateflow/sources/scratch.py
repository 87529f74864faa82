"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateflow.session import is_local
from lateflow.sources.paths import Location, SharedPath


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting out; it then uses the temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return SharedPath(spark, root or f"file:{tempfile.gettempdir()}").temporary_folder(
        "lateflow"
    )


def write_and_reload(rows: DataFrame, output_dir: Location) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Fails if ``output_dir`` already exists."""
    rows.write.parquet(str(output_dir), mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(str(output_dir))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to truncate lineage and give the optimizer accurate size statistics."""
    return write_and_reload(rows, create_scratch_folder(rows.sparkSession) / "rows")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few tuples. Using Arrow avoids Python workers and gives it a known size."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` for side effects only, discarding the output."""
    rows.write.save(format="noop", mode="append")


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
