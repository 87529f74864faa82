"""Read an existing Parquet file or directory as one DataFrame, merging the schemas of its files."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lateflow.functions.times import parse_iso_timestamp
from lateflow.sources import file_tasks
from lateflow.sources.paths import Location, SharedPath

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


class FileGroup(NamedTuple):
    """Files that can be read in one scan. Fields are JSON-serializable so they can be stored in table metadata."""

    paths: list[str]
    options: dict[str, str]
    schema: dict
    file_count: int

    def read(self, spark: SparkSession, target_schema: StructType) -> DataFrame:
        """Read the files and conform them to ``target_schema``, filling missing columns with nulls."""
        source_schema = StructType.fromJson(self.schema)
        df = (
            spark.read.schema(source_schema)
            .options(**self.options)
            .parquet(*self.paths)
        )
        if source_schema == target_schema:
            return df

        def cast_column(field: StructField):
            if field.name not in source_schema.names:
                return F.lit(None).cast(field.dataType)
            if (source_schema[field.name].dataType, field.dataType) == (
                StringType(),
                TimestampType(),
            ):
                return parse_iso_timestamp(F.col(f"`{field.name}`"))
            return F.col(f"`{field.name}`").cast(field.dataType)

        return df.select(
            *(cast_column(field).alias(field.name) for field in target_schema)
        )


def read_with_merged_schema(spark: SparkSession, path: Location) -> DataFrame:
    """Recursively read all data files at ``path``, using the schema from :func:`merge_schemas`."""
    groups = discover_file_groups(spark, path)
    return reduce(
        DataFrame.union, (group.read(spark, merge_schemas(groups)) for group in groups)
    )


def discover_file_groups(spark: SparkSession, path: Location) -> list[FileGroup]:
    """Group the data files at ``path`` into the fewest scans: one, unless types or partition layouts differ."""
    root = SharedPath(spark, path)
    if root.is_file():
        return [_infer_file_group(spark, [str(root)], {}, 1)]
    # A file's partition pattern is the directory above its first "name=value" segment plus the partition column names.
    relative_dir = F.regexp_replace(
        F.substr("path", F.lit(len(str(root)) + 1)), r"/[^/]*$", ""
    )
    pattern = F.when(
        relative_dir.contains("="), F.regexp_replace(relative_dir, r"=[^/]*", "=")
    ).otherwise("")
    files_df = spark.read.load(
        str(root), "binaryFile", **_RECURSIVE_READ_OPTIONS
    ).select("path", pattern.alias("place"))

    def get_options(pattern: str) -> dict[str, str]:
        return (
            {"basePath": f"{root}{pattern.partition('=')[0].rpartition('/')[0]}"}
            if pattern
            else _RECURSIVE_READ_OPTIONS
        )

    file_count, min_pattern, max_pattern = files_df.agg(
        F.count("*"), F.min("place"), F.max("place")
    ).first()
    if min_pattern == max_pattern and get_options(min_pattern).get(
        "basePath", str(root)
    ) == str(root):
        try:
            return [
                _infer_file_group(
                    spark, [str(root)], get_options(min_pattern), file_count
                )
            ]
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
    layouts_df = files_df.mapInArrow(
        partial(file_tasks.read_layouts, str(root)),
        "path string, place string, layout string",
    )
    groups = (
        layouts_df.groupBy("place", "layout")
        .agg(F.collect_list("path").alias("paths"))
        .collect()
    )
    return [
        _infer_file_group(
            spark, group.paths, get_options(group.place), len(group.paths)
        )
        for group in sorted(groups)
    ]


def merge_schemas(groups: Sequence[FileGroup]) -> StructType:
    """Return the union of the groups' schemas.

    Numeric types are widened, timestamp/string conflicts resolve to timestamp, and other conflicts to string.
    """
    types: dict[str, DataType] = {}
    for field in (
        field for group in groups for field in StructType.fromJson(group.schema)
    ):
        types[field.name] = _common_type(
            types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _infer_file_group(
    spark: SparkSession, paths: list[str], options: dict[str, str], file_count: int
) -> FileGroup:
    """Build a file group with an inferred schema, treating timestamps without a time zone as UTC."""
    fields = [
        StructField(
            field.name,
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType,
        )
        for field in spark.read.options(mergeSchema="true", **options)
        .parquet(*paths)
        .schema
    ]
    return FileGroup(paths, options, StructType(fields).jsonValue(), file_count)


def _common_type(left: DataType, right: DataType) -> DataType:
    if left == right:
        return left
    if {left, right} == {TimestampType(), StringType()}:
        return TimestampType()
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(left, base_type) and isinstance(right, base_type):
            return widest_type
    return StringType()
