"""Conform order rows from any schema version to the current schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from lateflow.functions.latency import whole_second_latency
from lateflow.functions.times import from_utc_ntz, parse_iso_timestamp
from lateflow.schema import TABLE_SCHEMA, TIME_TEXT_OF


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the order table's columns, column order and types, keeping extra columns at the end.

    Columns are matched by name. Missing timestamps are parsed from their string columns and a missing
    latency is computed; any other missing column is null. Timestamps without a time zone are treated as UTC.
    """
    if df.dtypes[: len(TABLE_SCHEMA)] == [
        (f.name, f.dataType.simpleString()) for f in TABLE_SCHEMA
    ]:
        return df
    return df.select(*_conformed_columns(df.schema))


def conform_present_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`conform_to_schema`, omitting columns that are neither in ``df`` nor derivable from it."""
    available_cols = {
        *df.columns,
        *(
            ts_col
            for ts_col, text_col in TIME_TEXT_OF.items()
            if text_col in df.columns
        ),
    }
    if available_cols.issuperset(TIME_TEXT_OF):
        available_cols.add("latency_minutes")
    missing_cols = [name for name in TABLE_SCHEMA.names if name not in available_cols]
    return (
        conform_to_schema(df).drop(*missing_cols)
        if missing_cols
        else conform_to_schema(df)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


@cache
def _conformed_columns(layout: StructType) -> list[Column]:
    source_types = {field.name: field.dataType for field in layout}

    def conform_field(field: StructField) -> Column:
        if source_types.get(field.name) == TimestampNTZType():
            return from_utc_ntz(F.col(field.name))
        if field.name in source_types:
            return F.col(field.name).cast(field.dataType)
        if TIME_TEXT_OF.get(field.name) in source_types:
            return parse_iso_timestamp(TIME_TEXT_OF[field.name])
        return F.lit(None).cast(field.dataType)

    columns = {field.name: conform_field(field) for field in TABLE_SCHEMA}
    if "latency_minutes" not in source_types:
        columns["latency_minutes"] = whole_second_latency(
            columns["ingest_ts"], columns["event_ts"]
        )
    extra_cols = [F.col(f"`{name}`") for name in source_types if name not in columns]
    return [*(value.alias(name) for name, value in columns.items()), *extra_cols]
