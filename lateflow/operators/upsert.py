"""Upsert logic for late records.

One record is applied per order id. It overwrites the corrected columns, nulls included, in every
target row with exactly that id, or is inserted if there is no match. Null ids never match: target
rows with a null id are left unchanged, and all source records with a null id are inserted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.functions.latency import whole_second_latency
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import prefilter_by_keys, sparse_lookup_join
from lateflow.schema import CORRECTED_COLUMNS, FIXED_COLUMNS, ORDER_COLUMNS
from lateflow.sources.scratch import materialize
from lateflow.sources.sizes import fits_broadcast

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_records(records: DataFrame, tie_break_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by order id, keeping all null-id records; ``copies`` counts the input records per output row.

    Records are ranked by ``ingest_ts``, then by ``tie_break_cols``, descending with nulls last.
    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    sort_cols = ["ingest_ts", *tie_break_cols]
    value_cols = [
        name for name in records.columns if name not in ("order_id", *sort_cols)
    ]
    latest = (
        filter_with_order_id(records)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*sort_cols, *value_cols)).alias("_winner"),
            F.count("*").alias("copies"),
        )
        .select("order_id", "_winner.*", "copies")
    )
    return (
        filter_without_order_id(records)
        .withColumn("copies", F.lit(1).cast("long"))
        .unionByName(latest)
    )


def collapse_runs(
    records: DataFrame, run_col: str, tie_break_cols: Sequence[str]
) -> DataFrame:
    """Reduce the records to one per order id, equivalent to merging the runs sequentially.

    The corrected columns and ``run_col`` come from the last run, even if its record is older. The
    fixed columns, which only matter for a new order, come from the run that would insert it.
    """
    sort_cols = ["ingest_ts", *tie_break_cols]
    first_run_values = F.max_by(
        F.struct(*FIXED_COLUMNS), F.struct(F.bitwise_not(run_col), *sort_cols)
    )
    last_run_values = F.max_by(
        F.struct(run_col, *CORRECTED_COLUMNS), F.struct(run_col, *sort_cols)
    )
    collapsed = (
        filter_with_order_id(records)
        .groupBy("order_id")
        .agg(first_run_values.alias("_first"), last_run_values.alias("_last"))
        .select("order_id", "_first.*", "_last.*")
    )
    return (
        filter_without_order_id(records)
        .select(*ORDER_COLUMNS, run_col)
        .unionByName(collapsed)
    )


def with_stored_row_counts(
    records: DataFrame,
    target: DataFrame,
    *extra_aggs: Column,
    ids: DataFrame | None = None
) -> DataFrame:
    """Add ``stored_rows``, the number of target rows matching each record's id, and any ``extra_aggs`` over them.

    ``records`` must not be skewed on any non-null id. ``ids`` is an optional DataFrame that
    contains the same order ids and is cheaper to compute.
    """
    candidates = prefilter_by_keys(
        filter_not_null(target, "order_id"),
        records if ids is None else ids,
        "order_id",
        exact=False,
    )
    counts = candidates.groupBy("order_id").agg(
        F.count("*").alias("stored_rows"), *extra_aggs
    )
    with_counts = filter_not_null(records, "order_id").join(counts, "order_id", "left")
    return with_counts.unionByName(
        filter_without_order_id(records), allowMissingColumns=True
    ).fillna({"stored_rows": 0})


def build_merge_images(
    target: DataFrame, source: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build the before and after image of every row for a merge of ``source`` (one record per id) into ``target``.

    Each row has its id, its fixed columns, ``merge_action``, and its corrected columns in two
    structs: ``old`` (null for an inserted row) and ``new``. ``carry`` lists additional source
    columns to pass through; they are null in unmatched target rows.
    """
    can_broadcast = fits_broadcast(source)
    source = source if can_broadcast else materialize(source)
    image = F.struct(*CORRECTED_COLUMNS)
    before = target.select("order_id", *FIXED_COLUMNS, image.alias("old"))
    corrections = filter_not_null(source, "order_id").select(
        "order_id", image.alias("new"), *carry
    )
    if can_broadcast:
        joined = before.join(F.broadcast(corrections), "order_id", "left")
        matched_ids = (
            before.join(F.broadcast(corrections), "order_id", "left_semi")
            .select("order_id")
            .distinct()
        )
        unmatched = source.join(F.broadcast(matched_ids), "order_id", "left_anti")
    else:
        joined = sparse_lookup_join(before, corrections, "order_id")
        unmatched = with_stored_row_counts(source, target).filter(
            F.col("stored_rows") == 0
        )
    existing = joined.withColumns(
        {
            "merge_action": F.when(F.col("new").isNull(), KEPT).otherwise(UPDATED),
            "new": F.coalesce("new", "old"),
        }
    )
    inserted = unmatched.select(
        "order_id",
        *FIXED_COLUMNS,
        image.alias("new"),
        *carry,
        F.lit(INSERTED).alias("merge_action")
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def upsert(
    target: DataFrame, source: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``target`` merged with ``source`` (one record per id), with recomputed latency and ``merge_action``."""
    merged = build_merge_images(target, source, carry).select("*", "new.*")
    latency = whole_second_latency().alias("latency_minutes")
    return merged.select(*ORDER_COLUMNS, latency, "merge_action", *carry)


def has_action(*actions: str) -> Column:
    """Return a predicate for rows whose ``merge_action`` is one of ``actions``."""
    return F.col("merge_action").isin(*actions)


def filter_with_order_id(records: DataFrame) -> DataFrame:
    """Return the records with a non-null order id.

    Here and in :func:`filter_without_order_id` the id is re-projected so that the optimizer knows whether it is null.
    When their union is split by id again, it can then prune a branch and avoid an unnecessary scan.
    """
    return filter_not_null(records, "order_id").withColumn(
        "order_id", F.coalesce("order_id", F.lit(""))
    )


def filter_without_order_id(records: DataFrame) -> DataFrame:
    """Return the records with a null order id."""
    return records.filter("order_id IS NULL").withColumn(
        "order_id", F.lit(None).cast("string")
    )
