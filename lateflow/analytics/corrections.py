"""Analyze how late records affect the order table: changes, merge conflicts and version history.

``stored`` is the order table before any merge. ``staged`` holds late records pending a merge:
the order columns, a unique ``record_id``, and the ``run_id`` of their backfill run. ``images``
holds the pre- and post-merge row images from :func:`lateflow.operators.upsert.build_merge_images`.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lateflow.functions.latency import fractional_latency
from lateflow.functions.times import utc_date
from lateflow.operators.layout import filter_not_null
from lateflow.operators.running import (
    min_after,
    sum_before,
    time_slice,
    with_running_aggregates,
)
from lateflow.operators.skew import build_hot_key_predicate
from lateflow.operators.upsert import (
    INSERTED,
    UPDATED,
    has_action,
    filter_with_order_id,
    filter_without_order_id,
    with_stored_row_counts,
)
from lateflow.schema import CORRECTED_COLUMNS
from lateflow.sources.scratch import materialize
from lateflow.sources.tables import MERGE, WRITE


def build_change_feed(images: DataFrame) -> DataFrame:
    """Return one row per insert or update, with old and new values. No-op updates are excluded."""
    feed_columns = ("amount", "status", "ingest_ts", "is_late")
    return images.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.when(has_action(INSERTED), "insert").otherwise("update").alias("change_type"),
        "record_id",
        "order_id",
        "event_ts",
        *(
            F.col(image)[name].alias(f"{image}_{name}")
            for name in feed_columns
            for image in ("old", "new")
        ),
    )


def compute_daily_impact(images: DataFrame) -> DataFrame:
    """Compute affected row counts and pre- and post-merge late orders, revenue and mean latency per event date."""
    image_columns = {"before": F.col("old"), "after": F.col("new")}
    return images.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count_if(~has_action(INSERTED)).alias("rows_before"),
        F.count_if(has_action(UPDATED)).alias("rows_updated"),
        F.count_if(has_action(INSERTED)).alias("rows_inserted"),
        *(
            F.count_if(image["is_late"]).alias(f"late_{suffix}")
            for suffix, image in image_columns.items()
        ),
        *(
            F.sum(image["amount"]).alias(f"revenue_{suffix}")
            for suffix, image in image_columns.items()
        ),
        *(
            F.avg(fractional_latency(image["ingest_ts"])).alias(f"latency_{suffix}")
            for suffix, image in image_columns.items()
        ),
    )


def find_strict_merge_conflicts(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Find order ids with multiple records in one run, which a strict merge rejects.

    If the order exists by that run, the update is ambiguous; a new order would be inserted twice.
    """
    duplicate_keys = (
        filter_with_order_id(staged)
        .groupBy("run_id", "order_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(F.struct(*CORRECTED_COLUMNS)).alias("distinct_versions"),
        )
        .withColumn("in_earlier_run", F.row_number().over(_order_runs_window()) > 1)
        .filter(F.col("record_count") > 1)
    )
    order_exists = F.col("in_earlier_run") | (F.col("stored_rows") > 0)
    return with_stored_row_counts(duplicate_keys, stored, ids=staged).select(
        "run_id",
        "order_id",
        "record_count",
        "distinct_versions",
        "stored_rows",
        F.when(order_exists, "ambiguous_update")
        .otherwise("double_insert")
        .alias("conflict"),
    )


def find_stale_overwrites(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Find records that their run would apply even though a newer version of the order is already known.

    ``is_final`` marks records that no later run overwrites, so their stale values persist.
    """
    runs_window = _order_runs_window()
    applied_records = (
        filter_with_order_id(staged)
        .groupBy("run_id", "order_id")
        .agg(F.max(F.struct("ingest_ts", "record_id")).alias("record"))
        .select("run_id", "order_id", "record.*")
        .withColumn(
            "newest_staged",
            F.max("ingest_ts").over(
                runs_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("is_final", F.lead("run_id").over(runs_window).isNull())
    )
    return (
        with_stored_row_counts(
            applied_records,
            stored,
            F.max("ingest_ts").alias("newest_stored"),
            ids=staged,
        )
        .withColumn("newest_known_ts", F.greatest("newest_stored", "newest_staged"))
        .filter(F.col("ingest_ts") < F.col("newest_known_ts"))
        .select(
            "record_id",
            "run_id",
            "order_id",
            "ingest_ts",
            "newest_known_ts",
            "is_final",
        )
    )


def simulate_commit_history(
    stored: DataFrame, staged: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Simulate the commit history with ``stored`` as version 0 and each staged run merged in order.

    Each merge's update and insert counts follow from the run in which an id first occurs, so all
    versions are computed in one pass instead of one merge per run.
    """
    stored_rows = F.col("stored_rows")
    is_first = F.col("is_first")
    ids_by_run = (
        filter_with_order_id(staged)
        .select("run_id", "order_id")
        .distinct()
        .withColumn("is_first", F.row_number().over(_order_runs_window()) == 1)
    )
    keyed_counts = with_stored_row_counts(ids_by_run, stored, ids=staged).select(
        "run_id",
        F.when(stored_rows > 0, stored_rows)
        .when(is_first, 0)
        .otherwise(1)
        .alias("updated"),
        ((stored_rows == 0) & is_first).cast("long").alias("inserted"),
    )
    null_key_counts = filter_without_order_id(staged).select(
        "run_id", F.lit(0), F.lit(1)
    )
    initial_write = stored.agg(F.count("*").alias("rows")).select(
        F.lit(None), F.lit(0), "rows"
    )

    commit_window = Window.orderBy(F.asc_nulls_first("run_id"))
    return (
        keyed_counts.union(null_key_counts)
        .union(initial_write)
        .groupBy("run_id")
        .agg(
            F.sum("updated").alias("rows_updated"),
            F.sum("inserted").alias("rows_inserted"),
        )
        .join(run_log.select("run_id", "finished_ts"), "run_id", "left")
        .select(
            (F.row_number().over(commit_window) - 1).cast("long").alias("version"),
            "run_id",
            F.col("finished_ts").alias("commit_ts"),
            F.when(F.col("run_id").isNull(), WRITE).otherwise(MERGE).alias("operation"),
            "rows_updated",
            "rows_inserted",
            F.sum("rows_inserted").over(commit_window).alias("table_rows"),
        )
    )


def build_version_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's amount and status, with validity intervals.

    Ties on ``ingest_ts`` are broken by the greatest amount, then status. Most orders have few
    observations and need a single window. Hot keys are processed in time slices.
    """
    valid_observations = filter_not_null(observations, "order_id", "ingest_ts").select(
        "order_id", "ingest_ts", "amount", "status"
    )
    is_hot_key = build_hot_key_predicate(valid_observations, ["order_id"])
    regular_observations = (
        valid_observations
        if is_hot_key is None
        else valid_observations.filter(~is_hot_key)
    )
    versions = _collapse_consecutive_states(
        _deduplicate_observations(regular_observations.repartition("order_id")),
        "order_id",
    )
    if is_hot_key is not None:
        hot_observations = _deduplicate_observations(
            valid_observations.filter(is_hot_key)
        ).withColumn("slice", time_slice("ingest_ts"))
        versions = versions.unionByName(
            _merge_slice_versions(
                materialize(
                    _collapse_consecutive_states(hot_observations, "order_id", "slice")
                )
            )
        )
    return versions.select(
        "order_id", "version_no", "state.*", "valid_from", "valid_to"
    )


def revenue_by_lag(observations: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Compute each day's order count and revenue as of the end of that day and the next ``max_lag_days`` days.

    An order is assigned to the date of its earliest event time. It is counted once it has been
    observed, using the amount from its latest observation as of the cutoff date.
    """
    order_window = Window.partitionBy("order_id")
    cutoff_date = F.date_add("event_date", "lag_days")
    return (
        filter_not_null(observations, "order_id", "event_ts", "ingest_ts")
        .groupBy("order_id", utc_date("ingest_ts").alias("known_from"))
        .agg(
            F.min("event_ts").alias("event_ts"),
            F.max(F.struct("ingest_ts", "amount"))["amount"].alias("amount"),
        )
        .withColumn("event_date", utc_date(F.min("event_ts").over(order_window)))
        .withColumn(
            "replaced_on", F.lead("known_from").over(order_window.orderBy("known_from"))
        )
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .filter(F.col("known_from") <= cutoff_date)
        .filter(F.col("replaced_on").isNull() | (F.col("replaced_on") > cutoff_date))
        .groupBy("event_date", "lag_days")
        .agg(F.count("*").alias("known_orders"), F.sum("amount").alias("known_revenue"))
    )


def _order_runs_window() -> WindowSpec:
    """Return a per-order window sorted by run. Expects one row per run and order, so the run count bounds partition size."""
    return Window.partitionBy("order_id").orderBy("run_id")


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy("order_id", "ingest_ts").agg(
        F.max(F.struct("amount", "status")).alias("state")
    )


def _collapse_consecutive_states(states: DataFrame, *partition_keys: str) -> DataFrame:
    """Collapse consecutive equal states within ``partition_keys`` into numbered versions."""
    ingest_window = Window.partitionBy(*partition_keys).orderBy("ingest_ts")
    return (
        states.withColumn("previous", F.lag("state").over(ingest_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .select(
            *partition_keys,
            F.row_number().over(ingest_window).alias("version_no"),
            "state",
            F.col("ingest_ts").alias("valid_from"),
            F.lead("ingest_ts").over(ingest_window).alias("valid_to"),
        )
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions into one history per order, sorting only one summary row per slice.

    A slice's first version is dropped if its state equals the last state of the previous slice.
    """
    version_no = F.col("version_no")
    is_continuation = F.col("continues")
    is_first = version_no == 1
    is_last = F.col("valid_to").isNull()
    previous_state = F.lag("last_state").over(
        Window.partitionBy("order_id").orderBy("slice")
    )
    slice_summaries = (
        versions.filter(is_first | is_last)
        .groupBy("order_id", "slice")
        .agg(
            F.max(F.when(is_first, F.struct("state", "valid_from", "valid_to"))).alias(
                "first"
            ),
            F.max(F.when(is_last, F.col("state"))).alias("last_state"),
            F.max(version_no).alias("found"),
        )
        .withColumn("continues", F.col("first.state").eqNullSafe(previous_state))
    )
    running_aggregates = {
        "earlier": sum_before(F.col("found") - is_continuation.cast("int")),
        "next_start": min_after(
            F.when(is_continuation, F.col("first.valid_to")).otherwise(
                F.col("first.valid_from")
            )
        ),
    }
    slices = with_running_aggregates(
        slice_summaries, ["order_id"], ["slice"], running_aggregates, None
    )
    return (
        versions.join(slices, ["order_id", "slice"])
        .filter(~(is_first & is_continuation))
        .select(
            "order_id",
            (F.coalesce("earlier", F.lit(0)) + version_no - is_continuation.cast("int"))
            .cast("int")
            .alias("version_no"),
            "state",
            "valid_from",
            F.coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )
