"""Landing folder audits: file inventory, source reconciliation and pickup by scheduled runs.

``files`` is a snapshot of the folder: ``file_path``, ``modified_ts`` and ``content``. ``runs`` is
the scheduler log. It has one row per ten-minute slot regardless of order volume, so it is
processed in an unpartitioned window.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.json_text import extract_objects
from lateflow.functions.measures import sum_or_zero
from lateflow.functions.times import SECOND, to_micros, micros_between, utc_date
from lateflow.operators.asof import join_next_event
from lateflow.operators.codec import decode_documents, decode_messages
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import lookup_join, prefilter_by_keys
from lateflow.operators.upsert import (
    INSERTED,
    KEPT,
    collapse_runs,
    with_stored_row_counts,
)
from lateflow.schema import CORRECTED_COLUMNS, select_order_schema
from lateflow.sources.landing import in_subfolder, is_input_file
from lateflow.sources.scratch import materialize


def summarize_landing_files(files: DataFrame) -> DataFrame:
    """Count files, bytes and records per day and file kind: ready, empty, unreadable or non-input."""
    record_count = F.col("records")
    file_kind = (
        F.when(in_subfolder(), "subfolder")
        .when(~is_input_file(), "other_suffix")
        .when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("ready")
    )
    return (
        files.withColumn(
            "records",
            F.when(is_input_file(), F.array_size(extract_objects(F.col("content")))),
        )
        .groupBy(utc_date("modified_ts").alias("landed_date"), file_kind.alias("kind"))
        .agg(
            F.count("*").alias("file_count"),
            sum_or_zero(F.octet_length("content")).alias("total_bytes"),
            sum_or_zero(record_count).alias("record_count"),
            F.min("modified_ts").alias("oldest_ts"),
        )
    )


def reconcile_with_topic(
    messages: DataFrame, files: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count occurrences per source for each order that was flagged late on the topic or has landed.

    The finding is ``not_landed``, ``copied`` (late on the topic and landed), ``known_order``
    (landed and otherwise known) or ``landing_only``. One aggregation replaces three joins.
    """
    topic_records = decode_messages(
        messages, select_order_schema("order_id", "is_late")
    )
    landed_records = decode_documents(
        files.filter(is_input_file()), select_order_schema("order_id")
    )
    source_dfs = [
        topic_records.select(
            "order_id",
            F.when(F.col("is_late"), "late_messages")
            .otherwise("other_messages")
            .alias("place"),
        ),
        landed_records.select("order_id", F.lit("landed_records")),
        stored.select("order_id", F.lit("stored_rows")),
    ]
    sources = ("late_messages", "other_messages", "landed_records", "stored_rows")
    seen_in = {source: F.col(source) > 0 for source in sources}
    finding = (
        F.when(~seen_in["landed_records"], "not_landed")
        .when(seen_in["late_messages"], "copied")
        .when(seen_in["other_messages"] | seen_in["stored_rows"], "known_order")
        .otherwise("landing_only")
    )
    return (
        filter_not_null(reduce(DataFrame.union, source_dfs), "order_id")
        .groupBy("order_id")
        .agg(
            *(F.count_if(F.col("place") == source).alias(source) for source in sources)
        )
        .filter(seen_in["late_messages"] | seen_in["landed_records"])
        .withColumn("finding", finding)
    )


def reconcile_rows(
    table: DataFrame, stored: DataFrame, messages: DataFrame, files: DataFrame
) -> DataFrame:
    """Check that ``table``, initialized from ``stored``, ingested all ``messages`` and ``files`` exactly once.

    ``table`` holds each row's ``merge_action`` as first written. Returns one row per ``check_name``,
    with the count ``expected`` from the inputs and the count ``found`` in the table.
    """
    landed_records = decode_documents(
        files.filter(is_input_file()), select_order_schema("order_id")
    )
    origin = F.when(F.col("message_id").isNotNull(), "streamed").otherwise(
        F.col("merge_action")
    )
    source_dfs = [
        table.select("order_id", origin.alias("origin")),
        stored.select(F.lit(None), F.lit("stored")),
        messages.select(F.lit(None), F.lit("sent")),
        landed_records.select("order_id", F.lit("landed")),
    ]
    origins = (KEPT, INSERTED, "streamed", "stored", "sent", "landed")
    count_exprs = [F.count_if(F.col("origin") == name).alias(name) for name in origins]
    counts_by_id = (
        reduce(DataFrame.union, source_dfs).groupBy("order_id").agg(*count_exprs)
    )

    is_null_id = F.col("order_id").isNull()
    is_landed_id = ~is_null_id & (F.col("landed") > 0)
    in_table = F.col(KEPT) + F.col(INSERTED) + F.col("streamed") > 0
    checks = {
        "stored_rows": (sum_or_zero("stored"), sum_or_zero(KEPT)),
        "topic_messages": (sum_or_zero("sent"), sum_or_zero("streamed")),
        "landed_ids": (F.count_if(is_landed_id), F.count_if(is_landed_id & in_table)),
        "landed_without_id": [
            sum_or_zero(F.when(is_null_id, F.col(name)))
            for name in ("landed", INSERTED)
        ],
        "ids_inserted_twice": (
            F.lit(0),
            F.count_if(~is_null_id & (F.col(INSERTED) > 1)),
        ),
    }
    return _evaluate_checks(counts_by_id, checks)


def reconcile_corrections(
    orders: DataFrame, stored: DataFrame, files: DataFrame
) -> DataFrame:
    """Check that ``orders`` matches the latest landed record per id, in the format of :func:`reconcile_rows`.

    Assumes ``files`` were merged in ascending ``cycle`` order. For each landed id, every row originally in
    ``stored`` must match. Otherwise one matching row is enough, as the rest may have arrived after the merge.
    """
    landed_records = filter_not_null(
        decode_documents(files.filter(is_input_file())), "order_id"
    )
    corrected_values = F.struct(*CORRECTED_COLUMNS)
    latest_records = materialize(
        collapse_runs(landed_records, "cycle", ["file_path", "record_no"]).select(
            "order_id", corrected_values.alias("last")
        )
    )
    matches_latest = corrected_values.eqNullSafe(F.col("last"))
    match_counts = (
        lookup_join(
            prefilter_by_keys(orders, latest_records, "order_id", exact=False),
            latest_records,
            ["order_id"],
            "inner",
        )
        .filter(matches_latest)
        .groupBy("order_id")
        .agg(F.count_if(F.col("message_id").isNull()).alias("unstreamed"))
    )
    counts_by_id = with_stored_row_counts(
        latest_records.select("order_id"), stored
    ).join(match_counts, "order_id", "left")
    corrected_count = sum_or_zero(F.when(F.col("stored_rows") > 0, F.col("unstreamed")))
    checks = {
        "corrected_rows": (sum_or_zero("stored_rows"), corrected_count),
        "ids_with_last_values": (F.count("*"), F.count("unstreamed")),
    }
    return _evaluate_checks(counts_by_id, checks)


def compute_pickup_delays(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each input file's first successful run after landing, its wait time and the failed run count in between."""
    # Missed runs = failures remaining when the file landed minus failures remaining at its pickup.
    remaining_runs_window = Window.orderBy(F.desc("started_ts"))
    failures_ahead = F.col("failures_ahead")
    pickup_run = F.when(
        _is_successful_run(),
        F.struct("started_ts", "run_id", "finished_ts", failures_ahead),
    )
    run_starts = (
        runs.withColumn(
            "failures_ahead",
            F.count_if(~_is_successful_run()).over(remaining_runs_window),
        )
        .withColumn("pickup", F.min(pickup_run).over(remaining_runs_window))
        .select("started_ts", "failures_ahead", "pickup")
        .distinct()
    )
    missed_runs = F.coalesce(failures_ahead, F.lit(0)) - F.coalesce(
        "pickup.failures_ahead", F.lit(0)
    )
    return join_next_event(
        _filter_input_files(files), "modified_ts", run_starts, "started_ts"
    ).select(
        "file_path",
        "modified_ts",
        "pickup.run_id",
        (micros_between("modified_ts", "pickup.finished_ts") / to_micros(SECOND)).alias(
            "wait_seconds"
        ),
        missed_runs.alias("missed_runs"),
    )


def find_files_archived_unread(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Find files that would be archived unread if every run archived all pending files on completion.

    The cause is ``arrived_mid_run`` if the archiving run succeeded, otherwise ``failed_run``. This library's
    own cycle cannot lose files this way; the result lists the files to replay after using a scheduler that can.
    """
    archive_events = filter_not_null(runs, "finished_ts").select(
        F.col("finished_ts").alias("archived_ts"),
        F.struct("run_id", _is_successful_run().alias("succeeded")).alias("run"),
    )
    started_ts = F.col("started_ts")
    read_events = runs.filter(_is_successful_run()).select(
        started_ts.alias("archived_ts"), started_ts.alias("read_ts")
    )
    timeline = (
        archive_events.unionByName(read_events, allowMissingColumns=True)
        .groupBy("archived_ts")
        .agg(F.min("run").alias("run"), F.max("read_ts").alias("read_ts"))
        .withColumn("read_ts", F.max("read_ts").over(Window.orderBy("archived_ts")))
    )
    archived_files = join_next_event(
        _filter_input_files(files),
        "modified_ts",
        filter_not_null(timeline, "run"),
        "archived_ts",
    )
    return (
        filter_not_null(archived_files, "run")
        .filter(F.col("read_ts").isNull() | (F.col("read_ts") < F.col("modified_ts")))
        .select(
            "file_path",
            "run.run_id",
            "archived_ts",
            F.when(F.col("run.succeeded"), "arrived_mid_run")
            .otherwise("failed_run")
            .alias("cause"),
        )
    )


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, Sequence[Column]]
) -> DataFrame:
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            expected.alias("expected"),
            actual.alias("found"),
        )
        for name, (expected, actual) in checks.items()
    ]
    return df.agg(F.array(*check_structs).alias("checks")).select(F.inline("checks"))


def _filter_input_files(files: DataFrame) -> DataFrame:
    return files.filter(is_input_file()).select("file_path", "modified_ts")


def _is_successful_run() -> Column:
    return F.col("outcome").eqNullSafe("success")
