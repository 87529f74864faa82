"""Order table repairs: replay an archive that was never merged, and revert suspect backfill runs.

Each repair is a single commit that rewrites only the affected event date partitions.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.functions.json_text import extract_objects, decode_utf8
from lateflow.functions.latency import whole_second_latency
from lateflow.operators.codec import decode_documents
from lateflow.operators.layout import conform_to_schema, filter_not_null
from lateflow.operators.skew import lookup_join, prefilter_by_keys, sparse_lookup_join
from lateflow.operators.upsert import (
    INSERTED,
    UPDATED,
    collapse_runs,
    filter_without_order_id,
    get_latest_records,
    with_stored_row_counts,
)
from lateflow.schema import CORRECTED_COLUMNS, ORDER_COLUMNS
from lateflow.sources.landing import LandingFolder
from lateflow.sources.order_table import OrderTable
from lateflow.sources.paths import Location
from lateflow.sources.scratch import materialize, write_and_reload
from lateflow.sources.tables import APPEND, MERGE, REPLAY, ROLLBACK, VERSION, Commit

log = logging.getLogger(__name__)

# Audit columns: the action a replay applied to a row, and the source file.
REPLAY_ACTION = "replay_action"
REPLAYED_FILE = "replayed_file"

# Sidecar paths under a commit's folder: the run records given to a merge, and the runs reverted by a rollback.
_JOURNAL = "_runs/records"
_WITHDRAWN = "_runs/withdrawn"


@dataclass(frozen=True)
class ReplayReport:
    """The result of an archive replay. ``commit`` is None if the table needed no changes."""

    unreadable_files: DataFrame
    records_without_id: int
    commit: Commit | None


def replay_archive(
    spark: SparkSession, archive_dir: Location, table_dir: Location
) -> ReplayReport:
    """Upsert the orders from all ``*.json`` files under ``archive_dir`` without overwriting newer rows.

    Records are deduplicated by id, as in a merge. A record is inserted if its id is new, and otherwise updates
    only the rows with a strictly earlier ``ingest_ts``; null timestamps sort first. Records without an id
    cannot be matched and are skipped. The files are left in place, and a second replay is a no-op.
    """
    archive = LandingFolder(spark, archive_dir)
    table = OrderTable(spark, table_dir)
    files = archive.read_files(archive.all_files(suffix=".json"))
    files = files.withColumn(
        "is_readable", extract_objects(decode_utf8("content")).isNotNull()
    )
    decoded = materialize(decode_documents(files, keep_empty=True))
    unreadable = decoded.filter(~F.col("is_readable")).select("file_path")
    skipped_count = filter_without_order_id(
        filter_not_null(decoded, "record_no")
    ).count()
    log.info(
        "%s has %d unreadable files and %d records without an id",
        archive.root,
        unreadable.count(),
        skipped_count,
    )

    tiebreakers = [REPLAYED_FILE, "record_no"]
    records = (
        filter_not_null(decoded, "order_id")
        .withColumnRenamed("file_path", REPLAYED_FILE)
        .select(*ORDER_COLUMNS, *tiebreakers)
    )
    with table.transaction() as txn:
        earliest = F.min(_null_safe_ingest_time(F.col("ingest_ts"))).alias("earliest")
        orders = table.read(txn.read_version)
        matched = with_stored_row_counts(
            get_latest_records(records, tiebreakers), orders, earliest, ids=records
        )
        is_newer = F.col("earliest") < _null_safe_ingest_time(F.col("ingest_ts"))
        action = (
            F.when(F.col("stored_rows") == 0, INSERTED)
            .when(is_newer, UPDATED)
            .alias(REPLAY_ACTION)
        )
        upserts = materialize(
            filter_not_null(
                matched.select(*ORDER_COLUMNS, action, REPLAYED_FILE), REPLAY_ACTION
            )
        )
        counts = dict(upserts.groupBy(REPLAY_ACTION).count().collect())
        if not counts:
            return ReplayReport(unreadable, skipped_count, None)
        inserts, updates = (
            upserts.filter(F.col(REPLAY_ACTION) == action_name)
            for action_name in (INSERTED, UPDATED)
        )

        def apply_upserts(df: DataFrame) -> DataFrame:
            df = df.unionByName(conform_to_schema(inserts), allowMissingColumns=True)
            is_earlier = _null_safe_ingest_time(
                F.col("ingest_ts")
            ) < _null_safe_ingest_time(F.col("_record.ingest_ts"))
            return _overwrite_columns(
                df,
                updates,
                [*CORRECTED_COLUMNS, REPLAY_ACTION, REPLAYED_FILE],
                is_earlier,
            )

        affected_times = prefilter_by_keys(
            table.read_uncorrected(txn.read_version), updates, "order_id"
        ).select("event_ts")
        metrics = {
            "rows_inserted": counts.get(INSERTED, 0),
            "orders_updated": counts.get(UPDATED, 0),
        }
        commit = table.rewrite(
            txn,
            REPLAY,
            affected_times.union(inserts.select("event_ts")),
            apply_upserts,
            metrics,
        )
    return ReplayReport(unreadable, skipped_count, commit)


def merge_runs(table: OrderTable, staged: DataFrame) -> Commit:
    """Merge runs in ascending ``run_id`` order as one commit, journaled so :func:`revert_runs` can undo each run.

    ``staged`` has the order columns, ``run_id`` and a ``record_id`` that breaks ties.
    """
    with table.transaction() as txn:
        journal = write_and_reload(
            staged.select("run_id", "record_id", *ORDER_COLUMNS), txn.folder / _JOURNAL
        )
        return table.merge(
            collapse_runs(journal, "run_id", ["record_id"]), [], transaction=txn
        )


def revert_runs(table: OrderTable, runs: DataFrame) -> Commit | None:
    """Revert each ``run_id`` in ``runs``, as if it had never been passed to :func:`merge_runs`.

    Affected orders are rebuilt from their prior state by reapplying every later append and merge without
    the reverted records, so that table history must still be available. Returns None if there is nothing
    left to revert. Raises ValueError for runs that were merged before an archive replay.
    """
    with table.transaction() as txn:
        version = txn.read_version
        revisions = list(table.revisions(version))
        journaled = [
            commit
            for commit in revisions
            if (table.folder(commit.version) / _JOURNAL).exists()
        ]
        if not journaled:
            return None
        journal = _read_sidecar(table, journaled, _JOURNAL)
        if rollbacks := [
            commit for commit in revisions if commit.operation == ROLLBACK
        ]:
            already_reverted = _read_sidecar(table, rollbacks, _WITHDRAWN).select(
                "run_id", F.col("merged_in").alias(VERSION)
            )
            journal = lookup_join(
                journal, already_reverted, ["run_id", VERSION], "left_anti"
            )
        run_ids = materialize(runs.select("run_id").distinct())
        to_revert, retained = (
            lookup_join(journal, run_ids, ["run_id"], how)
            for how in ("left_semi", "left_anti")
        )
        reverted_runs = to_revert.select(
            "run_id", F.col(VERSION).alias("merged_in")
        ).distinct()
        reverted_runs = write_and_reload(reverted_runs, txn.folder / _WITHDRAWN)
        run_count, first_merge = reverted_runs.agg(
            F.count_distinct("run_id"), F.min("merged_in")
        ).first()
        if not run_count:
            return None

        commits_since = [
            commit for commit in reversed(revisions) if commit.version >= first_merge
        ]
        if any(commit.operation == REPLAY for commit in commits_since):
            raise ValueError(
                f"an archive was replayed into {table.root} after version {first_merge} merged these runs"
            )
        merges = [
            (
                (
                    merge,
                    collapse_runs(
                        retained.filter(F.col(VERSION) == merge.version),
                        "run_id",
                        ["record_id"],
                    ),
                )
                if merge in journaled
                else (merge, table.merged_records([merge]))
            )
            for merge in commits_since
            if merge.operation == MERGE
        ]
        order_ids = materialize(
            filter_not_null(to_revert, "order_id").select("order_id").distinct()
        )
        rebuilt = _rebuild_orders(table, version, order_ids, merges)
        null_id_deletes = conform_to_schema(
            filter_without_order_id(to_revert).select(*ORDER_COLUMNS)
        )

        def apply_rollback(df: DataFrame) -> DataFrame:
            unaffected = lookup_join(
                filter_not_null(df, "order_id"), order_ids, ["order_id"], "left_anti"
            )
            without_id = filter_without_order_id(df).exceptAll(
                df.limit(0).unionByName(null_id_deletes, allowMissingColumns=True)
            )
            return unaffected.union(without_id).unionByName(
                rebuilt, allowMissingColumns=True
            )

        stored_times = prefilter_by_keys(
            table.read_uncorrected(version), order_ids, "order_id"
        ).select("event_ts")
        affected_times = stored_times.union(rebuilt.select("event_ts")).union(
            null_id_deletes.select("event_ts")
        )
        return table.rewrite(
            txn, ROLLBACK, affected_times, apply_rollback, {"runs_withdrawn": run_count}
        )


def _rebuild_orders(
    table: OrderTable,
    version: int,
    order_ids: DataFrame,
    merges: Sequence[tuple[Commit, DataFrame]],
) -> DataFrame:
    """Rebuild the rows for ``order_ids`` as of ``version``, reapplying each of ``merges`` with its paired records."""

    def union_appends(
        df: DataFrame, after_version: int, through_version: int
    ) -> DataFrame:
        newer_commits = takewhile(
            lambda commit: commit.version > after_version,
            table.history(through_version),
        )
        for appended in table.appended_rows(
            [commit for commit in newer_commits if commit.operation == APPEND], version
        ):
            df = df.unionByName(
                prefilter_by_keys(appended, order_ids, "order_id").drop(
                    VERSION, "event_date"
                ),
                True,
            )
        return df

    read_version = merges[0][0].read_version
    orders = prefilter_by_keys(table.read(read_version), order_ids, "order_id")
    for merge, records in merges:
        orders = materialize(union_appends(orders, read_version, merge.read_version))
        read_version = merge.read_version
        records = materialize(
            prefilter_by_keys(records, order_ids, "order_id").select(*ORDER_COLUMNS)
        )
        inserts = (
            with_stored_row_counts(records, orders)
            .filter("stored_rows = 0")
            .drop("stored_rows")
        )
        orders = _overwrite_columns(
            orders, records, CORRECTED_COLUMNS, F.lit(True)
        ).unionByName(conform_to_schema(inserts), True)
    return materialize(union_appends(orders, read_version, version))


def _overwrite_columns(
    df: DataFrame, updates: DataFrame, columns: Sequence[str], condition: Column
) -> DataFrame:
    """Overwrite ``columns`` from the matching update (``_record``) where ``condition`` holds; keep other rows as is."""
    joined = sparse_lookup_join(
        df, updates.select("order_id", F.struct(*columns).alias("_record")), "order_id"
    )
    values = {name: F.col("_record")[name] for name in columns}
    values["latency_minutes"] = whole_second_latency(values["ingest_ts"])
    should_update = F.col("_record").isNotNull() & condition
    updated_columns = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return joined.withColumns(updated_columns).drop("_record")


def _null_safe_ingest_time(ingest_ts: Column) -> Column:
    """Wrap the timestamp in a struct so that nulls sort first and compare equal to each other."""
    return F.struct(ingest_ts.alias("at"))


def _read_sidecar(
    table: OrderTable, commits: Sequence[Commit], subpath: str
) -> DataFrame:
    folders = (str(table.folder(commit.version) / subpath) for commit in commits)
    return table.spark.read.option("basePath", str(table.root)).parquet(*folders)
