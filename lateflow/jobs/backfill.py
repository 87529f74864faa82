"""Backfill job: merge landing files into the order table, validate, and archive.

Each run's ingest log is committed in the same directory as the merge itself, so the table always
records which files it has ingested. A file is archived only after it is merged, and is merged
exactly once even if the job is interrupted.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import islice, takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lateflow.operators.codec import decode_documents
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import lookup_join
from lateflow.operators.upsert import with_stored_row_counts
from lateflow.schema import ORDER_COLUMNS, ORDER_FIELDS, select_order_schema
from lateflow.sources.landing import FILE_COLUMNS, FILE_SCHEMA, LandingFolder
from lateflow.sources.order_table import OrderTable
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.scratch import cached, materialize
from lateflow.sources.tables import MERGE, VERSION, Commit, write_observed

log = logging.getLogger(__name__)

ARCHIVE = "archived"
REPORT_LENGTH = 5

# Per-commit sidecars: the ingest log (one row per record or empty file) and receipts (one row per archived file).
_INTAKE = "_intake"
_RECORDS = "records"
_RECEIPTS = "receipts"


@dataclass(frozen=True)
class BackfillReport:
    """Result of one backfill merge. ``files_skipped`` counts files that could not be opened and remain pending."""

    files: int
    files_skipped: int
    records: int
    preview: list[Row]
    commit: Commit
    recent_commits: list[Commit]


@dataclass(frozen=True)
class ValidationReport:
    """Table state after a merge, and the number of files pending when the landing directory was listed."""

    table_exists: bool
    data_files: int
    files_waiting: int


@dataclass(frozen=True)
class CycleReport:
    """Result of one scheduled cycle. ``archived`` lists the merge commits whose files were archived."""

    backfill: BackfillReport | None
    validation: ValidationReport
    archived: list[Commit]


def run_backfill(
    spark: SparkSession,
    landing_dir: Location,
    table_dir: Location,
    *,
    strict: bool = False,
) -> BackfillReport | None:
    """Upsert the orders from all pending files into the table, creating it if needed.

    Previously merged files are not reread, and files with invalid JSON yield no records.
    Files that cannot be opened are reported and left for the next run. Returns None without
    committing if no new file can be opened.
    """
    return _merge_pending_files(
        LandingFolder(spark, landing_dir), OrderTable(spark, table_dir), strict
    )[0]


def run_cycle(
    spark: SparkSession,
    landing_dir: Location,
    table_dir: Location,
    archive_dir: Location | None = None,
    *,
    strict: bool = False,
) -> CycleReport:
    """Run one scheduled cycle: merge pending files, validate, then archive the merged files.

    A failed merge raises before anything is archived, so the cycle is safe to retry. Files merged
    by an interrupted cycle are also archived. Files keep their names and move to one directory per
    merge under ``archive_dir``, which defaults to ``archived`` in the landing directory.
    """
    landing = LandingFolder(spark, landing_dir)
    table = OrderTable(spark, table_dir)
    archive = SharedPath(spark, archive_dir) if archive_dir else landing.root / ARCHIVE

    backfill, num_pending = _merge_pending_files(landing, table, strict)
    validation = ValidationReport(table.exists(), table.count_data_files(), num_pending)
    log.info("%s", validation)
    merges = _get_unarchived_merges(table)
    for commit in merges:
        _archive_merged_files(landing, table, commit, archive)
    return CycleReport(backfill, validation, merges)


def reconcile_files(
    spark: SparkSession, table_dir: Location, merges: list[Commit]
) -> DataFrame:
    """Return the archive status and record counts for each file in the given archived merges.

    ``matched_records`` matched an existing order, ``new_records`` did not, and ``keyless_records`` have no id.
    """
    table = OrderTable(spark, table_dir)
    merge_results = filter_not_null(table.merged_records(merges), "order_id").select(
        VERSION, "order_id", "stored_rows"
    )
    records = lookup_join(
        _read_ingest_log(table, merges), merge_results, [VERSION, "order_id"]
    )
    counts = records.groupBy(VERSION, "file_path").agg(
        F.count("record_no").alias("record_count"),
        F.count_if(F.col("stored_rows") > 0).alias("matched_records"),
        F.count_if(F.col("stored_rows") == 0).alias("new_records"),
        (F.count("record_no") - F.count("order_id")).alias("keyless_records"),
    )
    receipts = _read_sidecar(
        table, merges, _RECEIPTS, "file_path string, moved boolean"
    )
    return (
        receipts.withColumnRenamed("moved", "archived")
        .join(counts, [VERSION, "file_path"])
        .drop(VERSION)
    )


def audit(spark: SparkSession, landing_dir: Location, table_dir: Location) -> DataFrame:
    """Return one row of audit metrics, such as the number of pending ids missing from the table.

    The audit is read-only. A missing table or landing directory is reflected in the result instead of raising.
    """
    landing = LandingFolder(spark, landing_dir)
    table = OrderTable(spark, table_dir)
    version = table.latest_version()
    orders = table.read_uncorrected(version)
    files = landing.read_files(landing.waiting_files()).select("content")
    decoded = materialize(
        decode_documents(files, select_order_schema("order_id"), keep_empty=True)
    )
    pending_ids = with_stored_row_counts(
        filter_not_null(decoded, "order_id").select("order_id").distinct(),
        orders,
        ids=decoded,
    )
    return pending_ids.agg(
        F.count("*").alias("ids_waiting"),
        F.count_if(F.col("stored_rows") == 0).alias("ids_missing"),
    ).select(
        F.lit(version >= 0).alias("table_exists"),
        F.lit(table.count_data_files(version)).cast("long").alias("data_files"),
        orders.agg(F.count("*")).scalar().alias("table_rows"),
        _deduplicate_by_file(decoded).agg(F.count("*")).scalar().alias("files_waiting"),
        "ids_waiting",
        "ids_missing",
    )


def _merge_pending_files(
    landing: LandingFolder, table: OrderTable, strict: bool
) -> tuple[BackfillReport | None, int]:
    """Merge new files and return the report and pending file count. Lists the landing directory only once."""
    # Start the transaction before listing, so that it conflicts with any concurrent merge of the same files.
    with table.transaction() as txn:
        files = landing.waiting_files().withColumn("taken", F.lit(None))
        if prior_merges := _get_unarchived_merges(table):
            ingested = (
                _get_ingested_files(table, prior_merges)
                .select(*FILE_COLUMNS, F.lit(True).alias("taken"))
                .distinct()
            )
            files = files.drop("taken").join(ingested, list(FILE_COLUMNS), "left")
        with cached(files):
            num_pending, num_new = files.agg(
                F.count("*"), F.count("*") - F.count("taken")
            ).collect()[0]
            if not num_new:
                log.info("No new file waits in %s", landing.root)
                return None, num_pending
            raw = landing.read_files(files.filter("taken IS NULL"), num_new).withColumn(
                "skipped", F.isnull("content")
            )
            decoded = decode_documents(raw, keep_empty=True)
            ingest_log_dir = txn.folder / _INTAKE / _RECORDS
            example_path = F.min(F.when(F.col("skipped"), F.col("file_path")))
            skipped = write_observed(
                decoded,
                ingest_log_dir,
                {"files": F.count_if("skipped"), "example": example_path},
            )
        if skipped["files"]:
            log.warning(
                "Could not open %d files in %s, such as %s",
                skipped["files"],
                landing.root,
                skipped["example"],
            )
        if not (num_read := num_new - skipped["files"]):
            return None, num_pending

        records = filter_not_null(
            table.spark.read.schema(decoded.schema).parquet(str(ingest_log_dir)),
            "record_no",
        )
        preview = records.select(*ORDER_FIELDS).take(REPORT_LENGTH)
        sort_cols = ["file_path", "record_no"]
        commit = table.merge(
            records.select(*ORDER_COLUMNS, *sort_cols),
            sort_cols,
            strict=strict,
            transaction=txn,
        )

    log.info(
        "Merged %d files into %s as version %d: %s",
        num_read,
        table.root,
        commit.version,
        commit.metrics,
    )
    recent_commits = list(islice(table.history(commit.version), REPORT_LENGTH))
    return (
        BackfillReport(
            num_read,
            skipped["files"],
            commit.metrics["records"],
            preview,
            commit,
            recent_commits,
        ),
        num_pending,
    )


def _get_unarchived_merges(table: OrderTable) -> list[Commit]:
    """Return the backfill merge commits after the last archived one, oldest first."""

    def has_sidecar(commit: Commit, name: str) -> bool:
        return (table.folder(commit.version) / _INTAKE / name).exists()

    merges = (
        commit
        for commit in table.revisions()
        if commit.operation == MERGE and has_sidecar(commit, _RECORDS)
    )
    return list(takewhile(lambda commit: not has_sidecar(commit, _RECEIPTS), merges))[
        ::-1
    ]


def _archive_merged_files(
    landing: LandingFolder, table: OrderTable, commit: Commit, archive: SharedPath
) -> None:
    """Archive one merge's files. Receipts mark completion and are published only after all files are processed."""
    target = (
        archive
        / f"{datetime.fromisoformat(commit.committed_at):%Y%m%d_%H%M%S}_v{commit.version}"
    )
    receipts = landing.move_files(_get_ingested_files(table, [commit]), target).select(
        "file_path", "moved"
    )
    (table.folder(commit.version) / _INTAKE).create_once(
        _RECEIPTS, lambda path: receipts.write.parquet(str(path))
    )
    log.info("Archived the files of version %d in %s", commit.version, target)


def _read_ingest_log(table: OrderTable, merges: list[Commit]) -> DataFrame:
    return _read_sidecar(
        table,
        merges,
        _RECORDS,
        f"{FILE_SCHEMA}, skipped boolean, record_no int, order_id string",
    )


def _get_ingested_files(table: OrderTable, merges: list[Commit]) -> DataFrame:
    return _deduplicate_by_file(_read_ingest_log(table, merges)).filter(
        "skipped IS NOT TRUE"
    )


def _read_sidecar(
    table: OrderTable, merges: list[Commit], name: str, schema: str
) -> DataFrame:
    paths = [str(table.folder(commit.version) / _INTAKE / name) for commit in merges]
    return (
        table.spark.read.schema(f"{schema}, {VERSION} long")
        .option("basePath", str(table.root))
        .parquet(*paths)
    )


def _deduplicate_by_file(records: DataFrame) -> DataFrame:
    return records.filter(F.col("record_no").isNull() | (F.col("record_no") == 1))
