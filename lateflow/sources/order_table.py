"""The merge-on-read order table, which the stream appends to and the backfill merges into.

Rows are partitioned by event date. A merge scans the table's ids and writes data proportional to the
late batch, without rewriting existing rows. Reads apply the stored corrections with a single join
until compaction rewrites the affected partitions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lateflow.functions.latency import whole_second_latency
from lateflow.functions.measures import sum_or_zero
from lateflow.functions.times import DAY, date_literal, time_bucket_start, utc_date
from lateflow.operators.layout import conform_to_schema, conform_present_columns
from lateflow.operators.skew import prefilter_by_keys, sparse_lookup_join
from lateflow.operators.upsert import (
    INSERTED,
    KEPT,
    UPDATED,
    get_latest_records,
    with_stored_row_counts,
)
from lateflow.schema import CORRECTED_COLUMNS, ORDER_COLUMNS, TABLE_SCHEMA
from lateflow.sources.parquet_folders import (
    FileGroup,
    merge_schemas,
    discover_file_groups,
)
from lateflow.sources.paths import Location
from lateflow.sources.tables import (
    APPEND,
    COMPACT,
    MERGE,
    VERSION,
    WRITE,
    BatchKey,
    Commit,
    Transaction,
    VersionedTable,
    widen_schema,
    write_observed,
)

METADATA_COLUMNS = ("event_date", "data_file", "merge_action")

# Stored with each merged record: the number of rows it matched and the table version the merge read.
_MERGE_FIELDS = (
    StructField("stored_rows", LongType()),
    StructField("applies_through", LongType()),
)
# Aliases that prevent correction columns from colliding with stored columns in the join.
_CORRECTION_ALIASES = {
    name: f"_correction_{name}" for name in ("applies_through", *CORRECTED_COLUMNS)
}
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DuplicateRecordsError(ValueError):
    """Raised when a strict merge receives multiple records for the same order id."""


class OrderTable(VersionedTable):
    """A versioned table of all ingested order rows, including duplicates, with late corrections applied."""

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(spark, path, partition_by=["event_date"])

    def schema(self, version: int | None = None) -> StructType:
        """Return the standard schema plus any added columns. A missing table has the standard schema."""
        return _drop_metadata_fields(
            widen_schema(TABLE_SCHEMA, self.stored_schema(version))
        )

    def stored_columns(self, version: int | None = None) -> list[str]:
        """Return the columns written by any commit. :meth:`read` fills the other standard columns with nulls."""
        stored_names = self.stored_schema(version).names
        return [name for name in self.schema(version).names if name in stored_names]

    def adopt(self, parquet_path: Location) -> Commit:
        """Create the table from existing Parquet order files without copying them. Their schemas may differ."""
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.root}")
        file_groups = discover_file_groups(self.spark, parquet_path)
        rows = reduce(DataFrame.union, self._read_adopted(file_groups))
        metrics = {
            "rows_inserted": rows.count(),
            "data_files": sum(group.file_count for group in file_groups),
        }
        source_metadata = {"groups": [group._asdict() for group in file_groups]}
        with self.transaction() as txn:
            schema = conform_present_columns(rows).schema
            return self._publish(
                txn.folder,
                WRITE,
                schema,
                metrics,
                read_version=-1,
                adopted=source_metadata,
            )

    def append(
        self, rows: DataFrame, batch: BatchKey | None = None, **metrics: Column
    ) -> Commit | None:
        """Append orders with any schema, evolving the table schema to include new columns."""
        return super().append(_with_event_date(rows), batch, **metrics)

    def prepare_appends(
        self, rows: DataFrame, batch_number: Column
    ) -> dict[int, Callable[[], Commit]]:
        """Stage one append per ``batch_number`` in a single pass. The orders may have any schema."""
        return super().prepare_appends(_with_event_date(rows), batch_number)

    def merge(
        self,
        records: DataFrame,
        tie_break: Sequence[str],
        *,
        strict: bool = False,
        transaction: Transaction | None = None,
    ) -> Commit:
        """Upsert late ``records`` by order id, creating the table if it is missing.

        Records are deduplicated by id, keeping the latest ``ingest_ts`` and then the greatest
        ``tie_break`` values; a ``strict`` merge raises :class:`DuplicateRecordsError` instead.
        Rows appended concurrently are treated as arriving after the merge.
        """
        extra_columns = [name for name in tie_break if name not in ORDER_COLUMNS]
        with nullcontext(transaction) if transaction else self.transaction() as txn:
            epoch_day = F.unix_date("event_date")
            upserts = with_stored_row_counts(
                get_latest_records(
                    records.select(*ORDER_COLUMNS, *extra_columns), tie_break
                ).drop(*extra_columns),
                self.read_uncorrected(txn.read_version),
                F.min(epoch_day).alias("first_day"),
                F.max(epoch_day).alias("last_day"),
                ids=records,
            )
            metrics = write_observed(
                conform_to_schema(upserts).withColumn(
                    "applies_through", F.lit(txn.read_version).cast("long")
                ),
                txn.folder,
                {
                    "records": sum_or_zero("copies"),
                    "repeated_ids": F.count_if(F.col("copies") > 1),
                    "rows_updated": sum_or_zero("stored_rows"),
                    "rows_inserted": F.count_if(F.col("stored_rows") == 0),
                    "first_updated_day": F.min("first_day"),
                    "last_updated_day": F.max("last_day"),
                },
            )
            if strict and metrics["repeated_ids"]:
                raise DuplicateRecordsError(
                    f"{metrics['repeated_ids']} order ids have more than one record"
                )
            return self._publish(
                txn.folder, MERGE, TABLE_SCHEMA, metrics, read_version=txn.read_version
            )

    def compact(self) -> Commit:
        """Compact the appends and corrections since the last compaction into a few files per event date.

        Row values do not change, and unaffected partitions are not rewritten. Readers and the stream are not blocked.
        """
        with self.transaction() as txn:
            return self.rewrite(txn, COMPACT)

    def rewrite(
        self,
        txn: Transaction,
        operation: str,
        affected_rows: DataFrame | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        metrics: Mapping[str, int] | None = None,
    ) -> Commit:
        """Apply ``transform`` to the affected date partitions and overwrite them. Other partitions keep their files.

        A partition is affected if it covers an ``event_ts`` in ``affected_rows`` or has changed since the
        last rewrite. ``transform`` must only return rows in these partitions. A partition too large for
        one file is split across multiple tasks.
        """
        version = txn.read_version
        base_commit = self._base(version)
        event_times = self._changed(
            base_commit.read_version if base_commit else -1, version, base_commit
        ).select("event_ts")
        event_times = (
            event_times
            if affected_rows is None
            else event_times.union(affected_rows.select("event_ts"))
        )
        dates = [
            row[0]
            for row in event_times.select(utc_date("event_ts").cast("string"))
            .distinct()
            .collect()
        ]

        needs_rewrite = F.col("event_date").isin(
            *(F.lit(date_str).cast("date") for date_str in dates if date_str)
        )
        needs_rewrite = (
            needs_rewrite | F.col("event_date").isNull()
            if None in dates
            else needs_rewrite
        )
        columns = [
            f"`{name}`" for name in self.stored_columns(version) or TABLE_SCHEMA.names
        ]
        rows = _with_event_date(
            transform(
                self.read_annotated(version).filter(needs_rewrite).select(*columns)
            )
        )
        sorted_rows = rows.hint("rebalance", "event_date").sortWithinPartitions(
            "event_date", _event_time(rows)
        )
        commit_metrics = write_observed(
            sorted_rows, txn.folder, {"rows_rewritten": F.count("*")}, ["event_date"]
        )

        replaced_partitions = {
            f"event_date={date_str or _NULL_PARTITION}" for date_str in dates
        }
        retained_partitions = {
            name: data_version
            for name, data_version in self._date_folders(base_commit).items()
            if name not in replaced_partitions
        }
        folders = [
            txn.folder,
            *(
                self.folder(data_version) / name
                for name, data_version in retained_partitions.items()
            ),
        ]
        commit_metrics |= {
            "data_files": sum(folder.count_data_files() for folder in folders),
            **(metrics or {}),
        }
        schema = widen_schema(self.stored_schema(version), rows.schema)
        return self._publish(
            txn.folder,
            operation,
            schema,
            commit_metrics,
            read_version=version,
            kept=retained_partitions,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the orders as of ``version``, which defaults to the latest. A missing table returns no rows."""
        return self.read_annotated(version).drop(*METADATA_COLUMNS)

    def read_date(self, event_date: date | None) -> DataFrame:
        """Read the orders for one UTC event date, using partition pruning and, for adopted files, data skipping."""
        epoch_day = F.unix_date(date_literal(event_date)).cast("long")
        is_within_day = (F.col("event_ts") >= time_bucket_start(epoch_day, DAY)) & (
            F.col("event_ts") < time_bucket_start(epoch_day + 1, DAY)
        )
        rows = self.read_annotated().filter(
            F.col("event_date").eqNullSafe(date_literal(event_date))
        )
        return rows.filter(
            is_within_day if event_date else F.col("event_ts").isNull()
        ).drop(*METADATA_COLUMNS)

    def read_annotated(self, version: int | None = None) -> DataFrame:
        """Read the orders with the ``event_date``, ``data_file`` and ``merge_action`` metadata columns.

        ``merge_action`` indicates whether a merge since the last compaction updated or inserted the row.
        """
        version = self.latest_version() if version is None else version
        rows = self.read_uncorrected(version)
        merges = [
            commit
            for commit in self.live_commits(version)
            if commit.metrics.get("rows_updated")
        ]
        if not merges:
            return rows.drop(VERSION)
        aliased_columns = (
            F.col(name).alias(alias) for name, alias in _CORRECTION_ALIASES.items()
        )
        corrections = updates = (
            self.merged_records(merges)
            .filter("stored_rows > 0")
            .select("order_id", *aliased_columns)
        )
        if len(merges) > 1:
            # Each merge has one record per id, so there are no ties. Aggregating each column separately
            # lets Spark prune unused columns before the shuffle.
            latest_values = (
                F.max_by(name, _CORRECTION_ALIASES["applies_through"]).alias(name)
                for name in _CORRECTION_ALIASES.values()
            )
            corrections = updates.groupBy("order_id").agg(*latest_values)
        joined = sparse_lookup_join(
            rows,
            corrections,
            "order_id",
            may_match=_is_updated_date(merges),
            source=updates,
        )
        return joined.withColumns(_build_corrected_columns()).drop(
            VERSION, *_CORRECTION_ALIASES.values()
        )

    def read_uncorrected(self, version: int | None = None) -> DataFrame:
        """Read all rows as originally written, with metadata columns and the ``table_version`` that wrote them.

        This avoids the corrections join for callers that only need ids and columns that merges never update.
        """
        version = self.latest_version() if version is None else version
        schema = self.schema(version)
        scans = [
            _with_metadata_columns(conform_to_schema(rows), schema, action)
            for rows, action in self._stored_parts(version)
        ]
        if not scans:
            metadata_ddl = f"{VERSION} long, event_date date, data_file string, merge_action string"
            return self.spark.createDataFrame(
                [], f"{schema.toDDL()}, {metadata_ddl}"
            ).limit(0)
        return reduce(DataFrame.union, scans)

    def changed_since(self, since_version: int, version: int) -> DataFrame:
        """Return the :meth:`read_uncorrected` rows written or corrected after ``since_version``. Some may appear twice.

        A rewrite loses row-level change tracking, so if it included such rows, all rows in its partitions are returned.
        """
        base_commit = self._base(version)
        can_skip_base = (
            base_commit
            and base_commit.operation == COMPACT
            and base_commit.read_version <= since_version
        )
        return self._changed(
            since_version, version, base_commit if can_skip_base else None
        )

    def appended_rows(
        self, appends: Sequence[Commit], version: int
    ) -> Iterator[DataFrame]:
        """Yield scans of ``appends`` using the schema of ``version``. Legacy tables were not partitioned by date."""
        commits_by_layout = defaultdict(list)
        for commit in appends:
            if commit.metrics["rows_inserted"]:
                commits_by_layout[
                    any(
                        field["name"] == "event_date"
                        for field in commit.schema["fields"]
                    )
                ].append(commit)
        for is_partitioned, commits in commits_by_layout.items():
            yield self.scan(
                commits,
                (
                    _add_event_date_field(self.schema(version))
                    if is_partitioned
                    else self.schema(version)
                ),
            )

    def merged_records(self, merges: Sequence[Commit]) -> DataFrame:
        """Read the records applied by ``merges``, with each record's matched row count in ``stored_rows``."""
        return self.scan(merges, StructType([*TABLE_SCHEMA, *_MERGE_FIELDS]))

    def count_data_files(self, version: int | None = None) -> int:
        """Return the number of Parquet files in a table version, based on its commit metrics."""
        return sum(
            commit.metrics.get("data_files", 0) for commit in self.live_commits(version)
        )

    def needed_versions(self) -> set[int]:
        """Return the versions whose folders the latest snapshot reads. Others only support history and rollback."""
        commits = self.live_commits()
        return {
            data_version
            for commit in commits
            for data_version in (commit.version, *(commit.kept or {}).values())
        }

    def _base(self, version: int) -> Commit | None:
        return next(
            (commit for commit in self.live_commits(version) if commit.is_rewrite), None
        )

    def _changed(
        self, since_version: int, version: int, excluded_commit: Commit | None
    ) -> DataFrame:
        rows = self.read_uncorrected(version)
        changed_rows = rows.filter(
            (F.col(VERSION) > since_version)
            & (F.col(VERSION) != (excluded_commit.version if excluded_commit else -1))
        )
        newer_commits = (
            commit
            for commit in self.live_commits(version)
            if commit.version > since_version
        )
        if merges := [
            commit for commit in newer_commits if commit.metrics.get("rows_updated")
        ]:
            updates = self.merged_records(merges).filter("stored_rows > 0")
            changed_rows = changed_rows.union(
                prefilter_by_keys(
                    rows.filter(_is_updated_date(merges)), updates, "order_id"
                )
            )
        return changed_rows

    def _date_folders(self, base_commit: Commit | None) -> dict[str, int]:
        """Map each date partition's folder name to the version that stores its data, as of a rewrite commit."""
        if base_commit is None:
            return {}
        written_partitions = (
            name
            for name in self.folder(base_commit.version).child_names()
            if name.startswith("event_date=")
        )
        return (base_commit.kept or {}) | dict.fromkeys(
            written_partitions, base_commit.version
        )

    def _read_adopted(self, file_groups: Sequence[FileGroup]) -> list[DataFrame]:
        return [
            group.read(self.spark, _drop_metadata_fields(merge_schemas(file_groups)))
            for group in file_groups
        ]

    def _stored_parts(self, version: int) -> Iterator[tuple[DataFrame, str]]:
        """Yield the scans for each commit type, each paired with the merge action for its rows."""
        commits_by_operation = defaultdict(list)
        for commit in self.live_commits(version):
            if commit.keys:
                raise TypeError(
                    f"{self.root} has one row per key and is no order table"
                )
            commits_by_operation[commit.operation].append(commit)
        for commit in commits_by_operation[WRITE]:
            for rows in self._read_adopted(_get_adopted_file_groups(commit.adopted)):
                yield rows.withColumn(VERSION, F.lit(commit.version)), KEPT
        partition_versions = self._date_folders(self._base(version))
        if folders := [
            self.folder(data_version) / name
            for name, data_version in partition_versions.items()
        ]:
            yield self._scan_folders(
                folders, _add_event_date_field(self.schema(version))
            ), KEPT
        for rows in self.appended_rows(commits_by_operation[APPEND], version):
            yield rows, KEPT
        if commits_by_operation[MERGE]:
            yield self.merged_records(commits_by_operation[MERGE]).filter(
                "stored_rows = 0"
            ), INSERTED


def _get_adopted_file_groups(source_metadata: dict) -> list[FileGroup]:
    """Parse adopted file groups from commit metadata. Legacy tables recorded a single location and schema."""
    if "groups" not in source_metadata:
        return [
            FileGroup([source_metadata["location"]], {}, source_metadata["schema"], 1)
        ]
    return [FileGroup(**group) for group in source_metadata["groups"]]


def _add_event_date_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add("event_date", "date")


def _drop_metadata_fields(schema: StructType) -> StructType:
    return StructType(
        [
            field
            for field in schema
            if field.name.lower() not in (*METADATA_COLUMNS, VERSION)
        ]
    )


def _event_time(rows: DataFrame) -> Column:
    return (
        F.col("event_ts")
        if "event_ts" in rows.columns
        else F.lit(None).cast("timestamp")
    )


def _with_event_date(rows: DataFrame) -> DataFrame:
    conformed = conform_present_columns(rows.drop(*METADATA_COLUMNS, VERSION))
    return conformed.withColumn("event_date", utc_date(_event_time(conformed)))


def _with_metadata_columns(
    rows: DataFrame, schema: StructType, action: str
) -> DataFrame:
    if "event_date" not in rows.columns:
        rows = rows.withColumn("event_date", utc_date("event_ts"))
    null_casts = {
        f.name: f"cast(NULL AS {f.dataType.simpleString()}) AS "
        for f in schema
        if f.name not in rows.columns
    }
    return rows.selectExpr(
        *(f"{null_casts.get(name, '')}`{name}`" for name in schema.names),
        f"bigint({VERSION}) AS {VERSION}",
        "event_date",
        "_metadata.file_path AS data_file",
        f"'{action}' AS merge_action",
    )


def _is_updated_date(merges: Sequence[Commit]) -> Column:
    """Check whether ``event_date`` is null or within the date range updated by ``merges``."""
    bounds = (
        commit.metrics[name]
        for commit in merges
        for name in ("first_updated_day", "last_updated_day")
    )
    dates = [
        date(1970, 1, 1) + timedelta(days=epoch_day)
        for epoch_day in bounds
        if epoch_day is not None
    ]
    event_date = F.col("event_date")
    if not dates:
        return event_date.isNull()
    return event_date.isNull() | event_date.between(
        date_literal(min(dates)), date_literal(max(dates))
    )


@cache
def _build_corrected_columns() -> dict[str, Column]:
    """Build column expressions that apply an order's latest correction, unless the stored row is newer."""
    correction = {name: F.col(alias) for name, alias in _CORRECTION_ALIASES.items()}
    should_correct = correction["applies_through"] >= F.col(VERSION)
    corrected_values = {
        **{name: correction[name] for name in CORRECTED_COLUMNS},
        "latency_minutes": whole_second_latency(correction["ingest_ts"]),
        "merge_action": F.lit(UPDATED),
    }
    return {
        name: F.when(should_correct, value).otherwise(F.col(name))
        for name, value in corrected_values.items()
    }
