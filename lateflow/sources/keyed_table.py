"""A table with one row per key, for aggregates and current state maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.operators.skew import null_safe_join
from lateflow.sources.paths import Location
from lateflow.sources.tables import (
    COMPACT,
    UPSERT,
    VERSION,
    BatchKey,
    Commit,
    VersionedTable,
    write_observed,
)


class KeyedTable(VersionedTable):
    """A merge-on-read table: upserts write only changed rows and reads return the latest row per key.

    Null is a valid key value.
    """

    def __init__(self, spark: SparkSession, path: Location, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(self, rows: DataFrame, batch: BatchKey | None = None) -> Commit | None:
        """Upsert ``rows``, which must be unique by key, unless ``batch`` is already committed."""
        return self._add(rows, UPSERT, batch, {}, keys=self.keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest row per key as of ``version``, which defaults to the latest version."""
        commits = self.live_commits(version)
        if any(commit.keys != self.keys for commit in commits):
            raise TypeError(
                f"{self.root} is no table with one row per {', '.join(self.keys)}"
            )
        if len(commits) <= 1:
            return super().read(commits[0].version if commits else -1)
        schema = self.schema(commits[-1].version)
        base_commit, *delta_commits = sorted(
            commits, key=lambda commit: commit.operation != COMPACT
        )
        values = F.struct(*(name for name in schema.names if name not in self.keys))
        updates = self.scan(delta_commits, schema)
        latest = (
            updates.groupBy(*self.keys)
            .agg(F.max_by(values, VERSION).alias("_row"))
            .select("*", "_row.*")
        )
        unchanged = null_safe_join(
            self.scan([base_commit], schema),
            updates.select(*self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged.select(*schema.names).union(latest.select(*schema.names))

    def compact(self) -> Commit:
        """Rewrite the current rows as one commit, so that reads no longer need to merge older upserts."""
        with self.transaction() as txn:
            rows = self.read(txn.read_version)
            metrics = write_observed(rows, txn.folder, {"rows_rewritten": F.count("*")})
            commit_metadata = dict(read_version=txn.read_version, keys=self.keys)
            return self._publish(
                txn.folder, COMPACT, rows.schema, metrics, **commit_metadata
            )
