"""Replay recorded messages into a ``FolderTopic`` batch by batch, to reprocess them in arrival order."""

import math
from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lateflow.functions.times import floor_div
from lateflow.sources.paths import Location
from lateflow.sources.sizes import repartition_small_input
from lateflow.sources.topics import FolderTopic, Start
from lateflow.streaming.runtime import stop_all

HALF_DAY = timedelta(hours=12)


class Replay:
    """Publishes messages to ``topic`` in batches, grouped by ``batch_number`` and in ascending order."""

    def __init__(self, messages: DataFrame, batch_number: Column, topic_dir: Location):
        self.topic = FolderTopic(messages.sparkSession, topic_dir)
        self._waiting = self.topic.log.prepare_appends(messages, batch_number)
        self._bytes_per_delivery = self.topic.log.root.total_bytes() // len(
            self._waiting
        )

    def stream(
        self, start: Start = "earliest", checkpoint_dir: Location | None = None
    ) -> DataFrame:
        """Read the topic as a stream, repartitioning small batches across the available cores."""
        return repartition_small_input(
            self.topic.stream(start, checkpoint_dir), self._bytes_per_delivery
        )

    def deliver(self, through: float = math.inf) -> None:
        """Publish pending batches up to and including batch number ``through`` (all by default)."""
        for batch_number in self._due(through):
            self._waiting.pop(batch_number)()

    def feed(
        self,
        queries: Collection[StreamingQuery],
        through: float = math.inf,
        after_each: Callable[[], None] = lambda: None,
    ) -> None:
        """Let running ``queries`` catch up, publish and fully process one batch at a time, then stop the queries."""

        def catch_up() -> None:
            for query in queries:
                query.processAllAvailable()
            after_each()

        try:
            catch_up()
            for batch_number in self._due(through):
                self.deliver(batch_number)
                catch_up()
        finally:
            stop_all(queries)

    def run_with_restart(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        """Replay all batches, stopping and restarting the query after the first one."""
        self.feed([start_query(self.stream())], through=min(self._waiting))
        self.feed([start_query(self.stream())])

    def _due(self, through: float) -> list[int]:
        return [
            batch_number for batch_number in self._waiting if batch_number <= through
        ]


def equal_width_time_bucket(df: DataFrame, ts_col: str, num_buckets: int) -> Column:
    """Return a zero-based index that splits the range of ``ts_col`` into ``num_buckets`` equal-width buckets."""
    min_ts, max_ts = (
        bound or 0
        for bound in df.agg(
            F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))
        ).first()
    )
    return floor_div(
        F.unix_micros(ts_col) - min_ts, (max_ts - min_ts) // num_buckets + 1
    )
