"""Starting and awaiting streaming queries.

Every job in this package returns its running query. With ``catch_up`` the query processes the
available data and then terminates; otherwise it runs until it is stopped. Either way it resumes
from its checkpoint directory.
"""

import threading
import uuid
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lateflow.functions.times import format_interval
from lateflow.session import is_local
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.tables import BatchKey

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied to each query unless already set on the session.
_DEFAULT_SETTINGS = {
    # Keep state on executor disk instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume customer's orders into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On the local file system, Hadoop's default rename spawns several processes per checkpoint file.
_PLAIN_FILE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

# Trigger interval that starts each micro-batch as soon as the previous one finishes.
NO_TRIGGER_DELAY = timedelta(0)

_POLL_SECONDS = 0.2
_start_lock = threading.Lock()


def append_to_folder(
    df: DataFrame,
    table_dir: Location,
    checkpoint_dir: Location,
    catch_up: bool,
    *,
    every: timedelta = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Append a stream's finalized rows, exactly once, to a Parquet table that only this query writes."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", str(table_dir))
    )
    return _start(df.sparkSession, writer, checkpoint_dir, catch_up, every)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, BatchKey], object],
    checkpoint_dir: Location,
    catch_up: bool,
    *,
    output_mode: str = "append",
    every: timedelta = NO_TRIGGER_DELAY,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and an idempotency key that is stable across replays.

    The key's writer ID is stored with the checkpoint. A query with a new checkpoint restarts its
    batch IDs at 0 under a new writer ID, so its batches are not mistaken for replays.
    """
    writer_id = SharedPath(df.sparkSession, checkpoint_dir).remember(
        "writer", uuid.uuid4().hex
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, BatchKey(writer_id, batch_id))

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(df.sparkSession, writer, checkpoint_dir, catch_up, every)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise it."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        stop_all(running)


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop each query. This is a no-op for queries that have already terminated."""
    for query in queries:
        query.stop()


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: Location,
    catch_up: bool,
    every: timedelta,
) -> StreamingQuery:
    checkpoint = SharedPath(spark, checkpoint_dir)
    settings = dict(_DEFAULT_SETTINGS)
    if checkpoint.scheme == "file":
        settings |= _PLAIN_FILE_SETTINGS
    if is_local(spark):
        # Stateful partitions are never coalesced, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = (
        {"availableNow": True}
        if catch_up
        else {"processingTime": format_interval(every)}
    )

    # A query copies the session's settings on start, so they can be restored immediately afterwards.
    with _start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", str(checkpoint))
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
