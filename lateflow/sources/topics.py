"""Order topic backends. Each provides ``message_id``, ``partition_no``, ``broker_ts`` and ``payload``."""

from collections.abc import Mapping
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateflow.schema import MESSAGE_SCHEMA
from lateflow.sources.datasets import stream_parquet
from lateflow.sources.paths import Location, SharedPath
from lateflow.sources.sizes import repartition_small_input
from lateflow.sources.tables import VERSION, BatchKey, VersionedTable

Start = Literal["earliest", "latest"]

_KAFKA_OFFSET_BITS = 44


class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka(
            self.spark.read.load(format="kafka", subscribe=self.name, **self.options)
        )

    def stream(
        self, start: Start = "earliest", checkpoint_dir: Location | None = None
    ) -> DataFrame:
        """Read the topic as a stream. Spark stores the starting offsets in the query's own checkpoint."""
        reader = self.spark.readStream.options(
            subscribe=self.name, startingOffsets=start, **self.options
        )
        return from_kafka(reader.load(format="kafka"))

    def publish(self, messages: DataFrame, batch_key: BatchKey | None = None) -> None:
        """Publish each ``payload``. Kafka writes are at-least-once, so a replayed batch produces duplicates."""
        messages.select(F.col("payload").alias("value")).write.save(
            format="kafka", topic=self.name, **self.options
        )


class FolderTopic:
    """A topic backed by a shared directory, for use without a broker. Each publish is atomic."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.log = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return (
            self.log.read()
            if self.log.exists()
            else self.spark.createDataFrame([], MESSAGE_SCHEMA)
        )

    def stream(
        self, start: Start = "earliest", checkpoint_dir: Location | None = None
    ) -> DataFrame:
        """Read the topic as a stream.

        ``start="latest"`` skips messages published before the first run. The starting position is
        saved in ``checkpoint_dir``, so a restart still reads messages published during the downtime.
        """
        starting_version = 0
        if start == "latest":
            if checkpoint_dir is None:
                raise ValueError(
                    "starting at the latest position needs a checkpoint folder"
                )
            next_version = str(self.log.latest_version() + 1)
            starting_version = int(
                SharedPath(self.spark, checkpoint_dir).remember(
                    "first_position", next_version
                )
            )
        self.log.root.make_folder()
        schema = StructType(list(MESSAGE_SCHEMA)).add(VERSION, "long")
        messages = stream_parquet(self.spark, self.log.root, schema)
        return messages.filter(F.col(VERSION) >= starting_version).drop(VERSION)

    def publish(self, messages: DataFrame, batch_key: BatchKey | None = None) -> None:
        """Append each ``payload`` exactly once per ``batch_key``, with a new message ID and an arrival timestamp."""
        last_ids = (
            commit.metrics.get("last_message_id") for commit in self.log.history()
        )
        first_id = (
            next((last_id for last_id in last_ids if last_id is not None), -1) + 1
        )
        enriched_df = messages.select(
            (F.monotonically_increasing_id() + first_id).alias("message_id"),
            F.spark_partition_id().alias("partition_no"),
            F.current_timestamp().alias("broker_ts"),
            "payload",
        )
        self.log.append(enriched_df, batch_key, last_message_id=F.max("message_id"))


class RecordedTopic:
    """A read-only recording of a topic, stored in a Parquet file or directory."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path)
        self._messages = spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        self._file_bytes = SharedPath(spark, path).total_bytes()

    def read(self) -> DataFrame:
        """Read all recorded messages."""
        return repartition_small_input(self._messages, self._file_bytes)

    def stream(
        self, start: Start = "earliest", checkpoint_dir: Location | None = None
    ) -> DataFrame:
        """Read the recording as a stream, with all messages in the first micro-batch."""
        if start != "earliest":
            raise ValueError("a recording can only be read from its earliest message")
        messages = stream_parquet(self.spark, self.path, MESSAGE_SCHEMA)
        return repartition_small_input(messages, self._file_bytes)

    def publish(self, messages: DataFrame, batch_key: BatchKey | None = None) -> None:
        """Raise ``PermissionError``, since recordings are read-only."""
        raise PermissionError(f"the recording {self.path} takes no new messages")


Topic = KafkaTopic | FolderTopic | RecordedTopic


def open_topic(spark: SparkSession, location: Location) -> Topic:
    """Open a topic from a ``kafka://servers/name`` URI, a ``*.parquet`` recording, or any other directory.

    Query parameters in a Kafka URI are passed to the connector. For example, ``?maxOffsetsPerTrigger=5000000``
    limits the micro-batch size while a stream processes its backlog after an outage.
    """
    uri = urlsplit(str(location))
    if uri.scheme == "kafka":
        return KafkaTopic(
            spark, uri.netloc, uri.path.strip("/"), dict(parse_qsl(uri.query))
        )
    if str(location).rstrip("/").endswith(".parquet"):
        return RecordedTopic(spark, location)
    return FolderTopic(spark, location)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving a unique ID from the partition and offset."""
    message_id = F.shiftleft(
        F.col("partition").cast("long"), _KAFKA_OFFSET_BITS
    ) + F.col("offset")
    return kafka_df.select(
        message_id.alias("message_id"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").alias("payload"),
    )
