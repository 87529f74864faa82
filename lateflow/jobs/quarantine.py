"""Quarantine topic messages that would be stored as empty or invalid orders, and redrive the repairable ones."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lateflow.functions.json_text import extract_objects, parse_object, decode_utf8
from lateflow.operators.codec import decode_messages
from lateflow.operators.skew import lookup_join
from lateflow.schema import ORDER_COLUMNS, ORDER_SCHEMA, TIME_TEXT_OF
from lateflow.sources.order_table import OrderTable
from lateflow.sources.paths import Location
from lateflow.sources.scratch import materialize
from lateflow.sources.tables import VERSION, BatchKey, VersionedTable

RECOVERED = "recovered"
UNUSABLE = "unusable"
UNREADABLE = "unreadable"

# Maps each rejection reason, in order of precedence, to the decoded column that must not be null.
_REQUIRED_VALUES = {
    "no_order_id": "order_id",
    "bad_event_time": "event_ts",
    "bad_ingest_time": "ingest_ts",
    "bad_amount": "amount",
}


def rejection_reason() -> Column:
    """Return the first rejection reason that applies to a decoded message, or null if it is valid."""
    reason = F.when(~F.col("is_object"), "not_an_object")
    for name, column in _REQUIRED_VALUES.items():
        reason = reason.when(F.col(column).isNull(), name)
    return reason


def repair_messages(messages: DataFrame) -> DataFrame:
    """Decode each ``payload`` into one row per record, applying only unambiguous repairs.

    Arrays are exploded into one record per object, quoted amounts are cast to numbers, and 13-digit
    timestamps are parsed as epoch milliseconds. Each row has a 1-based ``record_no`` and an ``outcome``.
    A message with no records produces one ``unreadable`` row with ``record_no`` 0.
    """
    passthrough_columns = [name for name in messages.columns if name != "payload"]
    objects = extract_objects(decode_utf8("payload"), ORDER_SCHEMA)
    records = decode_messages(
        messages.select(
            *passthrough_columns,
            F.posexplode_outer(objects).alias("record_no", "payload"),
        )
    )
    amount_text = parse_object(F.col("payload"), StructType().add("amount", "string"))[
        "amount"
    ]
    fallbacks = {
        "amount": F.regexp_extract(amount_text, r"^-?[0-9]+(\.[0-9]+)?\z", 0).try_cast(
            "double"
        )
    }
    for ts_column, text_column in TIME_TEXT_OF.items():
        fallbacks[ts_column] = F.timestamp_millis(
            F.regexp_extract(text_column, r"^[0-9]{13}\z", 0).try_cast("long")
        )
    outcome = (
        F.when(~F.col("is_object"), UNREADABLE)
        .when(rejection_reason().isNull(), RECOVERED)
        .otherwise(UNUSABLE)
    )
    return records.withColumns(
        {name: F.coalesce(name, value) for name, value in fallbacks.items()}
    ).select(
        *passthrough_columns,
        F.coalesce(F.col("record_no") + 1, F.lit(0)).alias("record_no"),
        outcome.alias("outcome"),
        *ORDER_COLUMNS,
    )


class ScreenedMessages:
    """A table of validated messages, partitioned into ``accepted`` and ``quarantined``."""

    def __init__(self, spark: SparkSession, path: Location):
        self.table = VersionedTable(spark, path, partition_by=["outcome"])
        self._released = VersionedTable(spark, self.table.root / "released")

    def add(self, messages: DataFrame, batch: BatchKey | None = None) -> None:
        """Write both partitions in one pass and one commit, so each message lands in exactly one of them."""
        is_rejected = F.col("reason").isNotNull()
        screened = (
            decode_messages(messages)
            .withColumn("reason", rejection_reason())
            .withColumn("payload", F.when(is_rejected, F.col("payload")))
            .withColumn(
                "outcome", F.when(is_rejected, "quarantined").otherwise("accepted")
            )
            .drop("is_object")
        )
        self.table.append(screened, batch)

    def accepted(self) -> DataFrame:
        """Return the valid messages as typed orders."""
        return (
            self.table.read()
            .filter(F.col("outcome") == "accepted")
            .drop("outcome", "reason", "payload")
        )

    def rejected(self) -> DataFrame:
        """Return quarantined messages not fully recovered by a redrive, with their ``reason`` and raw ``payload``."""
        rejected = self._quarantined(self.table.latest_version())
        if self._released.exists():
            rejected = lookup_join(
                rejected,
                self._released.read(),
                ["screened_in", "message_id"],
                "left_anti",
            )
        return rejected.drop("screened_in")

    def redrive(self, orders: OrderTable) -> DataFrame:
        """Append the records recovered by :func:`repair_messages` to ``orders`` and return all repair results.

        Each message is attempted once, so a rerun appends nothing and an interrupted run is completed
        by the next one. A message is released from quarantine only if all of its records were recovered.
        """
        batch_key = BatchKey(
            self.table.root.remember("_redriver", uuid.uuid4().hex),
            self.table.latest_version(),
        )
        last_appended, last_released = (
            table.last_batch(batch_key.writer) for table in (orders, self._released)
        )
        screened_in = F.col("screened_in")
        is_recovered = F.col("outcome") == RECOVERED
        pending = self._quarantined(batch_key.number).filter(
            screened_in > min(last_appended, last_released)
        )
        records = materialize(
            repair_messages(pending.select(screened_in, "message_id", "payload"))
        )

        orders.append(
            records.filter(is_recovered & (screened_in > last_appended)).select(
                "message_id", *ORDER_COLUMNS
            ),
            batch_key,
        )
        by_message = records.filter(screened_in > last_released).groupBy(
            screened_in, "message_id"
        )
        self._released.append(
            by_message.agg(F.every(is_recovered).alias("whole"))
            .filter("whole")
            .drop("whole"),
            batch_key,
        )
        return records.drop("screened_in")

    def _quarantined(self, version: int) -> DataFrame:
        if version < 0:
            raise FileNotFoundError(f"there is no table at {self.table.root}")
        screened = self.table.scan(
            self.table.live_commits(version), self.table.schema(version)
        )
        return (
            screened.filter("outcome = 'quarantined'")
            .drop("outcome")
            .withColumnRenamed(VERSION, "screened_in")
        )
