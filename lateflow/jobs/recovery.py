"""Backfill the order table from the topic after the streaming checkpoint is lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.operators.codec import decode_messages
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import null_safe_join, prefilter_by_keys
from lateflow.schema import ORDER_COLUMNS
from lateflow.sources.order_table import OrderTable
from lateflow.sources.scratch import materialize
from lateflow.sources.tables import MERGE, Commit
from lateflow.sources.topics import Topic

_VERSION_KEY = ("order_id", "ingest_ts")


def missing_versions(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest message for each order version (id and ``ingest_ts``) missing from ``stored``.

    A version also counts as stored if a row came from one of its messages, since a merge may have
    updated that row's timestamp. Messages without an order id cannot be matched and are dropped.
    ``stored`` is prefiltered to the replayed ids before it is shuffled.
    """
    decoded = filter_not_null(decode_messages(messages), "order_id")
    replayed = materialize(decoded.select("broker_ts", "message_id", *ORDER_COLUMNS))
    stored_keys = materialize(
        prefilter_by_keys(stored, replayed, "order_id")
        .select(*_VERSION_KEY, "message_id")
        .distinct()
    )
    ingested = replayed.join(
        filter_not_null(stored_keys, "message_id"),
        ["order_id", "message_id"],
        "left_semi",
    )
    known_versions = (
        stored_keys.select(*_VERSION_KEY)
        .union(ingested.select(*_VERSION_KEY))
        .distinct()
    )
    value_columns = [name for name in replayed.columns if name not in _VERSION_KEY]
    first_messages = replayed.groupBy(*_VERSION_KEY).agg(
        F.min(F.struct(*value_columns)).alias("first")
    )
    missing = null_safe_join(first_messages, known_versions, _VERSION_KEY, "left_anti")
    return missing.select("*", "first.*").select("message_id", *ORDER_COLUMNS)


def replay_topic(topic: Topic, table: OrderTable) -> Commit:
    """Read the topic from the beginning and append missing order versions, leaving existing rows unchanged."""
    version = table.latest_version()
    columns = (*_VERSION_KEY, "message_id")
    stored = table.read_uncorrected(version).select(*columns)
    if merges := [
        commit for commit in table.live_commits(version) if commit.operation == MERGE
    ]:
        stored = stored.union(table.merged_records(merges).select(*columns))
    return table.append(missing_versions(topic.read(), stored))
