"""Latency between when an order was created (``event_ts``) and when it was sent (``ingest_ts``).

Every expression is null if either timestamp is null. Clock skew can make latency negative.
"""

from datetime import timedelta

from pyspark.sql import Column

from lateflow.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket,
)
from lateflow.schema import WATERMARK_DELAY


def latency_micros(ingest_ts: Column | str = "ingest_ts") -> Column:
    """Return the latency in microseconds."""
    return micros_between("event_ts", ingest_ts)


def fractional_latency(ingest_ts: Column | str = "ingest_ts") -> Column:
    """Return the latency in minutes with microsecond precision (the monitor's ``latency_min``)."""
    return latency_micros(ingest_ts) / to_micros(MINUTE)


def whole_second_latency(
    ingest_ts: Column | str = "ingest_ts", event_ts: Column | str = "event_ts"
) -> Column:
    """Return the latency in minutes after flooring both timestamps to seconds (the stored ``latency_minutes``)."""
    return (time_bucket(ingest_ts, SECOND) - time_bucket(event_ts, SECOND)) / 60


def is_measured_late(allowed_lateness: timedelta = WATERMARK_DELAY) -> Column:
    """Check whether latency exceeds ``allowed_lateness``. This may differ from the producer's ``is_late`` flag."""
    return latency_micros() > to_micros(allowed_lateness)
