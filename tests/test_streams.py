"""Tests for streaming jobs: watermarks, restarts, batch replays and failures. Malformed payloads are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.jobs import backfill
from lateflow.jobs.quarantine import ScreenedMessages
from lateflow.jobs.recovery import replay_topic
from lateflow.operators import skew
from lateflow.plans.expected import expand_fragments
from lateflow.plans.ingest.queries import (
    stream_progress_report,
    stream_window_free_running,
)
from lateflow.sources.datasets import SCHEMAS, stream_parquet
from lateflow.sources.landing import LandingFolder
from lateflow.sources.order_table import OrderTable
from lateflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    RecordedTopic,
    from_kafka,
    open_topic,
)
from lateflow.streaming import consumer, current_state, routing, watches
from lateflow.streaming.progress import (
    MissedProgressError,
    ProgressLog,
    observe_positions,
)
from tests.builders import (
    Time,
    as_json,
    at,
    make_dataframe,
    make_late_records,
    order,
    payload_bytes,
    publish,
    session_settings,
    make_stored_orders,
)
from tests.comparing import records, run_sql, to_sorted_tuples

HOUR = timedelta(hours=1)
TWO_MINUTES = timedelta(minutes=2)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, tmp_path / "topic")


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after a batch was written but before it was committed to the checkpoint."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for path in (checkpoint / "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


def test_window_is_emitted_on_close_and_then_drops_late_events(spark, tmp_path, topic):
    def publish_and_consume(*event_times: str) -> list[tuple]:
        publish(topic, *(order("a", time) for time in event_times), "not json")
        consumer.run_consumer(
            spark,
            topic.log.root,
            tmp_path,
            tmp_path / "saved",
            start="earliest",
            echo_every=None,
            catch_up=True,
        )
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / "agg_orders")),
            "window_start",
            "order_count",
        )

    assert publish_and_consume("08:00:30", "08:03:59.999") == []
    assert publish_and_consume("08:01:59.999999", "08:05:30") == [(at("08:00"), 2)]
    assert publish_and_consume("08:01:30", "08:02:30", "08:08:00") == [
        (at("08:00"), 2),
        (at("08:02"), 2),
        (at("08:04"), 1),
    ]
    assert OrderTable(spark, tmp_path / "raw_orders").read().count() == 10


def test_pre_epoch_orders_are_counted_until_watermark_passes(spark, tmp_path, topic):
    pre_epoch_order = order("a", event_time="1970-01-01T00:01:00+05:30")
    outputs = {
        "window": consumer.start_window_revenue,
        "session": watches.start_customer_sessions,
    }
    for _ in ("first delivery", "too late"):
        publish(
            topic,
            pre_epoch_order,
            pre_epoch_order,
            order("b", datetime(1970, 1, 1)),
            order("c"),
        )
        for name, start_query in outputs.items():
            start_query(
                topic.stream(),
                tmp_path / name,
                tmp_path / f"saved_{name}",
                catch_up=True,
            ).awaitTermination()

    actual = {
        name: to_sorted_tuples(
            spark.read.parquet(str(tmp_path / name)), f"{name}_start", "order_count"
        )
        for name in outputs
    }
    assert actual["window"] == [
        (datetime(1969, 12, 31, 18, 30), 2),
        (datetime(1970, 1, 1), 1),
    ]
    assert actual["session"] == [
        (datetime(1969, 12, 31, 18, 31), 2),
        (datetime(1970, 1, 1), 1),
    ]


def test_consumer_skips_to_latest_message_only_on_first_start(
    spark, tmp_path, topic, capsys
):
    def consume() -> list[tuple]:
        consumer.run_consumer(
            spark, topic.log.root, tmp_path, tmp_path / "saved", catch_up=True
        )
        return to_sorted_tuples(
            OrderTable(spark, tmp_path / "raw_orders").read(), "order_id"
        )

    long_id = "an-id-that-is-far-longer-than-a-console-cell"
    publish(topic, order("before"))
    assert consume() == []
    publish(topic, order(long_id))
    assert consume() == consume() == [(long_id,)]
    assert capsys.readouterr().out.count(long_id) == 1


def test_sink_failure_stops_all_queries_and_raises(spark, tmp_path, topic, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(OrderTable, "append", raise_disk_full)
    publish(topic, order("a"))
    with pytest.raises(StreamingQueryException, match="disk full"):
        consumer.run_consumer(
            spark, topic.log.root, tmp_path, tmp_path / "saved", start="earliest"
        )
    assert spark.streams.active == []


def test_deduplication_keeps_all_null_id_messages_without_storing_state(
    spark, tmp_path, topic
):
    table_dir = tmp_path / "distinct"
    checkpoint = tmp_path / "saved"
    for _ in ("first delivery", "redelivery"):
        publish(topic, order("a"), order("a"), order(None), order(None), "not json")
        current_state.start_deduplication(
            topic.stream(), table_dir, checkpoint, catch_up=True
        ).awaitTermination()
    stored = current_state.distinct_versions_table(spark, table_dir).read()
    assert Counter(row.order_id for row in stored.collect()) == {"a": 1, None: 6}
    assert spark.read.format("statestore").load(str(checkpoint)).count() == 1


# For each job that writes per batch: (start function, reader for a metric a duplicate batch would change, expected value).
REPLAYED_JOBS = {
    "raw": (
        consumer.start_raw_ingest,
        lambda spark, path: OrderTable(spark, path).read().count(),
        6,
    ),
    "screened": (
        routing.start_screening,
        lambda spark, path: ScreenedMessages(spark, path).rejected().count(),
        2,
    ),
    "distinct": (
        current_state.start_deduplication,
        lambda spark, path: current_state.distinct_versions_table(spark, path)
        .read()
        .count(),
        4,
    ),
    "current": (
        current_state.start_current_orders,
        lambda spark, path: current_state.current_orders_table(spark, path)
        .read()
        .first()
        .message_count,
        4,
    ),
    "windows": (
        lambda *args, **kwargs: current_state.start_window_revisions(
            *args, period=HOUR, **kwargs
        ),
        lambda spark, path: current_state.revised_windows_table(spark, path)
        .read()
        .first()
        .order_count,
        6,
    ),
    "figures": (
        lambda *args, **kwargs: current_state.start_live_figures(
            *args, period=HOUR, **kwargs
        ),
        lambda spark, path: max(
            to_sorted_tuples(
                current_state.live_figures_table(spark, path).read(), "total_orders"
            )
        )[0],
        6,
    ),
}


@pytest.mark.parametrize("name", REPLAYED_JOBS)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, topic, name):
    start_query, read_metric, expected = REPLAYED_JOBS[name]
    for simulate_crash in (True, False):
        publish(topic, order("a"), order("a", amount=1.0), order(None))
        start_query(
            topic.stream(), tmp_path / "table", tmp_path / "saved", catch_up=True
        ).awaitTermination()
        if simulate_crash:
            delete_last_commit(tmp_path / "saved")
    start_query(
        topic.stream(), tmp_path / "table", tmp_path / "saved", catch_up=True
    ).awaitTermination()
    assert read_metric(spark, tmp_path / "table") == expected


def test_orders_are_copied_to_topic_and_landing_exactly_once_after_crash(
    spark, tmp_path, topic
):
    target = FolderTopic(spark, tmp_path / "target")
    landing = LandingFolder(spark, tmp_path / "landing")
    publish(
        topic,
        order("a", is_late=True),
        order("a", is_late=True),
        order("b", is_late=None),
        "[]",
    )
    for _ in ("crash", "restart"):
        query = routing.start_copying_late(
            topic.stream(), target, landing.root, tmp_path / "saved", catch_up=True
        )
        query.awaitTermination()
        delete_last_commit(tmp_path / "saved")
    assert (
        target.read().select("message_id").distinct().count()
        == target.read().count()
        == 3
    )
    assert to_sorted_tuples(landing.read_records(), "order_id") == [("a",), ("a",)]


def test_backfill_ingests_diverted_late_orders(spark, tmp_path, topic):
    table = OrderTable(spark, tmp_path / "orders")
    landing = tmp_path / "landing"
    publish(
        topic,
        order("prompt", "02:00", "02:02", is_late=True),
        order("late", "02:00", "02:02:00.000001"),
        "",
    )
    for _ in ("crash", "restart"):
        query = routing.start_diverting_late(
            topic.stream(), table.root, landing, tmp_path / "saved", catch_up=True
        )
        query.awaitTermination()
        delete_last_commit(tmp_path / "saved")
    assert to_sorted_tuples(table.read(), "order_id") == [(None,), ("prompt",)]
    assert backfill.run_backfill(spark, landing, table.root).records == 1
    assert to_sorted_tuples(table.read(), "order_id") == [
        (None,),
        ("late",),
        ("prompt",),
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the named test dataset and returns that dataset as a stream."""

    def append_and_stream(dataset: str, *rows: dict) -> DataFrame:
        make_dataframe(spark, rows, SCHEMAS[dataset]).coalesce(1).write.parquet(
            str(tmp_path / dataset), mode="append"
        )
        return stream_parquet(spark, tmp_path / dataset, SCHEMAS[dataset])

    return append_and_stream


def make_message(
    message_id: int, broker_time: Time, record: dict, partition: int = 0
) -> dict:
    return {
        "message_id": message_id,
        "partition_no": partition,
        "broker_ts": at(broker_time),
        "payload": payload_bytes(record),
    }


def make_landed_file(name: str, modified_time: Time, record: dict) -> dict:
    return {
        "file_path": f"{name}.json",
        "modified_ts": at(modified_time),
        "content": as_json(record),
    }


def match_copies(
    tmp_path: Path, deliver, message_rows: list[dict], file_rows: list[dict]
) -> DataFrame:
    messages = deliver("order_messages", *message_rows)
    files = deliver("landing_files", *file_rows)
    query = watches.start_copy_matching(
        messages, files, tmp_path / "pairs", tmp_path / "saved", catch_up=True
    )
    query.awaitTermination()
    return messages.sparkSession.read.parquet(str(tmp_path / "pairs"))


def test_late_order_is_matched_once_with_copy_landed_after_crash(tmp_path, deliver):
    late_order = order("a", is_late=True)
    times = ["02:08:59.999999", "02:09", "02:29", "02:29:00.000001"]
    file_rows = [
        make_landed_file(str(n), time, late_order) for n, time in enumerate(times)
    ]
    match_copies(
        tmp_path, deliver, [make_message(1, "02:19", late_order)], file_rows[:2]
    )
    delete_last_commit(tmp_path / "saved")
    pairs = match_copies(tmp_path, deliver, [], file_rows[2:])
    assert to_sorted_tuples(pairs, "file_path", "gap_seconds") == [
        ("1.json", -600.0),
        ("2.json", 600.0),
    ]


def test_copy_matching_handles_key_that_becomes_skewed_after_start(
    tmp_path, deliver, as_if_large, monkeypatch
):
    original_hot_values = skew.hot_values
    detected = []
    monkeypatch.setattr(
        skew,
        "hot_values",
        lambda *args: detected.append(original_hot_values(*args)) or detected[-1],
    )
    late_order = order("a", is_late=True)
    match_copies(
        tmp_path,
        deliver,
        [make_message(0, "02:00", late_order)],
        [make_landed_file("only", "02:00", late_order)],
    )
    assert not any(detected)
    pairs = match_copies(
        tmp_path,
        deliver,
        [make_message(n, "02:01", late_order) for n in range(1, 30)],
        [],
    )
    assert any(detected) and to_sorted_tuples(pairs, "message_id") == [
        (n,) for n in range(30)
    ]


def test_pre_epoch_message_is_matched_and_assigned_to_five_sliding_windows(
    spark, tmp_path, deliver
):
    late_order = order("a", is_late=True)
    pre_epoch_ts = datetime(1969, 12, 31, 12)
    message_rows = [
        make_message(1, pre_epoch_ts, late_order),
        make_message(2, "02:00", order("b")),
    ]
    assert to_sorted_tuples(
        match_copies(
            tmp_path,
            deliver,
            message_rows,
            [make_landed_file("old", pre_epoch_ts, late_order)],
        ),
        "message_id",
    ) == [(1,)]
    messages = deliver("order_messages")
    query = watches.start_sliding_late_rate(
        messages, tmp_path / "rates", tmp_path / "saved_rates", catch_up=True
    )
    query.awaitTermination()
    window_starts = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rates")), "window_start"
    )
    assert window_starts == [
        (pre_epoch_ts - n * TWO_MINUTES,) for n in range(4, -1, -1)
    ]


def test_dropped_orders_handles_lagging_partition_and_tied_broker_timestamps(
    spark, tmp_path, deliver
):
    first_batch = [
        make_message(1, "03:00", order("in time")),
        make_message(2, "03:00", order("clock", "03:00")),
    ]
    second_batch = [
        make_message(3, "03:00", order("tied")),
        make_message(0, "02:01", order("lagging"), partition=1),
    ]
    stream = observe_positions(deliver("order_messages", *first_batch), [0, 1])
    query = consumer.start_window_revenue(
        stream, tmp_path / "windows", tmp_path / "saved"
    )
    progress = ProgressLog({consumer.AGGREGATE: query})
    query.processAllAvailable()
    deliver("order_messages", *second_batch)
    query.processAllAvailable()
    query.stop()
    progress.poll()
    dropped = progress.dropped_orders(
        make_dataframe(spark, first_batch + second_batch, SCHEMAS["order_messages"])
    )
    assert to_sorted_tuples(dropped, "order_id") == [("lagging",), ("tied",)]


def test_poll_raises_when_progress_updates_were_evicted(spark, tmp_path, topic):
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        query = consumer.start_raw_ingest(
            observe_positions(topic.stream(), [0]),
            tmp_path / "orders",
            tmp_path / "saved",
        )
        for _ in range(3):
            publish(topic, order("a"))
            query.processAllAvailable()
        query.stop()
    with pytest.raises(MissedProgressError, match="batch 0"):
        ProgressLog({consumer.RAW: query}).poll()


def test_console_output_respects_row_limit(tmp_path, topic, capsys):
    publish(topic, *[order("echoed")] * 30)
    consumer.start_console_output(
        topic.stream(), tmp_path / "saved", shown_rows=25, catch_up=True
    ).awaitTermination()
    assert capsys.readouterr().out.count("echoed") == 25


def test_out_of_order_event_merges_two_open_sessions_across_restart(
    spark, tmp_path, topic
):
    for event_times in (["02:00", "02:11"], ["02:09:30"], ["03:00"]):
        publish(topic, *(order("a", time) for time in event_times))
        query = watches.start_customer_sessions(
            topic.stream(), tmp_path / "table", tmp_path / "saved", catch_up=True
        )
        query.awaitTermination()
    sessions = spark.read.parquet(str(tmp_path / "table"))
    assert to_sorted_tuples(
        sessions, "session_start", "session_end", "order_count"
    ) == [(at("02:00"), at("02:21"), 3)]


def test_quarantine_preserves_raw_payload(spark, tmp_path, topic):
    publish(
        topic,
        order("good", amount=-1.0),
        b"\xff\x00",
        order(None, None),
        order("a", sent=None, amount=None),
    )
    screened = ScreenedMessages(spark, tmp_path / "screened")
    screened.add(topic.read())
    assert to_sorted_tuples(screened.accepted(), "order_id") == [("good",)]
    rejected = dict(to_sorted_tuples(screened.rejected(), "reason", "payload"))
    assert rejected.keys() == {"not_an_object", "no_order_id", "bad_ingest_time"}
    assert rejected["not_an_object"] == b"\xff\x00"


def test_replay_topic_appends_each_missing_version_once(spark, tmp_path, topic):
    table = OrderTable(spark, tmp_path / "orders")
    table.append(make_stored_orders(spark, order("a"), order("b", sent=None)))
    new_version = order("a", sent="03:00", amount=1.0)
    publish(
        topic,
        order("a"),
        order("b", sent=None),
        new_version,
        new_version | {"amount": 2.0},
        order(None),
        "?",
    )
    assert [replay_topic(topic, table).metrics["rows_inserted"] for _ in range(2)] == [
        1,
        0,
    ]
    assert to_sorted_tuples(
        table.read().filter("message_id IS NOT NULL"), "order_id", "amount"
    ) == [("a", 1.0)]


def test_replay_topic_does_not_reinsert_versions_superseded_by_merge(
    spark, tmp_path, topic
):
    table = OrderTable(spark, tmp_path / "orders")
    publish(topic, order("a", amount=1.0))
    consumer.start_raw_ingest(
        topic.stream(), table.root, tmp_path / "saved", catch_up=True
    ).awaitTermination()
    correction = order("a", sent="03:00", amount=2.0)
    table.merge(make_late_records(spark, correction), ["record_id"])
    publish(topic, order("a", amount=1.0), correction)
    for _ in ("as merged", "compacted"):
        replay_topic(topic, table)
        assert to_sorted_tuples(table.read(), "amount") == [(2.0,)]
        table.compact()


def test_open_topic_infers_topic_type_from_location(spark, tmp_path, small_data):
    kafka_topic = open_topic(spark, "kafka://one:9092,two:9092/orders")
    assert isinstance(kafka_topic, KafkaTopic)
    assert (kafka_topic.name, kafka_topic.options) == (
        "orders",
        {"kafka.bootstrap.servers": "one:9092,two:9092"},
    )
    rate_limited_topic = open_topic(
        spark, "kafka://one:9092/orders?maxOffsetsPerTrigger=500"
    )
    assert rate_limited_topic.options == {
        "kafka.bootstrap.servers": "one:9092",
        "maxOffsetsPerTrigger": "500",
    }
    assert isinstance(open_topic(spark, tmp_path), FolderTopic)
    assert isinstance(
        open_topic(spark, f"{small_data}/order_messages.parquet"), RecordedTopic
    )


def test_message_id_is_unique_per_partition_and_offset(spark):
    rows = [
        {"partition": p, "offset": o, "timestamp": at("02:00"), "value": b"{}"}
        for p in (0, 1)
        for o in (0, 1)
    ]
    messages = from_kafka(
        make_dataframe(
            spark, rows, "partition int, offset long, timestamp timestamp, value binary"
        )
    )
    assert messages.agg(F.count_distinct("message_id")).first()[0] == 4


def load_timed_messages(data_dir: str) -> list[dict]:
    sql = "SELECT *, ${window_bounds} FROM (${decoded_messages}) WHERE event_ts IS NOT NULL"
    return run_sql(
        data_dir, expand_fragments(f"{sql} ORDER BY broker_ts, message_id")
    ).to_pylist()


def test_free_running_window_counts_are_between_on_time_and_total_counts(
    spark, any_data
):
    total_counts, on_time_counts, max_event_ts = (
        Counter(),
        Counter(),
        datetime.min + TWO_MINUTES,
    )
    for message in load_timed_messages(any_data):
        group = (message["window_end"], message["city"], message["product"])
        total_counts[group] += 1
        on_time_counts[group] += message["window_end"] > max_event_ts - TWO_MINUTES
        max_event_ts = max(max_event_ts, message["event_ts"])

    rows = to_sorted_tuples(
        stream_window_free_running(spark, any_data),
        "window_end",
        "city",
        "product",
        "order_count",
    )
    actual_counts = Counter({row[:3]: row[3] for row in rows})
    closed_groups = {
        group for group in total_counts if group[0] <= max_event_ts - TWO_MINUTES
    }
    assert len(actual_counts) == len(rows) and actual_counts.keys() <= closed_groups
    assert all(
        on_time_counts[group] <= actual_counts[group] <= total_counts[group]
        for group in closed_groups
    )


def test_progress_report_accounts_for_every_message(spark, awkward_data):
    total = run_sql(awkward_data, "FROM order_messages").num_rows
    batches = records(stream_progress_report(spark, awkward_data))
    for output in ("raw_orders", "agg_orders"):
        backlog = total
        for batch in (batch for batch in batches if batch["output"] == output):
            backlog -= batch["rows_read"]
            assert batch["backlog_rows"] == backlog
        assert backlog == 0

    expected_dropped = 0
    prev_max_event_ts = None
    current_half_day = None
    max_event_ts = None
    for message in load_timed_messages(awkward_data):
        half_day = (message["broker_ts"].date(), message["broker_ts"].hour // 12)
        if half_day != current_half_day:
            current_half_day = half_day
            prev_max_event_ts = max_event_ts
        expected_dropped += (
            prev_max_event_ts is not None
            and message["window_end"] <= prev_max_event_ts - TWO_MINUTES
        )
        max_event_ts = max(max_event_ts or datetime.min, message["event_ts"])
    assert sum(batch["late_rows_dropped"] for batch in batches) == expected_dropped > 0
