"""Tests that retrying a partially failed file task gives the same result as an uninterrupted run."""

import pyarrow as pa
import pytest

from lateflow.sources import file_tasks

CONTENTS = {"a.json": b"{}", "b.json": b"", "c.json": b"[]"}


def fail_after_first_batch(batch: pa.RecordBatch):
    yield batch[:1]
    raise ConnectionError("executor lost")


def test_write_and_move_are_idempotent_after_executor_loss(tmp_path):
    landing_uri, archive_uri = (
        f"file:{tmp_path / name}" for name in ("landing", "archive")
    )
    snapshot = pa.record_batch(
        {"file_path": list(CONTENTS), "content": list(CONTENTS.values())}
    )
    with pytest.raises(ConnectionError):
        list(file_tasks.write_files(landing_uri, fail_after_first_batch(snapshot)))
    list(file_tasks.write_files(landing_uri, [snapshot]))

    (listing,) = file_tasks.list_files(
        landing_uri, False, 1, [pa.record_batch({"id": [0]})]
    )
    moves = listing.append_column("target_name", listing["file_path"])
    with pytest.raises(ConnectionError):
        list(
            file_tasks.move_files(
                landing_uri, archive_uri, fail_after_first_batch(moves)
            )
        )
    (move_results,) = file_tasks.move_files(landing_uri, archive_uri, [moves])

    assert move_results["moved"].to_pylist() == [True] * len(CONTENTS)
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "archive").iterdir()
    } == CONTENTS
    assert not list((tmp_path / "landing").iterdir())
