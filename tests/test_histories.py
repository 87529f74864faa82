"""Tests comparing version history with a Python reference for orders updated often across many time buckets."""

import random
from datetime import timedelta
from itertools import groupby

from lateflow.analytics.corrections import build_version_history
from tests.builders import DAY, order, make_stored_orders
from tests.comparing import to_sorted_tuples


def test_version_history_is_independent_of_time_bucket_boundaries(spark, either_size):
    rng = random.Random(7)
    observations = []
    expected = []
    for order_id, seconds in {
        "dense": range(200),
        "sparse": range(0, 900, 7),
        "short": (0, 50),
    }.items():
        updates = [
            (DAY + timedelta(seconds=second), rng.choice([None, *[1.0] * 6, 2.0]))
            for second in seconds
        ]
        observations += [
            order(order_id, sent=ts, amount=amount, status=None)
            for ts, amount in updates
        ]
        starts = [
            next(group) for _, group in groupby(updates, key=lambda update: update[1])
        ]
        ends = [*(ts for ts, _ in starts[1:]), None]
        expected += [
            (order_id, n, *start, end)
            for n, (start, end) in enumerate(zip(starts, ends), 1)
        ]

    history_df = build_version_history(
        make_stored_orders(spark, *observations, *observations[::3])
    )
    assert to_sorted_tuples(
        history_df, "order_id", "version_no", "valid_from", "amount", "valid_to"
    ) == sorted(expected)
