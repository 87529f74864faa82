"""Tests that sketch-based aggregates stay within their stated error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from lateflow.plans.monitor.queries import (
    approx_distinct_orders,
    approx_latency_quantiles,
    approx_top_late_customers,
)
from tests.builders import at
from tests.comparing import records, run_sql, to_sorted_tuples


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request) -> str:
    """Return each test dataset. ``large_data`` is big enough for sketch results to be approximate."""
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = defaultdict(list)
    sql = "SELECT city, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 60e6 AS m FROM raw_orders WHERE m IS NOT NULL"
    for city, minutes in sorted(
        to_sorted_tuples(run_sql(data, sql)), key=lambda row: row[1]
    ):
        groups["city", city].append(minutes)
        groups["all", None].append(minutes)

    rows = records(approx_latency_quantiles(spark, data))
    assert Counter((row["scope"], row["city"]) for row in rows) == dict.fromkeys(
        groups, 4
    )
    for row in rows:
        latencies = groups[row["scope"], row["city"]]
        percentile = row["percentile"]
        min_rank = max(math.floor((percentile - 0.5) * len(latencies) / 100), 1)
        max_rank = min(
            math.ceil((percentile + 0.5) * len(latencies) / 100), len(latencies)
        )
        assert row["order_count"] == len(latencies)
        assert (
            latencies[min_rank - 1] - 1e-9
            <= row["latency_min"]
            <= latencies[max_rank - 1] + 1e-9
        )


def test_distinct_counts_are_within_five_percent(spark, data):
    exact_sql = """
        SELECT event_ts::DATE AS day, count(*) AS n, count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (FROM raw_orders UNION ALL BY NAME FROM late_orders) WHERE event_ts IS NOT NULL
        GROUP BY ROLLUP (day) HAVING n > 0
    """
    expected = {
        day: counts for day, *counts in to_sorted_tuples(run_sql(data, exact_sql))
    }
    actual = {
        day: (scope, *counts)
        for scope, day, *counts in to_sorted_tuples(approx_distinct_orders(spark, data))
    }
    assert actual.keys() == expected.keys()
    for day, (scope, row_count, *estimates) in actual.items():
        assert (scope, row_count) == ("day" if day else "all", expected[day][0])
        assert estimates == pytest.approx(expected[day][1:], rel=0.05, abs=2)


def test_top_late_customers_returns_all_with_at_least_one_percent_share(spark, data):
    late_counts = Counter(
        to_sorted_tuples(
            run_sql(
                data,
                "SELECT customer_id FROM raw_orders WHERE is_late AND customer_id NOT NULL",
            )
        )
    )
    total = late_counts.total()
    assert to_sorted_tuples(approx_top_late_customers(spark, data)) == sorted(
        (customer, count, total)
        for (customer,), count in late_counts.items()
        if 100 * count >= total
    )
