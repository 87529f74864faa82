"""Tests for models against simple baselines on held-out days, and for alerts against injected anomalies."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lateflow.analytics import anomalies, models
from lateflow.sources.datasets import load
from tests.builders import DAY, order, make_stored_orders
from tests.comparing import records, run_sql, to_sorted_tuples

DAYS = 12
EDGE_CASE_ORDERS = [
    dict.fromkeys(order(None)),
    order(None, city=None, customer_id=None),
    order("x", None, amount=None),
]


def make_synthetic_orders() -> list[dict]:
    """Generate 12 days of orders for two cities with daily seasonality. Southby and customer 13 are often late."""
    rng, orders = random.Random(5), []
    for hour in range(DAYS * 24):
        for city in ("Northby", "Southby"):
            for _ in range(rng.randint(12, 16) * (2 if 9 <= hour % 24 < 18 else 1)):
                customer = rng.randrange(30)
                event_ts = DAY + timedelta(hours=hour, minutes=rng.uniform(0, 55))
                is_late = rng.random() < (
                    0.9 if customer == 13 else 0.4 if city == "Southby" else 0.1
                )
                ingest_ts = event_ts + timedelta(
                    minutes=rng.uniform(2, 30) if is_late else rng.random()
                )
                fields = dict(
                    city=city,
                    customer_id=str(customer),
                    is_late=is_late,
                    amount=rng.uniform(10, 90),
                )
                orders.append(order(str(len(orders)), event_ts, ingest_ts, **fields))
    return orders


@pytest.fixture(scope="module", params=["made_up", "sample"])
def orders(request, spark, large_data):
    if request.param == "sample":
        return load(spark, large_data, "raw_orders")
    return make_stored_orders(spark, *make_synthetic_orders(), *EDGE_CASE_ORDERS)


def mean(values) -> float:
    values = list(values)
    return sum(values) / len(values)


def test_lateness_model_outperforms_city_baseline(orders):
    predictions = records(models.backtest_lateness(orders))
    first_test_day = min(row["event_ts"] for row in predictions).date()
    labelled_rows = to_sorted_tuples(
        orders.filter("event_ts IS NOT NULL AND is_late IS NOT NULL"),
        "event_ts",
        "city",
        "is_late",
    )
    assert len(predictions) == sum(
        event_ts.date() >= first_test_day for event_ts, _, _ in labelled_rows
    )
    assert (
        max(row["event_ts"] for row in predictions).date() - first_test_day
    ).days == 2

    training_labels = {}
    for event_ts, city, is_late in labelled_rows:
        if event_ts.date() < first_test_day:
            training_labels.setdefault(city, []).append(is_late)
    late_rate_by_city = {
        city: (sum(labels) + 1) / (len(labels) + 2)
        for city, labels in training_labels.items()
    }

    def log_loss(predict_proba) -> float:
        return mean(
            -math.log(predict_proba(row) if row["is_late"] else 1 - predict_proba(row))
            for row in predictions
        )

    assert log_loss(lambda row: row["late_probability"]) < log_loss(
        lambda row: late_rate_by_city.get(row["city"], 0.5)
    )


def test_holdout_labels_do_not_leak_into_model(spark, awkward_data):
    orders_df = load(spark, awkward_data, "raw_orders")
    in_last_two_days = F.col("event_time") >= f"{DAY + timedelta(days=2):%Y-%m-%d}"
    flipped_df = orders_df.withColumn("is_late", F.col("is_late") != in_last_two_days)
    original_scores, flipped_scores = (
        [
            probability
            for probability, in to_sorted_tuples(
                models.backtest_lateness(df), "late_probability"
            )
        ]
        for df in (orders_df, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores) and all(
        0 < probability < 1 for probability in original_scores
    )


def test_nowcast_outperforms_scaled_early_revenue_baseline(orders):
    all_rows = records(models.backtest_nowcast(orders, test_days=DAYS + 10))
    test_rows = records(models.backtest_nowcast(orders))
    first_test_hour = min(row["event_hour"] for row in test_rows)
    training_rows = [row for row in all_rows if row["event_hour"] < first_test_hour]
    scale_factor = sum(row["final_revenue"] for row in training_rows) / sum(
        row["early_revenue"] for row in training_rows
    )

    def mse(predict) -> float:
        return mean((predict(row) - row["final_revenue"]) ** 2 for row in test_rows)

    assert len(training_rows) + len(test_rows) == len(all_rows)
    assert mse(lambda row: row["predicted_revenue"]) < mse(
        lambda row: row["early_revenue"] * scale_factor
    )


def test_nowcast_reports_early_revenue_as_of_cutoff(spark, awkward_data):
    expected_sql = """
        SELECT city, hour, sum(amount) FILTER (ingest_ts < hour + INTERVAL 62 MINUTE) AS early, sum(amount)
        FROM (SELECT *, date_trunc('hour', event_ts) AS hour FROM raw_orders)
        WHERE city NOT NULL AND event_ts NOT NULL AND ingest_ts NOT NULL
        GROUP BY city, hour HAVING early NOT NULL QUALIFY hour::DATE >= max(hour::DATE) OVER () - 2
    """
    nowcast_df = models.backtest_nowcast(load(spark, awkward_data, "raw_orders"))
    assert to_sorted_tuples(nowcast_df.drop("predicted_revenue")) == to_sorted_tuples(
        run_sql(awkward_data, expected_sql)
    )
    assert all(
        math.isfinite(value)
        for value, in to_sorted_tuples(nowcast_df, "predicted_revenue")
    )


@pytest.mark.parametrize("counted", ["orders", "late"])
def test_volume_forecast_mae_is_within_tolerance_of_hourly_mean_baseline(
    orders, counted
):
    forecast = records(models.backtest_volume_forecast(orders))
    first_hour = forecast[0]["ingest_hour"]
    assert [row["ingest_hour"] for row in forecast] == [
        first_hour + timedelta(hours=n) for n in range(48)
    ]
    assert all(0 <= row["forecast_late"] <= row["forecast_orders"] for row in forecast)

    arrivals = to_sorted_tuples(
        orders.filter("ingest_ts IS NOT NULL"), "ingest_ts", "is_late"
    )
    training_days = len({ts.date() for ts, _ in arrivals if ts < first_hour})
    ingest_times = [ts for ts, is_late in arrivals if is_late or counted == "orders"]
    hourly_means = [
        sum(ts.hour == hour for ts in ingest_times if ts < first_hour) / training_days
        for hour in range(24)
    ]
    assert sum(row[f"actual_{counted}"] for row in forecast) == sum(
        ts >= first_hour for ts in ingest_times
    )

    mae = mean(
        abs(row[f"forecast_{counted}"] - row[f"actual_{counted}"]) for row in forecast
    )
    assert mae <= 1.25 * mean(
        abs(hourly_means[row["ingest_hour"].hour] - row[f"actual_{counted}"])
        for row in forecast
    )


@pytest.mark.parametrize(
    "job",
    [
        models.backtest_lateness,
        models.backtest_nowcast,
        models.backtest_volume_forecast,
        anomalies.unusual_hours,
    ],
)
def test_jobs_handle_all_null_and_single_order_inputs(spark, job):
    assert job(make_stored_orders(spark, EDGE_CASE_ORDERS[0])).count() == 0
    rows = to_sorted_tuples(job(make_stored_orders(spark, order("only"))))
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_detects_injected_anomalies_with_few_false_positives(spark):
    outage_hour, surge_hour, slow_hour = (
        DAY + timedelta(days=day, hours=12) for day in (3, 6, 9)
    )

    def inject_anomaly(record: dict) -> list[dict]:
        hour = (
            record["ingest_ts"].replace(minute=0, second=0, microsecond=0)
            if record["city"] == "Northby"
            else None
        )
        if hour == slow_hour:
            return [record | {"event_ts": record["ingest_ts"] - timedelta(hours=1)}]
        return [record] * {outage_hour: 0, surge_hour: 4}.get(hour, 1)

    orders_df = make_stored_orders(
        spark,
        *(row for record in make_synthetic_orders() for row in inject_anomaly(record)),
        *EDGE_CASE_ORDERS,
    )
    alerts = set(
        to_sorted_tuples(
            anomalies.unusual_hours(orders_df), "city", "ingest_hour", "alert"
        )
    )
    alert_types = {
        outage_hour: "volume_drop",
        surge_hour: "volume_surge",
        slow_hour: "slow_delivery",
    }
    expected = {
        ("Northby", hour, alert_type) for hour, alert_type in alert_types.items()
    }
    assert expected <= alerts and len(alerts - expected) <= 2


def test_long_outage_is_one_alert_and_timestamp_outlier_does_not_affect_other_alerts(
    spark,
):
    start = DAY + timedelta(days=6)
    end = DAY + timedelta(days=16)
    shifted_orders = [
        row
        | {col: row[col] + timedelta(days=DAYS) for col in ("event_ts", "ingest_ts")}
        for row in make_synthetic_orders()
    ]
    orders = make_synthetic_orders() + shifted_orders
    orders = [
        row
        for row in orders
        if row["city"] != "Northby" or not start <= row["ingest_ts"] < end
    ]
    outlier_ts = datetime(2030, 1, 1)
    baseline_alerts, alerts_with_outlier = (
        to_sorted_tuples(
            anomalies.unusual_hours(make_stored_orders(spark, *orders, *extra)),
            "city",
            "ingest_hour",
            "hours",
            "alert",
        )
        for extra in ([], [order("x", sent=outlier_ts)])
    )
    assert ("Northby", start, 240, "volume_drop") in baseline_alerts and len(
        baseline_alerts
    ) <= 4
    assert alerts_with_outlier == sorted(
        [*baseline_alerts, ("Northby", outlier_ts, 1, "stray_orders")]
    )


def test_distinct_orders_with_identical_features_are_separate_training_samples(spark):
    orders_df = make_stored_orders(
        spark, *(order(str(n), is_late=True) for n in (1, 2, 3, 3)), order("4")
    )
    assert models.LatenessModel.fit(orders_df).intercept == pytest.approx(
        math.log(4 / 2)
    )
