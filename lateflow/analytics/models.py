"""Small predictive models, fitted by aggregation and backtested on the most recent days."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.measures import ratio_or_zero, sum_or_zero
from lateflow.functions.times import (
    DAY,
    HOUR,
    floor_div,
    floor_time,
    shift_time,
    time_bucket,
    time_bucket_start,
    utc_hour_of_day,
)
from lateflow.operators.layout import filter_not_null
from lateflow.operators.skew import lookup_join
from lateflow.schema import WATERMARK_DELAY
from lateflow.sources.scratch import materialize

_LATENESS_FEATURES = ("city", "hour_of_day", "customer_id")
_MAX_LOG_ODDS = 12.0
# Prior weight in orders: above this count, a city's own rate outweighs the global rate.
_NOWCAST_PRIOR_ORDERS = 200
# Prior weight in days, used to shrink each weekday's level towards the mean.
_FORECAST_PRIOR_DAYS = 0.5


@dataclass(frozen=True)
class LatenessModel:
    """Additive log-odds model of ``is_late``: an intercept plus city, hour-of-day and customer effects.

    Effects are stored as DataFrames, so customer cardinality is not limited by driver memory.
    """

    intercept: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame) -> "LatenessModel":
        """Fit the features sequentially, each on the residuals of the previous ones.

        Identical rows are deduplicated because a redelivered order is not an independent observation.
        """
        labelled = filter_not_null(orders, "event_ts", "is_late").select(
            "order_id", "city", "customer_id", "event_ts", "is_late"
        )
        training = materialize(labelled.distinct().drop("order_id"))
        late_count, total_count = training.agg(
            F.count_if("is_late"), F.count("*")
        ).first()
        model = cls(math.log((late_count + 1) / (total_count - late_count + 1)), {})
        for feature in _LATENESS_FEATURES:
            effects = _estimate_shrunken_effects(model.predict(training), feature)
            model = cls(model.intercept, {**model.effects, feature: effects})
        return model

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``hour_of_day`` and ``late_probability``. Feature values not seen in training have zero effect."""
        scored = orders.withColumns(
            {
                "hour_of_day": utc_hour_of_day("event_ts"),
                "log_odds": F.lit(self.intercept),
            }
        )
        updated_log_odds = F.col("log_odds") + F.coalesce("effect", F.lit(0))
        for feature, effects in self.effects.items():
            scored = (
                lookup_join(scored, effects, [feature])
                .withColumn("log_odds", updated_log_odds)
                .drop("effect")
            )
        clipped_log_odds = F.least(
            F.greatest("log_odds", F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
        )
        return scored.withColumn(
            "late_probability", 1 / (1 + F.exp(-clipped_log_odds))
        ).drop("log_odds")


def backtest_lateness(orders: DataFrame, test_days: int = 3) -> DataFrame:
    """Score orders from the last ``test_days`` event dates with a model trained on all earlier dates."""
    labelled = filter_not_null(orders, "event_ts", "is_late")
    is_test = _is_in_last_days(labelled, time_bucket("event_ts", DAY), test_days)
    scored = LatenessModel.fit(labelled.filter(~is_test)).predict(
        labelled.filter(is_test)
    )
    return scored.select("order_id", "city", "event_ts", "is_late", "late_probability")


def backtest_nowcast(orders: DataFrame, test_days: int = 3) -> DataFrame:
    """Predict final revenue per city and hour from the orders ingested before that hour closes.

    Outstanding revenue is estimated as the early order count, times the city's historical ratio of
    late to early orders, times the mean order amount. Using distinct orders instead of early
    revenue prevents an outlier amount or a heavily duplicated order from inflating the estimate.
    """
    is_early = F.col("ingest_ts") < shift_time("event_hour", HOUR + WATERMARK_DELAY)
    order_hash = F.xxhash64("order_id", "event_ts", "amount")
    hourly_stats = materialize(
        filter_not_null(orders, "city", "amount", "event_ts", "ingest_ts")
        .withColumn("event_hour", floor_time("event_ts", HOUR))
        .groupBy("city", "event_hour")
        .agg(
            F.sum(F.when(is_early, F.col("amount"))).alias("early_revenue"),
            F.sum("amount").alias("final_revenue"),
            F.avg("amount").alias("mean_amount"),
            F.approx_count_distinct(F.when(is_early, order_hash)).alias("early"),
            F.approx_count_distinct(F.when(~is_early, order_hash)).alias("stragglers"),
        )
        .filter(F.col("early_revenue").isNotNull())
    )
    is_test = _is_in_last_days(hourly_stats, time_bucket("event_hour", DAY), test_days)
    training = hourly_stats.filter(~is_test)
    early_count = F.sum("early")
    late_count = F.sum("stragglers")
    global_rate, mean_amount = training.agg(
        ratio_or_zero(late_count, early_count),
        ratio_or_zero(F.sum(F.col("mean_amount") * F.col("early")), early_count),
    ).first()
    city_rate = (late_count + _NOWCAST_PRIOR_ORDERS * global_rate) / (
        early_count + _NOWCAST_PRIOR_ORDERS
    )
    outstanding_revenue = (
        F.col("early") * F.coalesce("rate", F.lit(global_rate)) * mean_amount
    )
    return (
        hourly_stats.filter(is_test)
        .join(training.groupBy("city").agg(city_rate.alias("rate")), "city", "left")
        .withColumn("predicted_revenue", F.col("early_revenue") + outstanding_revenue)
        .select(
            "city", "event_hour", "early_revenue", "final_revenue", "predicted_revenue"
        )
    )


def backtest_volume_forecast(orders: DataFrame, test_days: int = 2) -> DataFrame:
    """Forecast hourly total and late order counts for the last ``test_days`` from the preceding days.

    Each forecast is the median for that hour of day, which is robust to outages and backlog spikes,
    scaled by a day-of-week seasonal factor.
    """
    hour_no = F.col("hour_no")
    day = floor_div(hour_no, 24)
    hour_of_day = F.pmod(hour_no, F.lit(24))
    hourly_counts = materialize(
        filter_not_null(orders, "ingest_ts")
        .groupBy(time_bucket("ingest_ts", HOUR).alias("hour_no"))
        .agg(
            F.count("*").alias("actual_orders"),
            F.count_if("is_late").alias("actual_late"),
        )
    )

    def build_hourly_series(days: DataFrame) -> DataFrame:
        hour_spine = days.select(
            F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias(
                "hour_no"
            )
        )
        calendar_columns = {
            "day": day,
            "hour_of_day": hour_of_day,
            "weekday": F.pmod(day, F.lit(7)),
        }
        return (
            hour_spine.join(hourly_counts, "hour_no", "left")
            .fillna(0)
            .withColumns(calendar_columns)
        )

    last_days = F.explode(F.sequence(F.col("last") - (test_days - 1), "last")).alias(
        "day"
    )
    test = build_hourly_series(
        hourly_counts.agg(F.max(day).alias("last")).select(last_days)
    )
    training = build_hourly_series(
        hourly_counts.filter(~_is_in_last_days(hourly_counts, day, test_days))
        .select(day.alias("day"))
        .distinct()
    )

    hourly_medians = training.groupBy("hour_of_day").agg(
        F.median("actual_orders").alias("usual_orders"),
        F.median("actual_late").alias("usual_late"),
    )
    # Cap counts at about twice the median so that one outlier hour does not distort its day's level.
    capped_count = F.least("actual_orders", 2 * F.col("usual_orders") + 3)
    mean_level = F.avg(F.avg("level")).over(Window.partitionBy())
    weekday_level = (F.sum("level") + _FORECAST_PRIOR_DAYS * mean_level) / (
        F.count("*") + _FORECAST_PRIOR_DAYS
    )
    weekday_factors = (
        training.join(hourly_medians, "hour_of_day")
        .groupBy("day", "weekday")
        .agg(F.try_divide(F.sum(capped_count), F.sum("usual_orders")).alias("level"))
        .groupBy("weekday")
        .agg(weekday_level.alias("level"))
    )
    return (
        test.join(hourly_medians, "hour_of_day", "left")
        .join(weekday_factors, "weekday", "left")
        .fillna({"usual_orders": 0, "usual_late": 0, "level": 1})
        .select(
            time_bucket_start(hour_no, HOUR).alias("ingest_hour"),
            "actual_orders",
            "actual_late",
            (F.col("usual_orders") * F.col("level")).alias("forecast_orders"),
            (F.col("usual_late") * F.col("level")).alias("forecast_late"),
        )
    )


def _is_in_last_days(df: DataFrame, day: Column, num_days: int) -> Column:
    last_day = df.agg(F.max(day)).first()[0]
    return day > (last_day or 0) - num_days


def _estimate_shrunken_effects(scored: DataFrame, feature: str) -> DataFrame:
    """Return the log-odds difference between the estimated and expected late rate for each ``feature`` value.

    Uses empirical Bayes shrinkage: a value's observed rate is weighted by how far the variance between
    values exceeds sampling noise, so a feature without signal gets zero effect.
    """
    probability = F.col("late_probability")
    group_stats = materialize(
        scored.groupBy(feature).agg(
            F.count("*").alias("size"),
            F.avg(F.col("is_late").cast("double")).alias("observed"),
            F.avg(probability).alias("expected"),
            F.avg(probability * (1 - probability)).alias("variance"),
        )
    )
    size, expected = F.col("size"), F.col("expected")
    residual = F.col("observed") - expected
    overdispersion = sum_or_zero(size * residual**2 / F.col("variance") - 1)
    correlation = min(
        max(
            group_stats.agg(ratio_or_zero(overdispersion, F.sum(size - 1))).first()[0],
            0.0,
        ),
        0.5,
    )
    estimate = expected + residual * size * correlation / (1 + (size - 1) * correlation)
    return group_stats.select(
        feature, (_log_odds(estimate) - _log_odds(expected)).alias("effect")
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
