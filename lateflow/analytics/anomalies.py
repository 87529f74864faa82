"""Detect order volume and latency anomalies against each city's hour-of-day baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.latency import fractional_latency
from lateflow.functions.times import HOUR, floor_div, time_bucket, time_bucket_start
from lateflow.operators.layout import filter_not_null
from lateflow.sources.scratch import materialize

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
_HOURS_PER_DAY = 24


def unusual_hours(
    orders: DataFrame,
    threshold: float = 4.0,
    least_days: int = 3,
    least_slow_orders: int = 5,
    least_traffic: float = 0.1,
) -> DataFrame:
    """Return one row per ``alert``, with its ``city``, first ``ingest_hour`` and duration in ``hours``.

    The baseline is the median over the city's active days, and ``score`` is a robust z-score against
    it, so incidents do not skew the baseline. The spread is floored at the level expected from sampling
    noise alone. The alert types are:

    - ``volume_drop`` and ``volume_surge``, where ``observed`` and ``usual`` are order counts. A traffic gap
      of any length is a single drop. The latest hour is incomplete, so it is never part of a drop.
    - ``slow_delivery``, where both are typical latencies in minutes. Hours with fewer than
      ``least_slow_orders`` measured orders are skipped, so isolated slow orders do not raise an alert.
    - ``stray_orders``, for an hour outside the observed period, e.g. due to clock skew. That period
      spans the days with at least ``least_traffic`` times the typical daily order count.

    An hour of day observed on fewer than ``least_days`` days has no baseline yet.
    """
    active_hours = _aggregate_active_hours(orders)
    first_hour, last_hour = (
        F.lit(bound).cast("long")
        for bound in _get_observed_period(active_hours, least_traffic)
    )
    in_observed_period = F.col("hour_no").between(first_hour, last_hour)
    scored_hours = materialize(
        _score_hours(active_hours.filter(in_observed_period)).filter(
            F.col("days") >= least_days
        )
    )

    order_count = F.col("order_count")
    volume_score = F.col("volume_score")
    volume_hours = scored_hours.filter(
        (order_count > 0) & ((volume_score > 0) | (F.col("hour_no") < last_hour))
    )
    slow_hours = scored_hours.filter(
        (F.col("timed_orders") >= least_slow_orders) & (F.col("slowness_score") > 0)
    )
    candidate_alerts = [
        _build_alerts(
            volume_hours,
            F.when(volume_score < 0, "volume_drop").otherwise("volume_surge"),
            order_count,
            F.col("usual"),
            volume_score,
        ),
        _build_alerts(
            slow_hours,
            F.lit("slow_delivery"),
            F.expm1("slowness"),
            F.expm1("usual_slowness"),
            F.col("slowness_score"),
        ),
        _build_alerts(
            _detect_traffic_gaps(
                active_hours.filter(in_observed_period), scored_hours, last_hour
            ),
            F.lit("volume_drop"),
            order_count,
            F.col("usual"),
            volume_score,
        ),
    ]
    alerts = _build_alerts(
        active_hours.filter(~in_observed_period),
        F.lit("stray_orders"),
        order_count,
        F.lit(0),
        F.lit(None),
    )
    for candidates in candidate_alerts:
        alerts = alerts.union(candidates.filter(F.abs("score") >= threshold))
    return alerts


def _build_alerts(
    df: DataFrame, alert_type: Column, observed: Column, baseline: Column, score: Column
) -> DataFrame:
    metrics = {"observed": observed, "usual": baseline, "score": score}
    return df.select(
        "city",
        time_bucket_start(F.col("hour_no"), HOUR).alias("ingest_hour"),
        (F.col("hours") if "hours" in df.columns else F.lit(1))
        .cast("long")
        .alias("hours"),
        "order_count",
        alert_type.alias("alert"),
        *(metric.cast("double").alias(name) for name, metric in metrics.items()),
    )


def _aggregate_active_hours(orders: DataFrame) -> DataFrame:
    """Aggregate volume and mean log latency per city and active hour. This is the only scan of ``orders``."""
    log_latency = F.log1p(F.when(fractional_latency() >= 0, fractional_latency()))
    return materialize(
        filter_not_null(orders, "city", "ingest_ts")
        .groupBy("city", time_bucket("ingest_ts", HOUR).alias("hour_no"))
        .agg(
            F.count("*").alias("order_count"),
            F.count(log_latency).alias("timed_orders"),
            F.avg(log_latency).alias("slowness"),
            F.var_samp(log_latency).alias("slowness_variance"),
        )
    )


def _get_observed_period(
    active_hours: DataFrame, least_traffic: float
) -> tuple[int | None, int | None]:
    """Return the first and last hour of the days reaching ``least_traffic`` times the order-weighted median daily volume."""
    daily_stats = active_hours.groupBy(_hour_to_day(F.col("hour_no"))).agg(
        F.sum("order_count").alias("orders"),
        F.min("hour_no").alias("first"),
        F.max("hour_no").alias("last"),
    )
    median_volume = daily_stats.agg(
        F.percentile("orders", 0.5, F.col("orders"))
    ).scalar()
    return tuple(
        daily_stats.filter(F.col("orders") >= least_traffic * median_volume)
        .agg(F.min("first"), F.max("last"))
        .first()
    )


def _score_hours(active_hours: DataFrame) -> DataFrame:
    """Score each hour of a city's active days, from its first order to its last, against the hour-of-day baseline."""
    hour_no = F.col("hour_no")
    city_window = Window.partitionBy("city")
    day_start = _hour_to_day(hour_no) * _HOURS_PER_DAY
    first_hour = F.min(hour_no).over(city_window)
    last_hour = F.max(hour_no).over(city_window)
    bounds = (
        F.greatest(day_start, first_hour),
        F.least(day_start + _HOURS_PER_DAY - 1, last_hour),
    )
    active_days = (
        active_hours.select("city", *bounds).toDF("city", "first", "last").distinct()
    )
    hours = active_days.select(
        "city", F.explode(F.sequence("first", "last")).alias("hour_no")
    )
    hours = hours.join(active_hours, ["city", "hour_no"], "left").fillna(
        {"order_count": 0}
    )
    hours = hours.withColumns(
        {
            "hour_of_day": F.pmod(hour_no, F.lit(_HOURS_PER_DAY)),
            "volume": _anscombe_transform(F.col("order_count")),
            "deviation": F.sqrt(F.avg("slowness_variance").over(city_window)),
        }
    )
    baseline_window = Window.partitionBy("city", "hour_of_day")
    for metric, min_spread in (
        ("volume", F.lit(1.0)),
        ("slowness", F.try_divide("deviation", F.sqrt("timed_orders"))),
    ):
        residual = F.col(metric) - F.col(f"usual_{metric}")
        hours = (
            hours.withColumn(f"usual_{metric}", F.median(metric).over(baseline_window))
            .withColumn(
                "typical_departure", F.median(F.abs(residual)).over(baseline_window)
            )
            .withColumn(
                f"{metric}_spread",
                F.greatest(_MAD_TO_STDDEV * F.col("typical_departure"), min_spread),
            )
            .withColumn(f"{metric}_score", F.try_divide(residual, f"{metric}_spread"))
        )
    return hours.withColumns(
        {
            "usual": F.median("order_count").over(baseline_window),
            "days": F.count("*").over(baseline_window),
        }
    )


def _detect_traffic_gaps(
    active_hours: DataFrame, scored_hours: DataFrame, last_hour: Column
) -> DataFrame:
    """Find gaps of consecutive hours without orders and score each against its total baseline volume."""
    next_active_hour = F.coalesce(
        F.lead("hour_no").over(Window.partitionBy("city").orderBy("hour_no")), last_hour
    )
    gaps = active_hours.select(
        "city", F.col("hour_no").alias("after"), (next_active_hour - 1).alias("until")
    ).filter("until > after")
    baselines = scored_hours.select(
        "city", "hour_of_day", "usual", "volume_spread"
    ).distinct()
    occurrences = _hour_to_day(F.col("until") - F.col("hour_of_day")) - _hour_to_day(
        F.col("after") - F.col("hour_of_day")
    )
    return (
        gaps.join(baselines, "city")
        .filter(occurrences > 0)
        .groupBy(
            "city",
            (F.col("after") + 1).alias("hour_no"),
            (F.col("until") - F.col("after")).alias("hours"),
        )
        .agg(
            F.sum(occurrences * F.col("usual")).alias("usual"),
            F.avg("volume_spread").alias("spread"),
        )
        .withColumn("order_count", F.lit(0).cast("long"))
        .withColumn(
            "volume_score",
            (_anscombe_transform(F.lit(0)) - _anscombe_transform(F.col("usual")))
            / F.col("spread"),
        )
    )


def _hour_to_day(hour_no: Column) -> Column:
    return floor_div(hour_no, _HOURS_PER_DAY)


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts a standard deviation of about 1."""
    return 2 * F.sqrt(count + 3 / 8)
