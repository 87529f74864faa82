"""Latency metrics per order, city, day and customer, and clustering into latency regimes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.latency import (
    fractional_latency,
    latency_micros,
    is_measured_late,
    whole_second_latency,
)
from lateflow.functions.measures import nearest_rank
from lateflow.functions.times import MINUTE, to_micros, utc_date
from lateflow.operators.layout import filter_not_null
from lateflow.operators.ranks import exact_percentiles
from lateflow.operators.skew import build_hot_key_predicate
from lateflow.sources.scratch import create_small_dataframe, materialize


def compute_order_latency(orders: DataFrame) -> DataFrame:
    """Compute each order's whole-second latency, fractional latency and measured late flag."""
    return orders.select(
        "order_id",
        "event_ts",
        "ingest_ts",
        "is_late",
        whole_second_latency().alias("latency_minutes"),
        fractional_latency().alias("latency_min"),
        is_measured_late().alias("measured_late"),
    )


def compare_late_flag_to_latency(orders: DataFrame) -> DataFrame:
    """Cross-tabulate the producer's ``is_late`` flag against the measured latency category for each city."""
    latency_category = (
        F.when(latency_micros().isNull(), "unknown")
        .when(latency_micros() < 0, "negative")
        .when(is_measured_late(), "late")
        .otherwise("on_time")
    )
    counts = orders.groupBy("city", "is_late", latency_category.alias("measured")).agg(
        F.count("*").alias("order_count")
    )
    return counts.withColumn(
        "city_share",
        F.col("order_count") / F.sum("order_count").over(Window.partitionBy("city")),
    )


def daily_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and the share of orders within the watermark delay, per event date and city."""
    percentiles = {"p50_min": 50, "p95_min": 95, "p99_min": 99, "max_min": 100}
    valid_orders = filter_not_null(orders, "event_ts", "ingest_ts").withColumn(
        "event_date", utc_date("event_ts")
    )
    return exact_percentiles(
        valid_orders,
        ["event_date", "city"],
        latency_micros(),
        percentiles,
        {"within": ~is_measured_late()},
    ).select(
        "event_date",
        "city",
        F.col("size").alias("order_count"),
        *((F.col(name) / to_micros(MINUTE)).alias(name) for name in percentiles),
        (F.col("within") / F.col("size")).alias("within_share"),
    )


def estimate_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate latency quantiles per city and overall in one pass, with relative rank error at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        fractional_latency(), [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_not_null(orders, "event_ts", "ingest_ts")
        .rollup("city")
        .agg(
            F.when(F.grouping("city") == 1, "all").otherwise("city").alias("scope"),
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "scope",
            "city",
            "order_count",
            F.explode("estimates").alias("percentile", "latency_min"),
        )
        .select("scope", "city", "percentile", "order_count", "latency_min")
    )


def customer_profiles(orders: DataFrame) -> DataFrame:
    """Compute each customer's row count, distinct orders, late-flagged share, revenue, median latency and last event time.

    Regular customers need one shuffle. Hot keys, with too many orders for one task, use partial aggregation.
    """
    customer_orders = filter_not_null(orders, "customer_id")
    aggregates = [
        F.count("*").alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if("is_late").alias("late_rows"),
        F.sum("amount").alias("revenue"),
        F.max("event_ts").alias("last_event_ts"),
    ]
    is_hot_key = build_hot_key_predicate(customer_orders, ["customer_id"])
    median_index = nearest_rank(50, F.count(latency_micros())).cast("int") - 1
    profiles = (
        (customer_orders if is_hot_key is None else customer_orders.filter(~is_hot_key))
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            *aggregates,
            F.get(F.sort_array(F.collect_list(latency_micros())), median_index).alias(
                "median"
            ),
        )
    )
    if is_hot_key is not None:
        hot_key_orders = customer_orders.filter(is_hot_key)
        medians = exact_percentiles(
            hot_key_orders, ["customer_id"], latency_micros(), {"median": 50}
        ).drop("size")
        profiles = profiles.unionByName(
            hot_key_orders.groupBy("customer_id")
            .agg(*aggregates)
            .join(medians, "customer_id", "left")
        )
    return profiles.select(
        "customer_id",
        "order_rows",
        "distinct_orders",
        "late_rows",
        (F.col("late_rows") / F.col("order_rows")).alias("late_share"),
        "revenue",
        (F.col("median") / to_micros(MINUTE)).alias("median_latency_min"),
        "last_event_ts",
    )


def find_frequent_late_customers(orders: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find customers that account for at least ``min_percent`` percent of the orders flagged late.

    A frequent-items sketch yields at most ``200 / min_percent`` candidates with no false negatives.
    A second pass counts only those candidates, so memory does not grow with the number of customers.
    """
    late_orders = (
        filter_not_null(orders, "customer_id").filter("is_late").select("customer_id")
    )
    sketch = late_orders.freqItems(["customer_id"], min_percent / 200)
    candidates = sketch.select(F.explode("customer_id_freqItems").alias("candidate"))
    return (
        late_orders.join(
            F.broadcast(candidates), F.col("customer_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("customer_id"))
        .agg(F.count("*").alias("approx_late_rows"))
        .withColumn(
            "total_late_rows", F.sum("approx_late_rows").over(Window.partitionBy())
        )
        .filter(F.col("customer_id").isNotNull())
        .filter(
            F.col("approx_late_rows") * 100 >= F.col("total_late_rows") * min_percent
        )
    )


def cluster_latencies(
    orders: DataFrame,
    initial_centroid_minutes: Sequence[float] = (0.5, 3, 240),
    max_iterations: int = 10,
) -> DataFrame:
    """Cluster non-negative latencies by k-means on ``ln(1 + minutes)``, one regime per initial centroid.

    Ties go to the lower regime, and an empty cluster keeps its centroid. Equal latencies are
    pre-aggregated, and each iteration collects only one summary row per regime to the driver.
    Stops early on convergence, when no order changes regime.
    """
    latency_counts = materialize(
        filter_not_null(orders, "event_ts", "ingest_ts")
        .filter(latency_micros() >= 0)
        .groupBy(fractional_latency().alias("minutes"))
        .agg(F.count("*").alias("orders"))
    )
    log_latency = F.log1p("minutes")
    centroids = {
        regime: math.log1p(minutes)
        for regime, minutes in enumerate(initial_centroid_minutes, 1)
    }
    cluster_stats = {}
    for _ in range(max_iterations):
        clusters = latency_counts.groupBy(
            _nearest_centroid(log_latency, centroids).alias("regime")
        ).agg(
            (F.sum(log_latency * F.col("orders")) / F.sum("orders")).alias("centre"),
            F.struct(F.sum("orders"), F.min("minutes"), F.max("minutes")).alias(
                "extent"
            ),
        )
        summaries = clusters.collect()
        centroids |= {row.regime: row.centre for row in summaries}
        previous_stats, cluster_stats = cluster_stats, {
            row.regime: tuple(row.extent) for row in summaries
        }
        if cluster_stats == previous_stats:
            break
    rows = [
        (regime, math.expm1(centroid), *cluster_stats.get(regime, (0, None, None)))
        for regime, centroid in centroids.items()
    ]
    schema = "regime int, centre_min double, order_count long, least_min double, greatest_min double"
    return create_small_dataframe(orders.sparkSession, rows, schema)


def _nearest_centroid(value: Column, centroids: dict[int, float]) -> Column:
    distances = {
        regime: F.abs(value - centroid) for regime, centroid in centroids.items()
    }
    min_distance = F.least(F.lit(math.inf), *distances.values())
    return F.coalesce(
        *(
            F.when(distance == min_distance, regime)
            for regime, distance in distances.items()
        )
    )
