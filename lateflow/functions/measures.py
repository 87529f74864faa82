"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lateflow.functions.times import floor_div

MEASURE_COLUMNS = ("total_revenue", "order_count", "late_order_count")


def order_measures() -> list[Column]:
    """Return total revenue (null if there are no amounts), the row count and the count flagged late by the producer."""
    return [
        F.sum("amount").alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.count_if("is_late").alias("late_order_count"),
    ]


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nearest_rank(percentile: int, count: Column) -> Column:
    """Return the 1-based nearest rank of ``percentile`` among ``count`` sorted values."""
    return floor_div(count * percentile + 99, 100)
