"""Exact percentiles per group, without sorting or buffering a whole group in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lateflow.functions.measures import nearest_rank
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize

# A band (histogram bucket) spans about a million integers: roughly a second, for values in microseconds.
_BAND_BITS = 20


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer ``value``, grouped by ``keys`` (null keys included).

    The result has the keys, ``size`` (the group's non-null value count), a column for each of
    ``percentiles``, and for each condition in ``counts`` the number of those values whose row satisfies it.

    The first pass builds a histogram to find the buckets that contain the target ranks. The second
    counts each distinct value in those buckets only. Both use partial aggregation before the shuffle.
    """
    counts = counts or {}
    bucketed_df = df.filter(value.isNotNull()).select(
        *keys,
        value.alias("_value"),
        F.shiftright(value, _BAND_BITS).alias("_band"),
        *(condition.alias(name) for name, condition in counts.items()),
    )
    ranks = {
        name: nearest_rank(percentile, F.col("size"))
        for name, percentile in percentiles.items()
    }
    total_cols = ["size", *counts]

    group_window = Window.partitionBy(*keys)
    count_below = F.col("_below")
    bucket_size = F.col("_in_band")
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(
            F.count("*").alias("_in_band"),
            *(F.count_if(name).alias(name) for name in counts),
        )
        .withColumns(
            {
                "_below": F.sum(bucket_size).over(group_window.orderBy("_band"))
                - bucket_size,
                "size": F.sum(bucket_size).over(group_window),
                **{name: F.sum(name).over(group_window) for name in counts},
            }
        )
        .filter(
            reduce(
                operator.or_,
                (
                    rank.between(count_below + 1, count_below + bucket_size)
                    for rank in ranks.values()
                ),
            )
        )
        .drop("_in_band")
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    return (
        lookup_join(
            bucketed_df.drop(*counts),
            materialize(target_buckets_df),
            [*keys, "_band"],
            "inner",
        )
        .groupBy(*keys, *total_cols, "_band", "_below", "_value")
        .agg(F.count("*").alias("_copies"))
        .withColumn("_position", count_below + F.sum("_copies").over(bucket_window))
        .groupBy(*keys, *total_cols)
        .agg(
            *(
                F.min(F.when(F.col("_position") >= rank, F.col("_value"))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
