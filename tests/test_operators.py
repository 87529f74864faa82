"""Tests comparing operators for large and skewed data with plain Python reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lateflow.operators.asof import join_next_event
from lateflow.operators.ranks import exact_percentiles
from lateflow.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from lateflow.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    skew_join,
    build_hot_key_predicate,
    lookup_join,
    prefilter_by_keys,
    sparse_lookup_join,
)
from lateflow.sources import scratch
from lateflow.sources.sizes import get_broadcast_threshold, fits_broadcast
from tests.builders import DAY, make_dataframe, session_settings
from tests.comparing import to_sorted_tuples


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_dict_lookup(spark, either_size, how):
    keys = ["hot"] * 40 + [None] * 10 + ["a", "b", "unknown"]
    values = {"hot": 1, None: 2, "a": 3, "b": None, "unused": 5}
    df = make_dataframe(
        spark, ({"key": key} for key in keys), "key string"
    ).repartition(4)
    lookup_df = make_dataframe(
        spark,
        ({"key": k, "value": v} for k, v in values.items()),
        "key string, value int",
    )
    expected = [
        (key, values.get(key)) for key in keys if how == "left" or key in values
    ]
    assert sorted(
        to_sorted_tuples(lookup_join(df, lookup_df, ["key"], how)), key=repr
    ) == sorted(expected, key=repr)


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    row_count = 90_000
    df = spark.range(row_count, numPartitions=64).select(
        F.expr("if(id % 3 = 0, -1, id)").alias("key")
    )
    lookup_df = spark.range(-1, row_count).select(F.col("id").alias("key"))
    settings = {
        HOT_KEY_ROWS_SETTING: "5000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        assert to_sorted_tuples(
            df.filter(build_hot_key_predicate(df, ["key"])).distinct()
        ) == [(-1,)]
        joined_df = lookup_join(df, lookup_df, ["key"], "inner")
        partition_sizes = [
            size
            for size, in to_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < row_count / 8


def test_prefilter_keeps_all_matches_and_drops_most_unmatched_rows(spark, either_size):
    df, keys_df = (
        spark.range(0, 20_000, step).select(F.col("id").cast("string"))
        for step in (1, 100)
    )
    filtered_df = prefilter_by_keys(df, keys_df, "id")
    assert keys_df.subtract(filtered_df).count() == 0 and filtered_df.count() < 300


@pytest.mark.parametrize(
    "limit", ["10MB", "2k", "-1"], ids=["whole_lookup", "keys_only", "nothing"]
)
def test_sparse_lookup_join_matches_dict_lookup_at_any_broadcast_threshold(
    spark, limit
):
    keys = [None] * 10 + ["0"] * 300 + [str(n) for n in range(600)]
    values = {str(n): n for n in range(0, 1_000, 10)}
    df = make_dataframe(
        spark, ({"key": key} for key in keys), "key string"
    ).repartition(4)
    lookup_df = make_dataframe(
        spark,
        ({"key": k, "value": v} for k, v in values.items()),
        "key string, value int, note string",
    )
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": limit, HOT_KEY_ROWS_SETTING: "100"},
    ):
        actual = to_sorted_tuples(sparse_lookup_join(df, lookup_df, "key"))
    assert sorted(actual, key=repr) == sorted(
        ((key, values.get(key), None) for key in keys), key=repr
    )


def test_most_unmatched_rows_skip_shuffle_when_keys_exceed_broadcast_threshold(spark):
    join_key = F.when(F.col("id") % 7 > 0, F.sha1(F.col("id").cast("string"))).alias(
        "key"
    )
    df = spark.range(20_000, numPartitions=1).select("id", join_key)
    lookup_df = (
        spark.range(0, 20_000, 10).select(join_key, F.col("id").alias("value")).dropna()
    )
    matching_ids = {n for n in range(0, 20_000, 10) if n % 7}
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        joined_rows = (
            sparse_lookup_join(df, lookup_df, "key")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        exact_ids, approx_ids = (
            {
                row.id
                for row in prefilter_by_keys(
                    df, lookup_df, "key", exact=exact
                ).collect()
            }
            for exact in (True, False)
        )
    assert sorted((row.id, row.value) for row in joined_rows) == [
        (n, n if n in matching_ids else None) for n in range(20_000)
    ]
    assert (
        exact_ids == matching_ids <= approx_ids
        and len(approx_ids) < len(matching_ids) + 200
    )
    join_partitions = {row.task for row in joined_rows if row.value is not None}
    assert (
        sum(row.task in join_partitions for row in joined_rows)
        < len(matching_ids) + 200
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("700", 700), ("700b", 700), ("2k", 2048), ("3GB", 3 << 30)],
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, size):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_fits_broadcast_uses_uncompressed_size_not_file_size(spark):
    compressible_df = scratch.materialize(
        spark.range(20_000).selectExpr("array(struct(repeat('x', 1000))) AS nested")
    )
    assert not fits_broadcast(compressible_df) and fits_broadcast(
        compressible_df.limit(5000)
    )


def test_skew_join_returns_all_pairs_with_hot_keys_on_either_side(spark, either_size):
    left_keys = ["l"] * 20 + ["both"] * 9 + ["r", "one", "only"]
    right_keys = ["r"] * 20 + ["both"] * 9 + ["l", "l", "one"]
    input_dfs = (
        make_dataframe(
            spark,
            ({"k": key, name: n} for n, key in enumerate(keys)),
            f"k string, {name} int",
        )
        for name, keys in [("a", left_keys), ("b", right_keys)]
    )
    expected = [
        (a, b)
        for a, left_key in enumerate(left_keys)
        for b, right_key in enumerate(right_keys)
        if left_key == right_key
    ]
    assert (
        to_sorted_tuples(
            skew_join(*(df.repartition(3) for df in input_dfs), ["k"]), "a", "b"
        )
        == expected
    )


def test_exact_percentiles_match_nearest_rank_reference(spark, either_size):
    rng, groups = random.Random(3), defaultdict(list)
    for _ in range(600):
        value = rng.choice(
            [None, 7, 7, -(2**20), 2**20 - 1, 2**20, rng.randrange(-(10**7), 10**7)]
        )
        groups[rng.choice([None, "hot", "hot", "hot", "other"])].append(value)
    groups |= {"single": [5], "all null": [None]}
    df = make_dataframe(
        spark,
        ({"k": k, "v": v} for k, values in groups.items() for v in values),
        "k string, v long",
    )

    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = exact_percentiles(
        df, ["k"], F.col("v"), percentiles, {"positive": F.col("v") > 0}
    )
    sorted_groups = {
        key: sorted(value for value in values if value is not None)
        for key, values in groups.items()
    }
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(result_df, "k", "size", "positive", *percentiles)
    } == {
        key: (
            len(vs),
            sum(v > 0 for v in vs),
            *(vs[math.ceil(p * len(vs) / 100) - 1] for p in percentiles.values()),
        )
        for key, vs in sorted_groups.items()
        if vs
    }


@pytest.mark.parametrize("slice_length", [None, 1, 7])
def test_running_aggregates_are_independent_of_slice_length(spark, slice_length):
    values = random.Random(4).choices([None, None, *range(-5, 6)], k=40)
    rows = ({"k": k, "n": n, "v": v} for k in "ab" for n, v in enumerate(values))
    df = make_dataframe(spark, rows, "k string, n int, v int")
    aggregates = {
        "most": max_before(F.col("v")),
        "least": min_after(F.col("v")),
        "total": sum_before(F.col("v")),
    }
    slice_expr = slice_length and F.floor(F.col("n") / slice_length)

    def agg_non_null(agg_func, frame: list) -> int | None:
        non_null = [value for value in frame if value is not None]
        return agg_func(non_null) if non_null else None

    assert to_sorted_tuples(
        with_running_aggregates(df, ["k"], ["n"], aggregates, slice_expr),
        "k",
        "n",
        *aggregates,
    ) == [
        (
            k,
            n,
            agg_non_null(max, values[:n]),
            agg_non_null(min, values[n + 1 :]),
            agg_non_null(sum, values[:n]),
        )
        for k in "ab"
        for n in range(40)
    ]


def test_forward_asof_join_is_inclusive_and_unbounded(spark, either_size):
    events = [DAY + timedelta(minutes=minutes) for minutes in (0, 59, 60, 61, 5_000)]
    timestamps = [
        event + timedelta(microseconds=offset)
        for event in events
        for offset in (-1, 0, 1, -(10**10))
    ]
    df = make_dataframe(spark, ({"at": ts} for ts in timestamps), "at timestamp")
    events_df = make_dataframe(
        spark, ({"next": event} for event in events), "next timestamp"
    )
    assert dict(to_sorted_tuples(join_next_event(df, "at", events_df, "next"))) == {
        ts: min((event for event in events if event >= ts), default=None)
        for ts in timestamps
    }


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(5))
    assert materialized_df.count() == 5 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
