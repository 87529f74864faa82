"""Joins that keep partitions balanced when the join keys are skewed.

Adaptive query execution does not split a skewed join whose other side is an aggregate on the join
key, which is the common case here. Hot keys are therefore detected and salted explicitly.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lateflow.sources.scratch import materialize
from lateflow.sources.sizes import get_broadcast_threshold, fits_broadcast, measure_size

HOT_KEY_ROWS_SETTING = "spark.lateflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLE_ROWS_PER_HOT_KEY = 50
# Any key beyond this limit accounts for less than 1/2000 of all rows.
_MAX_HOT_KEYS = 2_000
_MIN_SALT_BUCKETS = 256

# A Bloom filter bucket stores its id and one long per hash function.
# The false positive rate is 0.3% at 16 keys per bucket and over 50% at 128.
_BLOOM_HASH_COUNT = 4
_BYTES_PER_BUCKET = 8 * (1 + _BLOOM_HASH_COUNT)
_KEYS_PER_BUCKET, _MOST_KEYS_PER_BUCKET = 16, 128


def hot_values(rows: DataFrame, value: Column) -> list:
    """Return the most frequent values among those with too many rows for one task.

    Frequencies are estimated from a small sample, and ``value`` is evaluated on that sample only. Hot values
    only affect the join strategy, so a false positive or negative costs time but never changes a result.
    """
    hot_key_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / hot_key_threshold)
    top_rows = (
        rows.sample(fraction, seed=0)
        .groupBy(value.alias("value"))
        .count()
        .filter(F.col("count") >= hot_key_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return [row.value for row in top_rows]


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str | Column]
) -> Column | None:
    """Return a predicate that matches rows with a hot key (which may be null), or None if no key is hot."""
    key_hash = F.xxhash64(*keys)
    hot_hashes = hot_values(rows, key_hash)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    return _join(left, right, keys, how, null_keys=True)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` with one row per key, using null-safe equality.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled: the rows
    of each hot key are salted across many tasks and its lookup row is replicated to all of them.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return _salted_join(rows, lookup, keys, how)


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join DataFrames that may both be skewed, salting each hot key on the side where it is hot."""
    if fits_broadcast(right):
        return null_safe_join(left, F.broadcast(right), keys)
    is_hot = build_hot_key_predicate(right, keys)
    if is_hot is None:
        return _salted_join(left, right, keys, "inner")
    non_hot_df = _salted_join(
        left.filter(~is_hot), right.filter(~is_hot), keys, "inner"
    )
    return non_hot_df.unionByName(
        _salted_join(right.filter(is_hot), left.filter(is_hot), keys, "inner")
    )


def sparse_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    may_match: Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join like :func:`lookup_join`, for a ``lookup`` that has no null keys and matches few rows.

    If the lookup is too large to broadcast, rows that cannot match bypass the shuffle. They are identified by
    broadcasting its keys or a Bloom filter of them or, if neither fits, by failing ``may_match``.
    If the lookup is an aggregate, pass its input as ``source`` to measure that instead and avoid a shuffle.
    """
    source = lookup if source is None else source
    broadcast_threshold = get_broadcast_threshold(rows.sparkSession)
    count, size_bytes = measure_size(source)
    if size_bytes <= broadcast_threshold:
        return null_safe_join(rows, F.broadcast(lookup), [key], "left")
    if fits_broadcast(keys := source.select(key)):
        candidates_df, unmatched_df = (
            null_safe_join(rows, F.broadcast(keys), [key], how)
            for how in ("left_semi", "left_anti")
        )
    elif bloom_filter := _build_bloom_filter(keys, count):
        candidates_df = bloom_filter(rows, "left_semi")
        unmatched_df = bloom_filter(rows, "left_anti")
    elif may_match is not None:
        candidates_df = rows.filter(may_match)
        unmatched_df = rows.filter(~may_match)
    else:
        return _salted_join(rows, lookup, [key], "left", null_keys=False)
    joined_df = _salted_join(candidates_df, lookup, [key], "left", null_keys=False)
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, *, exact: bool = True
) -> DataFrame:
    """Keep rows whose string ``key`` matches a non-null key in ``keys_df``. Used to prune a table for a batch.

    The keys are broadcast if their measured size fits, either as is or after deduplication. Otherwise this
    is a shuffled semi-join, before which a Bloom filter or Spark's runtime filter drops most rows.
    Callers that go on to join on the key can pass ``exact=False`` to skip that shuffle for a few false positives.
    """

    def broadcast_semi_join(keys: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(keys.toDF("_wanted")),
            F.col(key) == F.col("_wanted"),
            "left_semi",
        )

    non_null_keys = keys_df.select(key).filter(F.col(key).isNotNull())
    count, size_bytes = measure_size(non_null_keys)
    if size_bytes <= get_broadcast_threshold(rows.sparkSession):
        return broadcast_semi_join(non_null_keys)
    bloom_filter = _build_bloom_filter(non_null_keys, count)
    candidates_df = bloom_filter(rows, "left_semi") if bloom_filter else rows
    if bloom_filter and not exact:
        return candidates_df
    if fits_broadcast(keys := non_null_keys.distinct()):
        return broadcast_semi_join(keys)
    # Spark only builds a runtime filter from a plain scan with a comparison, so add one that is always true.
    return _salted_join(
        candidates_df, materialize(keys).filter(F.col(key) >= ""), [key], "left_semi"
    )


def _build_bloom_filter(
    keys: DataFrame, count: int
) -> Callable[[DataFrame, str], DataFrame] | None:
    """Return a function that semi or anti joins to a broadcast Bloom filter of ``count`` non-null keys.

    Returns None if even the filter is too large to broadcast. Each key sets a few bits in its bucket, which
    takes about two bytes per key. There are no false negatives and few false positives. Unlike Spark's
    runtime filter, this can also return the unmatched rows, which an outer join has to keep.
    """
    max_buckets = get_broadcast_threshold(keys.sparkSession) // _BYTES_PER_BUCKET
    if count >= max_buckets * _MOST_KEYS_PER_BUCKET:
        return None
    (key_field,) = keys.schema
    key_hash = F.xxhash64(F.col(key_field.name).cast(key_field.dataType))
    bucket = F.shiftrightunsigned(key_hash, 6 * _BLOOM_HASH_COUNT) % min(
        count // _KEYS_PER_BUCKET + 1, max_buckets
    )
    bit_masks = {
        f"_marks_{n}": F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_six_bits(key_hash, n)
        )
        for n in range(_BLOOM_HASH_COUNT)
    }
    bloom_df = keys.groupBy(bucket.alias("_bucket")).agg(
        *(F.bit_or(mask).alias(name) for name, mask in bit_masks.items())
    )
    bit_checks = (F.col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items())
    might_contain = reduce(
        operator.and_,
        bit_checks,
        (bucket == F.col("_bucket")) & F.col(key_field.name).isNotNull(),
    )
    return lambda rows, how: rows.join(F.broadcast(bloom_df), might_contain, how)


def _extract_six_bits(number: Column, group_index: int) -> Column:
    return F.shiftrightunsigned(number, 6 * group_index).bitwiseAND(63).cast("int")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_keys: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = ((F.col(key), F.col(alias)) for key, alias in right_aliases.items())
    join_condition = reduce(
        operator.and_,
        (lhs.eqNullSafe(rhs) if null_keys else lhs == rhs for lhs, rhs in key_pairs),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_keys: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting any hot keys.

    If a lookup that is already grouped by the keys has no null keys, ``null_keys=False`` can avoid reshuffling it.
    """
    is_hot = build_hot_key_predicate(rows, keys)
    if is_hot is None:
        return _join(rows, lookup, keys, how, null_keys)
    num_salts = max(
        _MIN_SALT_BUCKETS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Salt by input partition id: it spreads even identical rows and is stable across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = null_safe_join(
        rows.withColumn("_salt", row_salt),
        lookup.withColumn("_salt", lookup_salts),
        [*keys, "_salt"],
        how,
    )
    return salted_df.drop("_salt")
