"""Build the word-level suffix tree of a corpus as many subtrees that each fit in a task's memory.

As in ERA (Mansour et al., VLDB 2011), the tree is partitioned by variable-length prefixes: a hot prefix, one
shared by too many suffixes, is extended a word at a time until it is rare enough. The subtrees under these
prefixes are assigned to groups of roughly equal size, and each task builds one group's subtrees top-down.

Only nodes up to a given depth are needed, so suffixes are not shuffled as text. Each has one edge label
for each of three depths: a hash of its words up to that depth. The last label has 64 bits and is only
compared within one node, so two different paths collide with a probability of about 2^-64.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lateflow.llm.arrays import (
    RollingHasher,
    get_row_bounds,
    isin_sorted,
    mark_run_starts,
    mix64,
    sliding_windows,
)
from lateflow.llm.documents import VARIANT_BITS
from lateflow.llm.words import hash_words, split_words, iter_text_blocks, utf8_bytes
from lateflow.sources.scratch import materialize

# Labels of the edges that end at 25%, 50% and 100% of the depth.
_PATH_DTYPE = np.dtype([("upper", "<u4"), ("middle", "<u2"), ("lower", "<u8")])
_DEPTH_SHARES = (0.25, 0.5, 1)
_KEY_DTYPE = np.dtype([("doc", "<i8"), ("variant", "<i4")])
_PAYLOAD_DTYPES = {"keys": _KEY_DTYPE, "starts": np.dtype("<i4"), "paths": _PATH_DTYPE}

_SAMPLES_PER_GROUP = 512
_MIN_PREFIXES_PER_GROUP = 32
_MIN_SUFFIXES_PER_TASK = 100_000
_MAX_HOT_PREFIXES = 4_000_000
# Above this limit, a task builds several groups sequentially.
_MAX_TASKS = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Suffixes(NamedTuple):
    """Suffixes stored as parallel arrays of document keys, start offsets in words, and edge labels."""

    keys: np.ndarray
    starts: np.ndarray
    paths: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(*(column.take(indices) for column in self))


@dataclass(frozen=True)
class PrefixPartition:
    """Maps each suffix to the group that builds its subtree. Affects load balancing only, never the result."""

    depth: int
    groups: int
    shortest: int
    crowded: np.ndarray

    def assign(
        self, hasher: RollingHasher, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the indices of the suffixes whose prefix is still hot at full depth."""
        prefixes = np.empty(len(starts), np.uint64)
        hot_indices = np.arange(len(starts))
        for length in range(self.shortest, self.depth + 1):
            prefixes[hot_indices] = extended_prefixes = hasher.hash(
                starts[hot_indices], length
            )
            hot_indices = hot_indices[isin_sorted(extended_prefixes, self.crowded)]
        # Use the high bits to choose the group, because the low bits may be used as an edge label.
        return ((prefixes >> np.uint64(32)) % np.uint64(self.groups)).astype(
            np.int64
        ), hot_indices


def find_repeated_suffixes(
    keyed_docs: DataFrame,
    depth: int,
    suffixes_per_group: int,
    passes: int,
    sources: bool = False,
) -> DataFrame:
    """Return the document key and ``start`` of each suffix that shares its first ``depth`` words with an earlier one.

    These are all but the earliest leaf under each internal node at ``depth`` or deeper. A leaf may be
    listed twice. The groups are built in up to ``passes`` passes, each with its own scan and shuffle.

    With ``sources``, each leaf also has the key and start of an earlier leaf of its node (``source_doc`` etc.).
    A leaf's earliest source either is the node's earliest leaf or has that leaf as its own earliest source.
    """
    if min(depth, suffixes_per_group, passes) < 1:
        raise ValueError(
            "the words of a repeat, group_suffixes and passes must be at least 1"
        )
    schema = "doc long, variant long, start int"
    schema += (
        ", source_doc long, source_variant long, source_start int" if sources else ""
    )
    spark = keyed_docs.sparkSession
    partition = partition_by_prefix(keyed_docs, depth, suffixes_per_group)
    passes = min(
        passes, math.ceil(partition.groups / spark.sparkContext.defaultParallelism)
    )
    num_tasks = min(math.ceil(partition.groups / passes), _MAX_TASKS)
    results = []
    for turn in range(passes):
        packed_suffixes = keyed_docs.mapInArrow(
            partial(_partition_suffixes, partition, turn, passes),
            "group int, keys binary, starts binary, paths binary",
        )
        groups = packed_suffixes.repartitionById(num_tasks, "group").groupBy("group")
        with _eager_shuffle_cleanup(spark):
            results.append(
                materialize(
                    groups.applyInArrow(
                        lambda group: _build_group_subtree(group, sources), schema
                    )
                )
            )
    return reduce(DataFrame.unionByName, results)


def partition_by_prefix(
    keyed_docs: DataFrame,
    depth: int,
    suffixes_per_group: int,
    max_hot_prefixes: int = _MAX_HOT_PREFIXES,
) -> PrefixPartition:
    """Build a prefix partitioning by sampling suffixes across the corpus to find the hot prefixes.

    At most ``max_hot_prefixes`` are collected. If there are more, the minimum prefix length is raised so
    that the shortest hot prefixes are no longer needed.
    """
    stride = max(1, suffixes_per_group // _SAMPLES_PER_GROUP)
    min_samples = max(2, suffixes_per_group // _MIN_PREFIXES_PER_GROUP // stride)
    hot_prefixes = materialize(
        keyed_docs.mapInArrow(
            partial(_sample_prefixes, depth, stride), "length int, prefix long"
        )
        .groupBy("length", "prefix")
        .agg(F.count("*").alias("probes"))
        .filter((F.col("probes") >= min_samples) | (F.col("length") == 0))
    )
    levels = (
        hot_prefixes.groupBy("length")
        .agg(F.count("*").alias("prefixes"), F.sum("probes").alias("probes"))
        .collect()
    )
    estimated_suffixes = stride * sum(
        level.probes for level in levels if level.length == 0
    )
    min_length = next(
        length
        for length in range(1, depth + 2)
        if sum(level.prefixes for level in levels if level.length >= length)
        <= max_hot_prefixes
    )
    prefixes = (
        hot_prefixes.filter(F.col("length") >= min_length)
        .select("prefix")
        .toArrow()["prefix"]
        .to_numpy()
    )
    parallelism = min(
        keyed_docs.sparkSession.sparkContext.defaultParallelism,
        estimated_suffixes // _MIN_SUFFIXES_PER_TASK,
    )
    num_groups = max(1, parallelism, math.ceil(estimated_suffixes / suffixes_per_group))
    return PrefixPartition(
        depth, num_groups, min(min_length, depth), np.sort(prefixes.view(np.uint64))
    )


def find_deepest_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree of ``paths``; return the suffix indices under the deepest internal nodes and their node ids.

    At each depth, a node's suffixes are sorted into its children. A child with one suffix is a
    leaf and is not expanded. The result is sorted by node, and nodes are numbered from 0.
    """
    indices = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for edge in _PATH_DTYPE.names:
        children = (nodes.view(np.uint64) << np.uint64(32)) + paths[edge][indices]
        order = children.argsort()
        is_first = mark_run_starts(children[order])
        is_internal = ~(is_first & np.roll(is_first, -1))
        indices = indices[order[is_internal]]
        nodes = np.cumsum(is_first[is_internal]) - 1
    return indices, nodes


def _find_later_occurrences(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the later suffixes under each deepest node and, for each, its node's earliest suffix."""
    indices, nodes = find_deepest_nodes(suffixes.paths)
    node_starts = np.flatnonzero(mark_run_starts(nodes))
    doc_ids = suffixes.keys["doc"][indices]
    positions = (
        suffixes.starts[indices].astype(np.int64) << VARIANT_BITS
        | suffixes.keys["variant"][indices]
    )
    in_first_doc = doc_ids == np.minimum.reduceat(doc_ids, node_starts)[nodes]
    positions = np.where(in_first_doc, positions, np.iinfo(np.int64).max)
    is_later = positions != np.minimum.reduceat(positions, node_starts)[nodes]
    earliest = indices[~is_later][mark_run_starts(nodes[~is_later])]
    return indices[is_later], earliest[nodes[is_later]]


def _sample_prefixes(
    depth: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Randomly sample one in ``stride`` suffixes and yield their prefix hashes, including the empty prefix.

    Sampling at a fixed interval would miss periodic text.
    """
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        _, starts = sliding_windows(get_row_bounds(words), depth)
        rng = np.random.default_rng(abs(block["doc"][0].as_py()))
        starts = rng.choice(
            starts, rng.binomial(len(starts), 1 / stride), replace=False
        )
        hasher = RollingHasher(
            hash_words(words.values.take((starts[:, None] + np.arange(depth)).ravel()))
        )
        lengths = np.tile(np.arange(depth + 1, dtype=np.int32), len(starts))
        prefixes = hasher.hash(
            np.repeat(np.arange(len(starts)) * depth, depth + 1), lengths
        )
        yield pa.record_batch({"length": lengths, "prefix": prefixes.view(np.int64)})


def _partition_suffixes(
    partition: PrefixPartition,
    turn: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes of the groups built in pass ``turn``, packed into one row per text block and group."""
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        bounds, hasher = get_row_bounds(words), RollingHasher(hash_words(words.values))
        rows, starts = sliding_windows(bounds, partition.depth)
        keys = np.asarray(
            np.rec.fromarrays(
                [block[name].to_numpy() for name in _KEY_DTYPE.names], _KEY_DTYPE
            )
        )

        def build_suffixes(indices: np.ndarray) -> Suffixes:
            suffix_rows = rows[indices]
            suffix_starts = starts[indices]
            paths = np.empty(len(indices), _PATH_DTYPE)
            for edge, fraction in zip(_PATH_DTYPE.names, _DEPTH_SHARES):
                paths[edge] = hasher.hash(
                    suffix_starts, math.ceil(fraction * partition.depth)
                )
            return Suffixes(
                keys.take(suffix_rows),
                (suffix_starts - bounds[suffix_rows]).astype(_PAYLOAD_DTYPES["starts"]),
                paths,
            )

        # No prefix can separate copies of the same passage, so salt the group of hot suffixes per block.
        # Only the earliest copy in each block is also sent to the passage's unsalted group.
        groups, hot_indices = partition.assign(hasher, starts)
        earliest = np.delete(
            hot_indices, _find_later_occurrences(build_suffixes(hot_indices))[0]
        )
        indices, groups = np.append(np.arange(len(starts)), earliest), np.append(
            groups, groups[earliest]
        )
        salt = int(mix64(block["doc"].to_numpy()[:1])[0]) % partition.groups
        groups[hot_indices] = (groups[hot_indices] + salt) % partition.groups

        pass_indices = np.flatnonzero(groups % passes == turn)
        if len(pass_indices):
            groups = (groups[pass_indices] // passes).astype(
                np.min_scalar_type(partition.groups)
            )
            order = groups.argsort(kind="stable")
            yield _pack_suffix_groups(
                groups[order], build_suffixes(indices[pass_indices]).take(order)
            )


def _pack_suffix_groups(groups: np.ndarray, suffixes: Suffixes) -> pa.RecordBatch:
    """Pack each run of equal ``groups`` into one row of binary slices of the suffix arrays, with no per-row work."""
    bounds = np.append(np.flatnonzero(mark_run_starts(groups)), len(groups))

    def to_binary_slices(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(bounds * values.itemsize),
            pa.py_buffer(values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
            pa.binary()
        )

    return pa.record_batch(
        [groups[bounds[:-1]].astype(np.int32), *map(to_binary_slices, suffixes)],
        ["group", *_PAYLOAD_DTYPES],
    )


def _build_group_subtree(packed_suffixes: pa.Table, sources: bool) -> pa.Table:
    suffixes = Suffixes(
        *(
            utf8_bytes(packed_suffixes[name].combine_chunks())[0].view(dtype)
            for name, dtype in _PAYLOAD_DTYPES.items()
        )
    )
    later, earliest = _find_later_occurrences(suffixes)
    order = later.argsort()

    def build_position_columns(
        indices: np.ndarray, prefix: str = ""
    ) -> dict[str, np.ndarray]:
        keys = suffixes.keys.take(indices[order])
        starts = suffixes.starts.take(indices[order])
        return {
            **{prefix + name: keys[name].astype(np.int64) for name in _KEY_DTYPE.names},
            prefix + "start": starts,
        }

    return pa.table(
        build_position_columns(later)
        | (build_position_columns(earliest, "source_") if sources else {})
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
