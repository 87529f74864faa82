"""Connected components for graphs of any size and topology."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize


def connected_components(edges: DataFrame, max_local_edges: int = 100_000) -> DataFrame:
    """Return each ``node`` in the ``(left, right)`` edges with a ``label``: its component's representative node.

    Uses randomised contraction (Bögeholz et al., ICDE 2020): each step merges every node into its
    lowest-ranked neighbour under a new pseudo-random order. A step shrinks even a long chain by a constant
    fraction, and its result is materialized to shared storage. Once at most ``max_local_edges`` edges
    remain, a single task resolves them.
    """
    mappings = []
    for step in count():
        mappings.append(materialize(_choose_representatives(edges, step)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.count() <= max_local_edges:
            break
    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node long, label long"
    )
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, materialize(labels.toDF("label", "final")), ["label"]
        )
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of sets in place. Before and after, ``roots`` maps each element to its set's smallest member."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    def rank(node: str):
        return F.xxhash64(F.lit(step), node)

    lower_ranked = F.when(rank("left") < rank("right"), F.col("left")).otherwise(
        F.col("right")
    )
    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"), lower_ranked.alias("first")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first", rank("first")).alias("label")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = lookup_join(
            edges, representatives.toDF(side, f"{side}_leader"), [side], "inner"
        )
    endpoints = ("left_leader", "right_leader")
    contracted = edges.select(
        F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
    )
    return contracted.filter(F.col("left") != F.col("right")).distinct()


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["left"], batch["right"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
