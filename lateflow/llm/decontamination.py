"""Detect exact and edited copies of benchmark items in training documents, using seeding and local alignment.

1. One scan extracts the passages around the n-grams that a document shares with any item.
2. Passages are joined to items on rare n-grams. Benchmark template phrases are not used as seeds, and
   phrases that are common in the corpus count only if several occur together.
3. Smith-Waterman alignment scores each pair, allowing for substitutions, insertions and deletions.

Texts are compared as terms, so case and punctuation are ignored. Only passages are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lateflow.llm.arrays import (
    RollingHasher,
    to_list_array,
    get_row_bounds,
    isin_sorted,
    mark_run_starts,
    prefix_sums,
    sliding_windows,
)
from lateflow.llm.documents import (
    KEY,
    select_with_key,
    filter_by_keys,
    original_id,
    text_or_empty,
)
from lateflow.llm.words import hash_terms, iter_text_blocks
from lateflow.operators.skew import lookup_join
from lateflow.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_PASSAGE_KEY = (*KEY, "offset")
_SCORE_SHIFT = 32


@dataclass(frozen=True)
class MatchingRules:
    """Thresholds for aligning a passage with an item and for accepting it as a match.

    An n-gram of ``seed_terms`` terms is a seed unless it occurs in more than ``template_items`` distinct
    items; an item with no such seeds falls back to its least frequent n-grams. One shared seed triggers an
    alignment if it is rare: found in at most ``rare_share`` of the documents, or in only one. Otherwise
    the pair must share ``common_seeds`` seeds, or all of the item's seeds.

    A match must reach ``min_score`` of the item's maximum score, or the score of ``enough_terms`` matching terms.
    """

    seed_terms: int = 4
    template_items: int = 20
    rare_share: float = 0.001
    common_seeds: int = 2
    min_score: float = 0.5
    enough_terms: int = 13


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    matching_rules: MatchingRules = MatchingRules(),
    seeds_per_scan: int = 8_000_000,
) -> DataFrame:
    """Return one row per matching document and item, where ``items`` has the columns ``(item_id, text)``.

    Each row has ``doc_id``, ``item_id``, the best match's ``score`` from 0 to 1 (verbatim), and its
    ``start`` and exclusive ``end`` as term offsets in the document. Null texts and items shorter than
    a seed never match. Duplicate rows count once, extra columns are ignored, and the result is empty if
    either input is. Seeds are broadcast at 8 bytes each; a benchmark with more than ``seeds_per_scan``
    seeds is split by item across several scans, with the same result.
    """
    leaks = _detect_leaks(docs, items, matching_rules, seeds_per_scan)
    return leaks.select(
        original_id().alias("doc_id"), "item_id", "score", "start", "end"
    )


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    matching_rules: MatchingRules = MatchingRules(),
    seeds_per_scan: int = 8_000_000,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks`, leaving the rest unchanged."""
    leaked_keys = (
        _detect_leaks(docs, items, matching_rules, seeds_per_scan)
        .select(*KEY)
        .distinct()
    )
    return filter_by_keys(docs, materialize(leaked_keys), "left_anti")


def smith_waterman(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and exclusive end in ``passage``.

    Each cell packs the score into its high bits and the start into its low bits. The gap penalty is
    linear, so each row can be computed from the previous one with a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_costs = (-GAP * initial_row) << _SCORE_SHIFT
    row = initial_row
    best = (0, 0, 0)
    for term in item:
        cells = np.maximum(initial_row, row + (GAP << _SCORE_SHIFT))
        diagonal = row[:-1] + np.where(
            passage == term, MATCH << _SCORE_SHIFT, MISMATCH << _SCORE_SHIFT
        )
        np.maximum(cells[1:], diagonal, out=cells[1:])
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _SCORE_SHIFT)
        if score > best[0]:
            best = score, start, end
    return best


def _detect_leaks(
    docs: DataFrame, items: DataFrame, rules: MatchingRules, seeds_per_scan: int
) -> DataFrame:
    # Key items by text hash so that duplicate texts are searched for only once.
    keyed_items = items.select(
        "item_id",
        F.xxhash64(text_or_empty()).alias("item"),
        text_or_empty().alias("text"),
    )
    parsed_items = materialize(
        keyed_items.select("item", "text")
        .distinct()
        .mapInArrow(
            partial(_parse_items, rules.seed_terms),
            "item long, item_terms array<long>, grams array<long>",
        )
    )
    seeds = materialize(_build_seeds(parsed_items, rules))
    passages, doc_count = _find_candidate_passages(
        docs, seeds, rules.seed_terms, seeds_per_scan
    )
    pairs = _find_candidate_pairs(
        passages, seeds, rules, max(1.0, rules.rare_share * doc_count)
    )

    spans = pairs.join(passages.drop("hits"), ["scan", *_PASSAGE_KEY]).select(
        *KEY,
        "item",
        (F.col("offset") + F.col("low")).alias("offset"),
        F.slice("terms", F.col("low") + 1, F.col("high") - F.col("low")).alias("terms"),
    )
    align_udf = F.arrow_udf(
        _align, "points long, start long, end long"
    ).asNondeterministic()
    aligned = lookup_join(
        spans, parsed_items.select("item", "item_terms"), ["item"], "inner"
    ).select(
        *KEY,
        "item",
        "offset",
        F.size("item_terms").alias("length"),
        align_udf("terms", "item_terms").alias("best"),
    )
    min_points = MATCH * F.least(
        rules.min_score * F.col("length"), F.lit(rules.enough_terms)
    )
    match = F.struct(
        (F.col("best.points") / (MATCH * F.col("length"))).alias("score"),
        *(
            (F.col("offset") + F.col("best")[field]).alias(field)
            for field in ("start", "end")
        ),
    )
    best_matches = (
        aligned.filter(F.col("best.points") >= min_points)
        .groupBy(*KEY, "item")
        .agg(F.max(match).alias("copy"))
    )
    leaks = materialize(best_matches.select(*KEY, "item", "copy.*"))
    return lookup_join(leaks, keyed_items.drop("text").distinct(), ["item"], "inner")


def _build_seeds(parsed_items: DataFrame, rules: MatchingRules) -> DataFrame:
    """Return one row per ``seed`` and ``item``, with the item's ``length`` and seed count."""
    length = F.size("item_terms").alias("length")
    ngrams = parsed_items.select(
        "item", length, F.explode(F.array_distinct("grams")).alias("seed")
    )
    item_window = Window.partitionBy("item")
    return (
        lookup_join(
            ngrams,
            ngrams.groupBy("seed").agg(F.count("*").alias("holders")),
            ["seed"],
            "inner",
        )
        .withColumn(
            "allowed",
            F.greatest(F.min("holders").over(item_window), F.lit(rules.template_items)),
        )
        .filter(F.col("holders") <= F.col("allowed"))
        .select(
            "seed", "item", "length", F.count("*").over(item_window).alias("item_seeds")
        )
    )


def _find_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_terms: int, seeds_per_scan: int
) -> tuple[DataFrame, int]:
    """Return the passages around all seed hits in the documents, and the document count."""
    seed_count, max_item_length = seeds.agg(F.count("*"), F.max("length")).first()
    scan_count = max(1, math.ceil(seed_count / seeds_per_scan))
    scan_results = []
    for scan in range(scan_count):
        scan_seeds = (
            seeds.filter(F.pmod("item", F.lit(scan_count)) == scan)
            .select("seed")
            .toArrow()["seed"]
            .to_numpy()
        )
        broadcast_seeds = docs.sparkSession.sparkContext.broadcast(
            np.unique(scan_seeds)
        )
        observation = Observation()
        passages = (
            select_with_key(docs)
            .observe(observation, F.count("*").alias("documents"))
            .mapInArrow(
                partial(
                    _extract_passages,
                    broadcast_seeds,
                    seed_terms,
                    _max_alignment_span(max_item_length or 0),
                ),
                "doc long, variant long, offset long, terms array<long>, hits array<struct<at: long, seed: long>>",
            )
        )
        scan_results.append(
            materialize(
                passages.withColumns({"scan": F.lit(scan), "scans": F.lit(scan_count)})
            )
        )
        broadcast_seeds.unpersist()
    return reduce(DataFrame.unionByName, scan_results), observation.get["documents"]


def _find_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, rules: MatchingRules, max_rare_docs: float
) -> DataFrame:
    """Return the passage-item pairs to align, with the ``low`` and ``high`` bounds of a possible match."""
    hits = passages.select("scan", "scans", *_PASSAGE_KEY, F.inline("hits"))
    seed_rarity = hits.groupBy("seed").agg(
        (F.count_distinct(*KEY) <= max_rare_docs).alias("is_rare")
    )
    shared_seeds = lookup_join(
        hits, materialize(seeds.join(seed_rarity, "seed")), ["seed"], "inner"
    )
    return (
        shared_seeds.filter(F.pmod("item", "scans") == F.col("scan"))
        .groupBy("scan", *_PASSAGE_KEY, "item", "length", "item_seeds")
        .agg(
            F.bool_or("is_rare").alias("has_rare_seed"),
            F.count("*").alias("shared_seeds"),
            F.greatest(
                F.min("at") - _max_alignment_span(F.col("length")), F.lit(0)
            ).alias("low"),
            (F.max("at") + _max_alignment_span(F.col("length"))).alias("high"),
        )
        .filter(
            F.col("has_rare_seed")
            | (
                F.col("shared_seeds")
                >= F.least("item_seeds", F.lit(rules.common_seeds))
            )
        )
    )


def _max_alignment_span(item_length):
    """Return the maximum span, in terms, of a positive-scoring alignment; beyond it, gaps cancel out all matches."""
    return item_length * (1 + MATCH // -GAP)


def _hash_ngrams(
    terms: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, flat start index and hash of each n-gram."""
    rows, starts = sliding_windows(get_row_bounds(terms), width)
    return (
        rows,
        starts,
        RollingHasher(terms.values.to_numpy().view(np.uint64))
        .hash(starts, width)
        .view(np.int64),
    )


def _parse_items(
    seed_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        terms = hash_terms(block["text"])
        rows, _, ngrams = _hash_ngrams(terms, seed_terms)
        item_ngrams = to_list_array(
            ngrams, prefix_sums(np.bincount(rows, minlength=len(block)))
        )
        yield pa.record_batch(
            {"item": block["item"], "item_terms": terms, "grams": item_ngrams}
        )


def _extract_passages(
    wanted: Broadcast, seed_terms: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the passages around seed hits, merging overlaps so their total size never exceeds the text's."""
    for block in iter_text_blocks(batches):
        terms = hash_terms(block["text"])
        rows, starts, ngrams = _hash_ngrams(terms, seed_terms)
        if not len(hits := np.flatnonzero(isin_sorted(ngrams, wanted.value))):
            continue
        rows, starts, ngrams, row_offsets = (
            rows[hits],
            starts[hits],
            ngrams[hits],
            get_row_bounds(terms),
        )
        is_first_hit = mark_run_starts(rows) | (np.diff(starts, prepend=0) > 2 * reach)
        hit_offsets, rows = (
            np.append(np.flatnonzero(is_first_hit), len(hits)),
            rows[is_first_hit],
        )
        span_starts = np.maximum(starts[is_first_hit] - reach, row_offsets[rows])
        span_ends = np.minimum(
            starts[hit_offsets[1:] - 1] + reach, row_offsets[rows + 1]
        )
        span_terms = pa.concat_arrays(
            [terms.values[start:end] for start, end in zip(span_starts, span_ends)]
        )
        hit_structs = pa.StructArray.from_arrays(
            [starts - np.repeat(span_starts, np.diff(hit_offsets)), ngrams],
            ["at", "seed"],
        )
        yield pa.record_batch(
            {
                **{name: block[name].take(rows) for name in KEY},
                "offset": span_starts - row_offsets[rows],
                "terms": to_list_array(
                    span_terms, prefix_sums(span_ends - span_starts)
                ),
                "hits": to_list_array(hit_structs, hit_offsets),
            }
        )


def _align(passages: pa.Array, items: pa.Array) -> pa.Array:
    pairs = zip(
        passages.to_numpy(zero_copy_only=False), items.to_numpy(zero_copy_only=False)
    )
    alignments = np.array([smith_waterman(*pair) for pair in pairs], np.int64).reshape(
        -1, 3
    )
    return pa.StructArray.from_arrays(list(alignments.T), ["points", "start", "end"])
