"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments, and loss tokens (tokens that contribute to the loss).
Sequences are filled one at a time with the dot-product heuristic (Panigrahy et al., "Heuristics for
Vector Bin Packing", 2011): among the pieces that still fit, pick the one whose demand has the largest dot
product with the remaining capacity. A sequence low on loss budget thus favours long prompts with short answers.

Each task packs its own partition using a bounded pool of pieces. No shuffle is needed, and retrying a
task on the same rows produces the same sequences.

All packing operators return one row per piece, with the schema :data:`PIECE_COLUMNS`. ``ids`` holds
little-endian unsigned 32-bit token ids. ``loss_mask`` holds one byte (0 or 1) per token, or is null if
every token contributes to the loss.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lateflow.llm.arrays import get_row_bounds
from lateflow.llm.documents import text_or_empty
from lateflow.llm.tokenizing import Encoder, broadcast_encoder
from lateflow.llm.words import map_blocks, iter_text_blocks

PIECE_COLUMNS = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "sequence_id",
            "offset",
            "example_id",
            "example_tokens",
            "start",
            "length",
        )
    ]
    + [("loss_tokens", pa.int64()), ("ids", pa.binary()), ("loss_mask", pa.binary())]
)

_ID_BYTES = 4
_SEQUENCE_BITS_PER_TASK = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


class _Piece(NamedTuple):
    example_id: int | None
    example_tokens: int
    start: int
    length: int
    loss_tokens: int
    ids: bytes
    loss_mask: bytes | None


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Pack tokenized rows of ``example_id``, ``ids`` and ``loss_mask``; other columns are ignored.

    An example is split only where it exceeds a limit on its own. Null or empty ``ids`` produce no pieces.
    Tokens past the end of the mask are excluded from the loss. Duplicate rows and rows with a null
    ``example_id`` are packed like any other. A larger ``pool_size`` reduces padding but takes longer.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return _pack(rows, limits, pool_size)

    input_df = examples.select(
        F.col("example_id").cast("long"), "ids", F.col("loss_mask").cast("binary")
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(PIECE_COLUMNS))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize and pack rows of ``doc_id`` and ``text`` in one pass, following the rules of :func:`pack_examples`.

    ``eos_id`` is appended to each text, so a null or empty text yields only that token. All tokens
    contribute to the loss.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc_id, ids, None)
            for block in iter_text_blocks(batches)
            for doc_id, ids in zip(
                block["doc_id"].to_pylist(),
                _encode(get_encoder(), block["text"], eos_id),
            )
        )
        return _pack(rows, limits, pool_size)

    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(PIECE_COLUMNS))


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_example: int = 256,
) -> DataFrame:
    """Build instruction examples for :func:`pack_examples` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn ends with ``eos_id``, and only turns from ``loss_roles`` contribute to the loss. A new example
    starts every ``turns_per_example`` turn numbers, so no task has to collect an unbounded conversation.
    Turns are deduplicated, null turn numbers sort first, and ties are broken by token ids.
    """
    get_encoder = broadcast_encoder(turns.sparkSession, tokenizer_file)

    @F.arrow_udf("binary")
    def tokenize_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(
            lambda block: pa.array(_encode(get_encoder(), block, eos_id), pa.binary()),
            texts,
        )

    def concat_turns(get_bytes):
        return F.aggregate(
            "turns", F.lit(b""), lambda acc, turn: F.concat(acc, get_bytes(turn))
        )

    def build_loss_mask(turn):
        return F.unhex(
            F.repeat(
                F.when(turn.bears_loss, "01").otherwise("00"),
                F.length(turn.ids) / _ID_BYTES,
            )
        )

    turn_struct = F.struct(
        "turn",
        tokenize_udf(text_or_empty()).alias("ids"),
        F.col("role").isin(*loss_roles).alias("bears_loss"),
    )
    part_index = F.floor(F.coalesce("turn", F.lit(0)) / turns_per_example)
    return (
        turns.select(
            F.col("conv_id").alias("example_id"),
            part_index.alias("part"),
            turn_struct.alias("turn"),
        )
        .groupBy("example_id", "part")
        .agg(F.sort_array(F.array_distinct(F.collect_list("turn"))).alias("turns"))
        .sortWithinPartitions("example_id", "part")
        .select(
            "example_id",
            concat_turns(lambda turn: turn.ids).alias("ids"),
            concat_turns(build_loss_mask).alias("loss_mask"),
        )
    )


def fill_sequences(
    demands: np.ndarray, capacity: np.ndarray, max_deferred: int = 0
) -> Iterator[list[int]]:
    """Yield the ``demands`` column indices packed into each sequence, until at most ``max_deferred`` pieces remain.

    Demand and remaining capacity are normalised by ``capacity``, and each dimension is weighted by its
    total demand across all pieces. Ties go to the first piece.
    """
    normalised_demands = demands / capacity[:, None]
    weights = normalised_demands.sum(axis=1) / capacity.astype(float) ** 2
    is_pending = np.ones(demands.shape[1], bool)
    while len(candidates := np.flatnonzero(is_pending)) > max_deferred:
        remaining_capacity = capacity.copy()
        selected = []
        sizes = demands.take(candidates, axis=1)
        while len(candidates):
            best = int(((weights * remaining_capacity) @ sizes).argmax())
            selected.append(int(candidates[best]))
            remaining_capacity -= sizes[:, best]
            fits = (sizes <= remaining_capacity[:, None]).all(axis=0)
            fits[best] = False
            candidates = candidates[fits]
            sizes = sizes.compress(fits, axis=1)
        is_pending[selected] = False
        yield selected


def _encode(encoder: Encoder, texts: pa.Array, eos_id: int) -> list[bytes]:
    ids = encoder.encode(texts)
    flat_ids = ids.flatten().to_numpy().astype("<u4", copy=False)
    bounds = get_row_bounds(ids).tolist()
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
    return [
        flat_ids[start:stop].tobytes() + eos_bytes
        for start, stop in zip(bounds, bounds[1:])
    ]


def _split_example(
    example_id: int | None,
    ids: bytes | None,
    mask: bytes | None,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    num_tokens = len(ids or b"") // _ID_BYTES
    if mask is not None:
        mask = mask[:num_tokens].ljust(num_tokens, b"\0")
    start = 0
    while start < num_tokens:
        if mask is None:
            length = loss_tokens = min(
                num_tokens - start, limits.tokens, limits.loss_tokens
            )
        else:
            cumulative_loss_tokens = np.cumsum(
                np.frombuffer(mask[start : start + limits.tokens], np.uint8) > 0
            )
            length = int(
                np.searchsorted(
                    cumulative_loss_tokens, limits.loss_tokens, side="right"
                )
            )
            loss_tokens = int(cumulative_loss_tokens[length - 1])
        stop = start + length
        piece_ids = ids[start * _ID_BYTES : stop * _ID_BYTES]
        yield _Piece(
            example_id,
            num_tokens,
            start,
            length,
            loss_tokens,
            piece_ids,
            mask and mask[start:stop],
        )
        start = stop


def _pack(
    examples: Iterable[tuple], limits: SequenceLimits, pool_size: int
) -> Iterator[pa.RecordBatch]:
    pieces = (
        piece for example in examples for piece in _split_example(*example, limits)
    )
    sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK)
    capacity = np.array(astuple(limits), float)
    pool: list[_Piece] = []
    while pool := [*pool, *islice(pieces, pool_size - len(pool))]:
        # The last pieces in a pool pack poorly, so defer them to the next pool unless the input is exhausted.
        max_deferred = pool_size // 4 if len(pool) == pool_size else 0
        demands = np.array(
            [(piece.length, 1, piece.loss_tokens) for piece in pool], float
        ).T.copy()
        pending, rows = dict(enumerate(pool)), []
        for selected, sequence_id in zip(
            fill_sequences(demands, capacity, max_deferred), sequence_ids
        ):
            offset = 0
            for piece in map(pending.pop, selected):
                rows.append((sequence_id, offset, *piece))
                offset += piece.length
        pool = list(pending.values())
        yield pa.record_batch(list(map(list, zip(*rows))), schema=PIECE_COLUMNS)
