"""Array helpers for the work inside a task. Rows of unequal length are flat values plus row bounds."""

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C13
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def prefix_sums(values: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sums of the first 0, 1, ... and all values. Of row lengths, these are the row bounds."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One Arrow list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def get_row_bounds(lists: pa.ListArray) -> np.ndarray:
    """The row bounds of ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def get_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each flat value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sliding_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the flat start of every run of ``width`` values that lies within one row."""
    window_bounds = prefix_sums(np.maximum(np.diff(bounds) - width + 1, 0))
    rows = get_row_indices(window_bounds)
    return rows, np.arange(len(rows)) + (bounds - window_bounds)[rows]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def isin_sorted(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Whether each value occurs in ``sorted_set``."""
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    return sorted_set.take(np.searchsorted(sorted_set, values), mode="clip") == values


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values after which every bit depends on all others (the SplitMix64 finaliser)."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class RollingHasher:
    """Hashes any run of a symbol sequence in constant time. Equal runs get equal hashes wherever they stand."""

    def __init__(self, symbols: np.ndarray):
        self._sums = prefix_sums(_powers(_BASE, len(symbols)) * symbols, np.uint64)
        self._to_origin = _powers(_INVERSE_BASE, len(symbols))

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._to_origin[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
