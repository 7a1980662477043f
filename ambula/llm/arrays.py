"""Small numpy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches of these lengths begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cover all rows. Each costs at most ``budget`` beyond its first row."""
    cuts = np.flatnonzero(changes(np.cumsum(costs, dtype=np.int64) // budget))
    return (slice(*bounds) for bounds in pairwise([*cuts.tolist(), len(costs)]))


def build_list_array(
    rows: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """A list for each of ``n_rows`` rows, from values and the ascending numbers of their rows."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Columns of equal length as one column of structs."""
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers with the finaliser of SplitMix64 (Steele et al., OOPSLA 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial hashes of any stretches of up to ``capacity`` bytes, each in constant time from prefix sums."""

    def __init__(self, capacity: int) -> None:
        self._powers = np.cumprod(np.full(capacity + 1, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(capacity + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hash of ``data[start:end]`` for each start and end."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=sums[1:])
        return (sums[ends] - sums[starts]) * self._inverses[: len(sums)][starts]
