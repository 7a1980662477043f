"""Compute longest previous factors from a suffix array (Crochemore and Ilie, Information Processing Letters 2008)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """For each suffix of ``data`` at ``starts``, return its longest common prefix (LCP) length with any earlier one.

    Only the first ``max_length`` bytes are compared, and every suffix must be at least that long. The best match is
    one of the two nearest earlier suffixes in suffix array order: the previous or the next smaller position.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(max_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.intp)
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(starts) - 1, max_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[:, :max_length])
    lcp = mismatches.argmax(axis=1)
    positions = starts[suffix_array]

    previous_lcp = _lcp_with_previous_smaller(positions, lcp)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1])[::-1]
    factors = np.empty(len(starts), np.int64)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the minimum of ``lcp`` between each entry and its previous smaller position, or 0 if there is none.

    Entries whose immediate predecessor is not smaller search backwards by binary lifting over a sparse table.
    """
    result = np.append(0, lcp).astype(np.int32)
    unresolved = np.flatnonzero((positions[:-1] > positions[1:]) & (lcp > 0)) + 1
    # Sparse table: level j holds the minimum position and minimum LCP of the 2**j entries ending at each index.
    levels = [
        (
            positions.astype(np.int32 if positions.max() < 1 << 31 else np.int64),
            result.copy(),
        )
    ]
    while (width := 1 << len(levels) - 1) < len(positions):
        levels.append(
            tuple(
                np.append(row[:width], np.minimum(row[width:], row[:-width]))
                for row in levels[-1]
            )
        )

    query_positions = levels[0][0][unresolved]
    min_lcp = result[unresolved]
    cursors = unresolved - 1
    for level, (range_min_position, range_min_lcp) in reversed(list(enumerate(levels))):
        to_advance = np.flatnonzero(range_min_position[cursors] > query_positions)
        min_lcp[to_advance] = np.minimum(
            min_lcp[to_advance], range_min_lcp[cursors[to_advance]]
        )
        cursors[to_advance] = np.maximum(cursors[to_advance] - (1 << level), 0)
    result[unresolved] = min_lcp
    return result
