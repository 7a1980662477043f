"""Hamming distance self-join of 64-bit fingerprints using the general pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into ``m`` partitions, with thresholds of at least -1 that sum to ``max_distance - m + 1``. Any pair
within the distance is then within the threshold of at least one partition. Correlated bits are grouped, so a
fingerprint tends to be common in some partitions and rare in others. Thresholds are chosen per fingerprint by dynamic
programming over estimated candidate counts. The values within them are then probed and the candidates verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ambula.llm.arrays import changes, lengths_to_offsets, concat_ranges, slice_by_cost
from ambula.llm.tasks import Batches, coalesce_batches, sum_over_partitions
from ambula.operators.joins import lookup_join
from ambula.scratch import materialize

# Maximum width of a bit group. Each group has its own histogram.
_HISTOGRAM_BITS = 12

# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 50
_ROWS_PER_BATCH = 1 << 19
_KEYED_SCHEMA = "key bigint, node bigint, fingerprint bigint"


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    rows_per_salt: int = 1_024,
) -> DataFrame:
    """Return ``node`` to ``lower`` edges with the same connected components as all pairs within ``max_distance``.

    Each task reduces its verified links to a spanning forest, so a dense cluster never emits all of its pairs.

    Args:
        fingerprints: a materialized table of distinct ``fingerprint`` values, each with a unique ``node``.
        n_partitions: number of bit partitions, from 2 to 16. Defaults to :func:`choose_partition_count` for the table.
            Affects performance only, not the result.
        rows_per_salt: skewed keys are salted into groups of about this many fingerprints, each probed separately.
    """
    if n_partitions not in (None, *range(2, 17)) or not 0 <= max_distance < 64:
        raise ValueError(
            "There must be 2 to 16 partitions, and the distance must be from 0 to 63."
        )
    plan = fit_partition_plan(fingerprints, max_distance, n_partitions)
    fingerprints = fingerprints.select("node", "fingerprint")
    entries = fingerprints.mapInArrow(plan.entries, _KEYED_SCHEMA)
    probes = fingerprints.mapInArrow(plan.probes, _KEYED_SCHEMA)
    skewed_keys = (
        entries.groupBy("key")
        .agg(expr(f"int(ceil(count(*) / {rows_per_salt})) AS shares"))
        .filter("shares > 1")
    )
    skewed_keys = materialize(skewed_keys)
    n_salts = "coalesce(shares, 1)"
    entry_salt = f"int(pmod(xxhash64(node), {n_salts}))"
    all_salts = f"explode(sequence(0, {n_salts} - 1))"
    salted_entries = lookup_join(entries, skewed_keys, "key").selectExpr(
        *entries.columns, f"{entry_salt} AS share", "false AS is_probe"
    )
    salted_probes = lookup_join(probes, skewed_keys, "key").selectExpr(
        *probes.columns, f"{all_salts} AS share", "true AS is_probe"
    )
    # The sort is a total order, so a retried task builds the same forests as the attempt whose output was lost.
    shuffled = salted_entries.unionByName(salted_probes).repartition("key", "share")
    shuffled = shuffled.sortWithinPartitions("key", "share", "is_probe", "fingerprint")

    def build_forests(batches: Batches) -> Batches:
        return map(
            _spanning_forest,
            coalesce_batches(
                _verify_candidates(batches, max_distance), 16 * _ROWS_PER_BATCH
            ),
        )

    return shuffled.mapInArrow(build_forests, "node bigint, lower bigint")


def choose_partition_count(n_fingerprints: int) -> int:
    """Return a partition count giving each about ``log2(n_fingerprints)`` bits, so probes hit few false positives.

    The target width is at least 21 bits, because near-duplicates skew the values of narrower partitions, and at most 32.
    """
    return max(round(64 / max(log2(n_fingerprints), 21)), 2)


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each row's minimum-cost thresholds. ``costs[row, partition, t + 1]`` is the cost of threshold ``t``."""
    n_rows, n_partitions, _ = costs.shape
    # min_costs[:, budget] is the minimum cost of the partitions so far when their (threshold + 1) values sum to budget.
    min_costs, choices = costs[:, 0], [
        np.tile(np.arange(max_distance + 2), (n_rows, 1))
    ]
    for partition in range(1, n_partitions):
        split_costs = [
            min_costs[:, budget::-1] + costs[:, partition, : budget + 1]
            for budget in range(max_distance + 2)
        ]
        choices.append(np.column_stack([cost.argmin(axis=1) for cost in split_costs]))
        min_costs = np.column_stack([cost.min(axis=1) for cost in split_costs])

    thresholds = np.empty((n_rows, n_partitions), np.int64)
    remaining = np.full(n_rows, max_distance + 1)
    for partition in reversed(range(n_partitions)):
        budget = choices[partition][np.arange(n_rows), remaining]
        thresholds[:, partition], remaining = budget - 1, remaining - budget
    return thresholds


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()[:, None] >> np.arange(64) & 1


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_bit_groups(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, -(-len(partition) // _HISTOGRAM_BITS))


def _bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``max_flips`` of ``width`` bits."""
    bit_subsets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets])


@dataclass(frozen=True)
class BitPartitionPlan:
    """Bit partitions and the statistics that tasks need to estimate candidate counts.

    Attributes:
        shares: one table per bit group of each partition, where ``[value, d]`` is the fraction of all fingerprints at
            Hamming distance ``d`` from ``value``.
    """

    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]
    n_prints: int
    distance: int

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return each fingerprint's thresholds. The estimates assume that a partition's bit groups are independent."""
        n_distances = self.distance + 1
        costs = np.zeros((len(bits), len(self.partitions), n_distances + 1))
        for partition_id, (partition, tables) in enumerate(
            zip(self.partitions, self.shares)
        ):
            distance_pmf = np.tile(np.arange(n_distances) == 0, (len(bits), 1))
            for group, table in zip(_split_bit_groups(partition), tables):
                group_pmf = table[_pack_bits(bits, group)]
                distance_pmf = np.column_stack(
                    [
                        (distance_pmf[:, d::-1] * group_pmf[:, : d + 1]).sum(1)
                        for d in range(n_distances)
                    ]
                )
            n_probes = np.cumsum([comb(len(partition), d) for d in range(n_distances)])
            costs[:, partition_id, 1:] = (
                self.n_prints * distance_pmf.cumsum(axis=1) + _PROBE_COST * n_probes
            )
        return allocate_thresholds(costs, self.distance)

    def entries(self, batches: Batches) -> Batches:
        """Yield index entries: each fingerprint keyed by its value in each partition."""
        for batch in batches:
            bits = _unpack_bits(batch)
            for partition_id, partition in enumerate(self.partitions):
                yield batch.add_column(
                    0, "key", pa.array(partition_id << 32 | _pack_bits(bits, partition))
                )

    def probes(self, batches: Batches) -> Batches:
        """Yield probes: each fingerprint keyed by every value within its thresholds."""
        for batch in batches:
            bits = _unpack_bits(batch)
            for partition_id, (partition, thresholds) in enumerate(
                zip(self.partitions, self.thresholds(bits).T)
            ):
                keys = partition_id << 32 | _pack_bits(bits, partition)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    rows = np.flatnonzero(thresholds == threshold)
                    masks = _bit_flip_masks(len(partition), threshold)
                    for part in slice_by_cost(
                        np.full(len(rows), len(masks)), _ROWS_PER_BATCH
                    ):
                        probe_keys = pa.array((keys[rows[part], None] ^ masks).ravel())
                        yield batch.take(rows[part].repeat(len(masks))).add_column(
                            0, "key", probe_keys
                        )


def fit_partition_plan(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
) -> BitPartitionPlan:
    """Partition the bits by their correlation across all fingerprints, then build a histogram for each bit group."""
    fingerprints = fingerprints.select("fingerprint")

    def compute_moments(batches: Batches) -> np.ndarray:
        matrices = (
            np.column_stack([_unpack_bits(batch), np.ones(len(batch))])
            for batch in batches
        )
        return sum((bits.T @ bits for bits in matrices), np.zeros((65, 65)))

    sums = sum_over_partitions(fingerprints, compute_moments, 65 * 65).reshape(65, 65)
    n_fingerprints = max(int(sums[-1, -1]), 1)
    means = sums[-1, :-1] / n_fingerprints
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlations = (
        sums[:-1, :-1] / n_fingerprints - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    affinity = np.abs(correlations) * (1 - np.eye(64))
    partitions = _correlated_partitions(
        affinity, n_partitions or choose_partition_count(n_fingerprints)
    )

    groups = [
        group for partition in partitions for group in _split_bit_groups(partition)
    ]
    offsets = lengths_to_offsets([1 << len(group) for group in groups])

    def compute_histograms(batches: Batches) -> np.ndarray:
        counts = np.zeros(offsets[-1])
        for bits in map(_unpack_bits, batches):
            for group, offset in zip(groups, offsets):
                counts += np.bincount(
                    offset + _pack_bits(bits, group), minlength=len(counts)
                )
        return counts

    histograms = iter(
        np.split(
            sum_over_partitions(fingerprints, compute_histograms, int(offsets[-1]))
            / n_fingerprints,
            offsets[1:-1],
        )
    )
    distance_tables = [
        [
            _histogram_by_distance(next(histograms), max_distance)
            for _ in _split_bit_groups(partition)
        ]
        for partition in partitions
    ]
    return BitPartitionPlan(partitions, distance_tables, n_fingerprints, max_distance)


def _correlated_partitions(affinity: np.ndarray, n_partitions: int) -> list[np.ndarray]:
    """Seed each partition with the most correlated unassigned bit, then greedily add the bit most correlated with it."""
    unassigned, partitions = list(range(64)), []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        selected: list[int] = []
        while len(selected) < size:
            selected.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def _histogram_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Return, for each value, the histogram mass at each Hamming distance from it."""
    table = np.zeros((len(histogram), max_distance + 1))
    table[:, 0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        table[:, 1:] += table[np.arange(len(histogram)) ^ 1 << bit, :-1]
    return table


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[pa.RecordBatch]:
    """Yield the candidate links that are within ``max_distance``.

    Rows must be sorted by key and salt, with index entries before probes. Only entries carry over between batches.
    """
    carryover = None
    for batch in filter(len, batches):
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        keys, nodes, fingerprints, salts, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        is_group_start = changes(keys, salts)
        group_ids = np.cumsum(is_group_start) - 1
        carryover = batch.filter((group_ids == group_ids[-1]) & ~is_probe)
        probes = np.flatnonzero(is_probe)
        starts = np.flatnonzero(is_group_start)[group_ids[probes]]
        sizes = np.bincount(group_ids, ~is_probe).astype(int)[group_ids[probes]]
        for part in slice_by_cost(sizes, _ROWS_PER_BATCH):
            left = probes[part].repeat(sizes[part])
            right = concat_ranges(starts[part], sizes[part])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            left = nodes[left[is_match]]
            right = nodes[right[is_match]]
            yield pa.record_batch(
                {"node": left[right < left], "lower": right[right < left]}
            )


def _spanning_forest(links: pa.RecordBatch) -> pa.RecordBatch:
    """Return edges from each non-root node to its root, the lowest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate(links.columns), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "lower": nodes[roots[non_roots]]})
