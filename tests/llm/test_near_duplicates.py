"""Groups match the connected components of an all-pairs fingerprint comparison, regardless of partitioning."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ambula.llm.near_duplicates import first_of_each_group, group_near_duplicates
from ambula.llm.pigeonhole import (
    allocate_thresholds,
    fit_partition_plan,
    choose_partition_count,
    spanning_links,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, table


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, links):
    component_ids = {node: node for node in nodes}
    while unmerged := [
        (src, dst) for src, dst in links if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def near_duplicate_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (src, dst)
        for (src, left), (dst, right) in pairs
        if (left ^ right).bit_count() <= max_distance
    ]


def make_fingerprints_df(spark, fingerprints):
    signed_rows = [(node, value - (value >> 63 << 64)) for node, value in fingerprints]
    return table(spark, signed_rows, node=pa.int64(), fingerprint=pa.int64())


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).lognormal(0, 2, (200, 3, 6)).cumsum(axis=2)
    feasible = [
        allocation
        for allocation in itertools.product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]

    for row_costs, chosen in zip(costs, allocate_thresholds(costs, 4)):
        assert tuple(chosen) == min(
            feasible,
            key=lambda allocation: row_costs[range(3), np.add(allocation, 1)].sum(),
        )


@pytest.mark.parametrize("n_prints", [10**exponent for exponent in (0, 3, 7, 8, 9, 11)])
def test_partition_count_bounds_expected_collisions_per_probe(n_prints):
    assert n_prints / 2 ** (64 // choose_partition_count(n_prints)) < 25


@pytest.mark.background
def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * (node % 2)
        for node in range(4_000)
    ]

    plan = fit_partition_plan(make_fingerprints_df(spark, enumerate(values)), 3, 4)

    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    thresholds = plan.thresholds(
        np.array([[value >> bit & 1 for bit in range(64)] for value in values[:50]])
    )
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 0).all()


@pytest.mark.background
@pytest.mark.parametrize(
    "distance, partitions, share_rows",
    [(3, 3, 1_024), (3, 2, 8), (5, 4, 20), (0, 3, 1_024)],
)
def test_spanning_links_yield_same_components_as_all_pairs(
    spark, distance, partitions, share_rows
):
    rng = random.Random(partitions)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    while len(values) < 700:
        base_value = values[2] if len(values) % 2 else rng.choice(values)
        values.append(
            base_value
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    fingerprints = list(enumerate(rng.sample(sorted(set(values)), len(set(values)))))
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)

    links = spanning_links(
        make_fingerprints_df(session, fingerprints), distance, partitions, share_rows
    ).collect()

    assert connected_components(
        range(len(fingerprints)), links
    ) == connected_components(
        range(len(fingerprints)), near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.background
def test_document_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [prose(rng, 600) for _ in range(12)] + [
        "One",
        "one  TWO",
        "one\ttwo",
        "one two three",
    ]
    for _ in range(80):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    rows = [
        *zip(rng.sample(range(1, 1_000), len(texts)), texts),
        *make_edge_case_rows(rng),
    ]
    rows += [(None, texts[0]), (8_000, texts[1]), (8_000, texts[2])]
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    component_ids = connected_components(
        [doc_id for doc_id, _ in rows_with_id], near_duplicate_pairs(rows_with_id, 3)
    )
    component_by_fingerprint = {
        value: component_ids[doc_id] for doc_id, value in rows_with_id
    }
    docs_df = make_documents_df(spark, rows)

    groups_df = group_near_duplicates(docs_df)

    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups_df.collect()
    )
    assert actual == Counter(
        (doc_id, value, component_by_fingerprint.get(value))
        for doc_id, value in fingerprints
    )
    deduplicated = [
        (row.doc_id, row.text)
        for row in first_of_each_group(docs_df, groups_df).collect()
    ]
    assert Counter(deduplicated) == Counter(
        {row for row in rows if row[0] == component_ids.get(row[0])}
    )


@pytest.mark.background
def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
