"""Shards are balanced with contiguous slots for any set of links, and label propagation reduces the edge cut."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ambula.llm.sharding import (
    assign_balanced_shards,
    compute_move_quotas,
    group_links,
    shard_rows,
    write_shards,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, table


def make_links_df(spark, pairs):
    return table(spark, pairs, doc_id=pa.int64(), linked_id=pa.int64())


def validate_shard_assignments(assignments_df, doc_ids, n_shards) -> dict[int, int]:
    rows = assignments_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(set(doc_ids) - {None})
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    return {row.doc_id: row.shard for row in rows}


@pytest.mark.background
def test_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    doc_ids = rng.sample(range(10_000), 120)
    pairs = [
        tuple(rng.sample(doc_ids[community::4], 2))
        for community in range(4)
        for _ in range(120)
    ]
    docs_df = make_documents_df(spark, [(doc_id, "") for doc_id in doc_ids])
    links_df = make_links_df(spark, pairs)

    def count_cut_edges(rounds):
        shard_by_id = validate_shard_assignments(
            assign_balanced_shards(docs_df, links_df, 4, rounds), doc_ids, 4
        )
        return sum(shard_by_id[src] != shard_by_id[dst] for src, dst in pairs)

    assert count_cut_edges(4) < 0.8 * count_cut_edges(0)


@pytest.mark.background
def test_duplicate_texts_are_colocated_unless_they_exceed_shard_capacity(spark):
    texts = (
        ["flood"] * 70
        + [f"copy {i % 9}" for i in range(27)]
        + [f"own {i}" for i in range(106)]
    )
    docs_df = make_documents_df(spark, enumerate(texts))

    shard_by_id = validate_shard_assignments(
        assign_balanced_shards(docs_df, group_links(docs_df, "text"), 7),
        range(len(texts)),
        7,
    )

    shards_per_text = Counter(
        text
        for text, _ in {
            (text, shard_by_id[doc_id]) for doc_id, text in enumerate(texts)
        }
    )
    assert {text for text, n_shards in shards_per_text.items() if n_shards > 1} == {
        "flood"
    }
    assert (
        Counter(shard_by_id[doc_id] for doc_id in range(70)).most_common(1)[0][1] == 29
    )


@pytest.mark.background
def test_assigns_and_writes_shards_with_edge_case_rows_and_links(spark, output):
    rows = make_edge_case_rows(random.Random(2))
    links_df = make_links_df(
        spark,
        [
            (9000, 9001),
            (9001, 9000),
            (9002, 9002),
            (9003, None),
            (None, None),
            (9004, 5),
        ],
    )
    docs_df = make_documents_df(spark, rows)

    assignments_df = assign_balanced_shards(docs_df, links_df, 3)
    write_shards(docs_df, assignments_df, output)

    shard_by_id = validate_shard_assignments(
        assignments_df, [doc_id for doc_id, _ in rows], 3
    )
    assert shard_by_id[9000] == shard_by_id[9001]
    written = Counter(
        (row.doc_id, row.text, row.shard)
        for row in spark.read.parquet(output).collect()
    )
    assert written == Counter(
        (doc_id, text, shard_by_id[doc_id])
        for doc_id, text in rows
        if doc_id is not None
    )


@pytest.mark.background
@pytest.mark.parametrize("copies", [0, 2])
def test_every_row_gets_a_slot_even_with_null_or_duplicate_ids(spark, copies):
    rows = make_edge_case_rows(random.Random(2)) * copies
    docs_df = make_documents_df(spark, rows)

    sharded = shard_rows(docs_df, "text", 3)

    assert sorted(sharded.columns) == sorted(docs_df.columns)
    sharded = sharded.collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert sorted(row.slot * 3 + row.shard for row in sharded) == list(range(len(rows)))


@pytest.mark.background
@pytest.mark.parametrize("n_docs", [0, 2])
def test_fewer_documents_than_shards(spark, n_docs):
    docs_df = make_documents_df(spark, [(doc_id, "same") for doc_id in range(n_docs)])
    validate_shard_assignments(
        assign_balanced_shards(docs_df, group_links(docs_df, "text"), 5),
        range(n_docs),
        5,
    )


def test_move_quotas_respect_shard_capacity_and_allow_cyclic_moves():
    rng = np.random.default_rng(3)
    for _ in range(200):
        requested = rng.integers(0, 50, (6, 6)) * (1 - np.eye(6, dtype=int))
        spare_capacity = rng.integers(0, 4, 6)
        quotas = compute_move_quotas(requested, spare_capacity)
        assert ((0 <= quotas) & (quotas <= requested)).all()
        assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= spare_capacity).all()
    cycle = np.array([[0, 5, 0], [0, 0, 3], [4, 0, 0]])
    assert compute_move_quotas(cycle, np.zeros(3, int)).tolist() == [
        [0, 3, 0],
        [0, 0, 3],
        [3, 0, 0],
    ]
