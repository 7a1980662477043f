"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from ambula.operators.claims import resolve_claims
from ambula.operators.components import connected_components
from ambula.operators.lifetimes import find_requests_with_live_key
from ambula.operators.ordered import (
    OrderAxis,
    integer_axis,
    with_row_numbers,
    with_running_aggregates,
)
from ambula.operators.skew import (
    KeySkew,
    detect_key_skew,
    salted_join,
    with_group_aggregates,
)
from ambula.scratch import materialize
from tests.support.tables import collect_multiset, make_df, collect_tuples

pytestmark = pytest.mark.background

MICROS_PER_HOUR = 3_600_000_000
INTERVAL_SCHEMA = "id bigint, key int, lo bigint, hi bigint"

parametrize_keys = pytest.mark.parametrize(
    "keys",
    [KeySkew(("key",), skewed) for skewed in (False, True, "key <=> 1")],
    ids=["calm", "crowded", "mixed"],
)


def intervals_overlap(left, right):
    return left[1] == right[1] and left[2] < right[3] and right[2] < left[3]


def random_intervals(seed, count=300):
    """Generate adjacent, nested, identical, zero-length and reversed intervals, and some spanning many time blocks."""
    rng = Random(seed)
    durations = [
        -2 * MICROS_PER_HOUR,
        0,
        1,
        8,
        MICROS_PER_HOUR,
        MICROS_PER_HOUR,
        MICROS_PER_HOUR,
        2 * MICROS_PER_HOUR,
        2 * MICROS_PER_HOUR,
        3 * MICROS_PER_HOUR + 1,
        2**33,
    ]
    starts = [rng.randint(-150, 150) * MICROS_PER_HOUR for _ in range(count)]
    return [
        (
            interval_id,
            rng.choice([1, 1, 2]),
            start,
            start
            + (rng.choice(durations) if interval_id % 40 else 45 * MICROS_PER_HOUR),
        )
        for interval_id, start in enumerate(starts)
    ]


def test_only_frequent_keys_are_flagged_as_skewed(spark):
    df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id END AS key"
    )

    labelled_df = detect_key_skew(df, "key").apart(
        df, lambda subset_df, keys: subset_df.withColumn("crowded", lit(keys.crowded))
    )

    assert labelled_df.count() == 90_000
    skewed_key_counts = dict(
        collect_tuples(labelled_df.filter("crowded").groupBy("key").count())
    )
    assert (skewed_key_counts.pop(-7), skewed_key_counts.pop(None)) == (30_000, 30_000)
    assert len(skewed_key_counts) < 10
    assert detect_key_skew(df.filter("key > 0"), "key").crowded is False


def test_salted_join_preserves_and_distributes_all_pairs(spark):
    keys = [1] * 100 + [2, 2, 3, None]
    left_df = materialize(
        make_df(spark, list(enumerate(keys)), "one int, key int").coalesce(1)
    )
    right_df = left_df.withColumnRenamed("one", "other")

    pairs = collect_tuples(
        salted_join(left_df, right_df, "key", share_size=3).select(
            "one", "other", spark_partition_id()
        )
    )

    expected = [
        (a, b)
        for a, b in product(range(len(keys)), repeat=2)
        if keys[a] == keys[b] is not None
    ]
    assert sorted(pair[:2] for pair in pairs) == expected
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 3
    )


@parametrize_keys
def test_group_aggregates_are_added_to_every_row(spark, keys):
    df = make_df(
        spark,
        [(1, "a", 5), (1, "a", 2), (1, "b", 4), (2, "a", 9)],
        "key int, kind string, value int",
    )
    result_df = with_group_aggregates(df, keys, within=["kind"], total=F.sum("value"))
    assert sorted(collect_tuples(result_df, "value", "total")) == [
        (2, 7),
        (4, 4),
        (5, 7),
        (9, 9),
    ]


@pytest.mark.parametrize(
    "axis",
    [
        integer_axis("position"),
        integer_axis("position", descending=True),
        OrderAxis("position", (18,), has_ties=True),
    ],
    ids=["ascending", "descending", "ties"],
)
@parametrize_keys
def test_running_aggregates_across_block_boundaries(spark, keys, axis):
    rng = Random(1)
    positions = {
        rng.randint(-(2**bits), 2**bits) for bits in (5, 20, 42, 62) for _ in range(60)
    }
    positions = (
        [*positions, *positions] if axis.has_ties else [*positions, -(2**63), 2**63 - 1]
    )
    key_values = [1, 1, 2] if axis.has_ties else [1, 1, 2, None]
    rows = [
        (rng.choice(key_values), position, rng.choice([None, 1, 5, -2]))
        for position in positions
    ]

    result_df = with_running_aggregates(
        make_df(spark, rows, "key int, position bigint, value int"),
        keys,
        axis,
        total=(F.sum, col("value")),
        least=(F.min, col("position")),
    )

    expected = []
    direction = -1 if axis.descending else 1
    for key, position, value in rows:
        preceding_rows = [
            row
            for row in rows
            if row[0] == key and direction * row[1] < direction * position
        ]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        min_position = min((row[1] for row in preceding_rows), default=None)
        expected.append(
            (key, position, value, sum(values) if values else None, min_position)
        )
    assert collect_multiset(result_df) == Counter(expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = Random(2).sample(range(10**12), 500)

    numbered_df = with_row_numbers(
        make_df(session, [(value,) for value in values], "value bigint"),
        ["value"],
        "number",
        2**40,
    )

    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(collect_tuples(numbered_df, "number", "value")) == list(
        enumerate(sorted(values), start=2**40)
    )


def components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@parametrize_keys
def test_connected_components_on_chain_star_and_sparse_graphs(spark, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = Random(8)
    chain = rng.sample(range(1000), 400)
    edges = [(2, *pair) for pair in zip(chain, chain[1:])]
    edges += [(1, 2000, leaf) for leaf in range(1900, 2100) if leaf != 2000]
    edges += [(3, *rng.sample(range(3000, 3300), 2)) for _ in range(120)]
    oriented_edges = [(key, max(a, b), min(a, b)) for key, a, b in edges]

    result_df = connected_components(
        make_df(session, oriented_edges, "key bigint, node bigint, lower bigint"), keys
    )

    expected = components([edge[1:] for edge in edges])
    sizes = Counter(expected.values())
    assert collect_multiset(result_df, "node", "component", "size") == Counter(
        (*item, sizes[item[1]]) for item in expected.items()
    )


def test_claim_rejected_on_one_key_does_not_reserve_the_other(spark):
    rng = Random(10)
    rows = [(seq, seq // 2, str((seq + 1) // 2)) for seq in range(90)]
    rows += [
        (seq, rng.randint(0, 99), str(rng.randint(0, 99))) for seq in range(100, 300)
    ]

    accepted_df = resolve_claims(
        make_df(spark, rows, "seq bigint, id int, name string"),
        "id",
        "name",
        max_queue=40,
    )

    expected = []
    for row in rows:
        if all(
            row[1] != accepted[1] and row[2] != accepted[2] for accepted in expected
        ):
            expected.append(row)
    assert collect_multiset(accepted_df) == Counter(expected)


def test_requests_match_only_keys_live_at_request_time(spark):
    lifetimes = [
        (1, None, 4),
        (1, None, 2),
        (1, 8, 10),
        (1, 12, 14),
        (1, 20, None),
        (1, 18, None),
        (2, None, None),
    ]
    lifetimes_df = make_df(
        spark, lifetimes, "key int, added_at bigint, removed_at bigint"
    )
    requests_df = make_df(
        spark,
        [(seq, 1) for seq in range(1, 22, 2)] + [(30, 2), (31, 3)],
        "seq bigint, key int",
    )

    assert sorted(
        seq
        for (seq,) in collect_tuples(
            find_requests_with_live_key(requests_df, lifetimes_df, "key")
        )
    ) == [1, 3, 9, 13, 19, 21, 30]
