"""Test contamination detection against a brute-force comparison of every window with every benchmark item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ambula.llm.decontamination import find_contamination, remove_contaminated_docs
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, table

pytestmark = pytest.mark.background


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_matches(docs, items, radius):
    distinct_items = {tuple(shingles(text)) for _, text in items} - {()}
    item_frequency = Counter(
        shingle for item in distinct_items for shingle in set(item)
    )

    def idf_weight(shingle):
        return math.ceil(
            math.log2(1 + len(distinct_items) / max(item_frequency[shingle], 1))
        )

    def total_weight(shingle_counts):
        return sum(map(idf_weight, shingle_counts.elements()))

    def simhash(shingle_counts):
        bit_weights = np.zeros(64, int)
        for shingle in shingle_counts.elements():
            shingle_hash = 42
            for word in shingle:
                shingle_hash = xxh64_intdigest(word.encode(), shingle_hash)
            bit_weights += [
                idf_weight(shingle) * (shingle_hash >> bit & 1) for bit in range(64)
            ]
        return 2 * bit_weights > total_weight(shingle_counts)

    best_matches = {}
    for doc_id, doc_shingles in (
        (doc_id, shingles(text)) for doc_id, text in docs if doc_id is not None
    ):
        for item_id, item in (
            (item_id, Counter(shingles(text))) for item_id, text in items
        ):
            for start in (
                range(max(len(doc_shingles) - item.total() + 1, 1))
                if item.keys() & doc_shingles
                else ()
            ):
                window = Counter(doc_shingles[start : start + item.total()])
                similarity = total_weight(window & item) / max(
                    total_weight(window), total_weight(item)
                )
                if (
                    similarity >= 0.8
                    and (distance := (simhash(window) != simhash(item)).sum()) <= radius
                ):
                    match = (-similarity, start, window.total() + 4, distance)
                    best_matches[doc_id, item_id] = min(
                        best_matches.get((doc_id, item_id), match), match
                    )
    return {(*pair, *match[1:], -match[0]) for pair, match in best_matches.items()}


@pytest.mark.parametrize("radius, broadcast_rows", [(19, 1_000_000), (7, 100)])
def test_matches_equal_brute_force(spark, radius, broadcast_rows):
    rng = random.Random(radius)
    preamble = "answer the following question with care"
    texts = [
        f"{preamble * (i % 2)} {prose(rng, rng.randint(8, 70))}" for i in range(14)
    ]
    texts += [prose(rng, 5), "tick tock " * 12]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (50, texts[1]),
        (None, texts[2]),
        (51, None),
        (52, "too short an item"),
    ]

    def apply_random_edit(text):
        words = text.split()
        pos = rng.randrange(len(words))
        return " ".join(
            words[:pos]
            + rng.choice([[], ["other"], ["more", words[pos]]])
            + words[pos + 1 :]
        )

    contaminated = [
        f"{prose(rng, rng.randint(0, 30))}\n{text}. {prose(rng, 9)}" for text in texts
    ]
    contaminated += [
        texts[0].upper().replace(" ", ", "),
        f"{texts[3]} {texts[4]} {texts[3]}",
        "tick tock " * 90,
    ]
    borderline = [
        f"{prose(rng, 12)} {apply_random_edit(text)} {prose(rng, 12)}"
        for text in texts * 3
    ]
    borderline += [text.rsplit(" ", 2)[0] for text in texts]
    clean = [f"{preamble} {prose(rng, 50)}" for _ in range(10)]
    rows = [
        *enumerate(contaminated + borderline),
        *enumerate(clean, 500),
        *make_edge_case_rows(rng),
    ]
    rows += [(0, contaminated[0]), (1, contaminated[5]), (None, contaminated[0])]
    docs = make_documents_df(spark, rows)

    matches = find_contamination(
        docs,
        make_benchmark_df(spark, items),
        radius=radius,
        broadcast_rows=broadcast_rows,
    )
    actual = matches.collect()

    assert Counter(map(tuple, actual)) == Counter(
        brute_force_matches(rows, items, radius)
    )
    flagged_ids = {row.doc_id for row in actual}
    assert (
        set(range(len(contaminated)))
        < flagged_ids
        < set(range(len(contaminated + borderline)))
    )
    clean_df = remove_contaminated_docs(docs, matches)
    assert clean_df.columns == docs.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        row[0] for row in rows if row[0] not in flagged_ids
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_input_returns_no_matches(spark, n_docs, n_items):
    row = (1, prose(random.Random(1), 20))
    assert (
        find_contamination(
            make_documents_df(spark, [row] * n_docs),
            make_benchmark_df(spark, [row] * n_items),
        ).count()
        == 0
    )
