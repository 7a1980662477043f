"""Deduplication with partitioned suffix arrays removes the same bytes as a brute-force sliding window."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ambula.llm.repeats import deduplicate_substrings
from ambula.llm.suffix_array import longest_previous_factors
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


def brute_force_remove_repeats(rows, width):
    """Return a Counter of (doc ID, byte count, removed spans, kept bytes) tuples over the input rows."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        )
    return Counter(results[row] for row in rows)


def outcome(results):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


@pytest.mark.parametrize(
    "letters, size", [(1, 50), (2, 300), (3, 129), (200, 64), (2, 1)]
)
def test_longest_previous_factors_match_brute_force(letters, size):
    rng, depth = np.random.default_rng(size), 9
    data = rng.integers(0, letters, 2 * size + depth).astype(np.uint8)
    starts = np.sort(rng.choice(2 * size, size, replace=False))
    suffixes = [data[start : start + depth].tobytes() for start in starts]

    lcp_lengths = [
        [len(os.path.commonprefix([suffix, previous])) for previous in suffixes[:i]]
        for i, suffix in enumerate(suffixes)
    ]
    assert longest_previous_factors(data, starts, depth).tolist() == [
        max(lengths, default=0) for lengths in lcp_lengths
    ]


@pytest.mark.background
@pytest.mark.parametrize(
    "width, bucket_bytes, crowded_runs",
    [(100, 4 << 20, 50_000), (100, 9_000, 5), (31, 20_000, 40)],
)
def test_removed_bytes_match_brute_force(spark, width, bucket_bytes, crowded_runs):
    rng = random.Random(bucket_bytes)
    passages = [prose(rng, n_words) for n_words in (4, 8, 13, 14, 15, 40, 90)]
    texts = [
        " ".join(
            rng.choice([prose(rng, 20), rng.choice(passages)])
            for _ in range(rng.randint(1, 9))
        )
        for _ in range(150)
    ]
    texts += [
        *texts[:10],
        "z" * (width - 1),
        "z" * width,
        "z" * (width + 1),
        "ab" * 400,
        "\x00" * 300,
    ]
    # Split a passage across two texts: matches must not span document boundaries.
    texts += [passages[-1][:60], passages[-1][60:120]]
    rows = list(
        zip(rng.sample(range(-500, 5_000), len(texts)), texts)
    ) + make_edge_case_rows(rng)

    result_df = deduplicate_substrings(
        make_documents_df(spark, rows),
        width,
        bucket_bytes=bucket_bytes,
        crowded_runs=crowded_runs,
    )

    assert outcome(result_df.collect()) == brute_force_remove_repeats(rows, width)


@pytest.mark.background
def test_text_stays_valid_when_removal_splits_a_multibyte_character(spark):
    rows = [(1, "é0123456789é"), (2, "<©0123456789è>"), (3, None), (4, "")]

    results = sorted(
        deduplicate_substrings(
            make_documents_df(spark, rows), 10, keep=["rank", "kept"]
        ).collect()
    )

    assert [row.text for row in results] == ["é0123456789é", "<>", None, ""]
    assert (results[1].kept, results[1].rank) == (b"<\xc2\xa8>", "extra")


@pytest.mark.background
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert outcome(
        deduplicate_substrings(make_documents_df(spark, rows)).collect()
    ) == brute_force_remove_repeats(rows, 100)
