"""Group near-duplicate documents using SimHash (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from ambula.llm.arrays import lengths_to_offsets, concat_ranges
from ambula.llm.pigeonhole import spanning_links
from ambula.llm.tasks import annotate
from ambula.llm.texts import NOT_SPACE, Texts
from ambula.operators.components import connected_components
from ambula.operators.joins import lookup_join
from ambula.operators.skew import GLOBAL_KEY
from ambula.scratch import materialize

_HASH_SEED = 42


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each row's 64-bit SimHash ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are split on whitespace and ASCII-lowercased. A shingle is ``shingle_words`` consecutive words joined by
    spaces, and every occurrence counts. A shorter text forms a single shingle. Null or blank texts get fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch["text"])
        words = texts.words(texts.among(NOT_SPACE))
        joined_words = np.insert(
            words.spellings.data, words.spellings.offsets[1:], ord(" ")
        ).tobytes()
        byte_offsets = words.spellings.offsets + np.arange(len(words.spellings) + 1)
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        first_word_idx = concat_ranges(words.bounds[:-1], n_shingles)
        ends = (
            byte_offsets[
                first_word_idx + np.minimum(n_words, shingle_words).repeat(n_shingles)
            ]
            - 1
        )
        shingles = (
            joined_words[start:end]
            for start, end in zip(byte_offsets[first_word_idx].tolist(), ends.tolist())
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            np.uint64,
            len(first_word_idx),
        )

        nonempty_rows = np.flatnonzero(n_shingles)
        starts = lengths_to_offsets(n_shingles)[nonempty_rows]
        fingerprints = np.zeros(len(batch), np.uint64)
        for bit in range(64):
            bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
            fingerprints[nonempty_rows[2 * bit_counts > n_shingles[nonempty_rows]]] |= (
                1 << bit
            )
        return [fingerprints.view(np.int64)]

    return annotate(docs, fingerprint_batch, "fingerprint bigint", chunk_size=1 << 18)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives. They are
    deduplicated before the search. Blank texts get no special treatment. Rows with the same id belong to the same
    component. A row with a null id adds no edges and takes the component of its fingerprint, if there is one.
    """
    fingerprints = materialize(compute_simhashes(docs, shingle_words))
    members = fingerprints.select(
        col("doc_id").cast("bigint").alias("node"), "fingerprint"
    ).dropna()
    representatives = materialize(
        members.groupBy("fingerprint").agg(F.min("node").alias("node"))
    )
    edges = spanning_links(representatives, max_distance, partitions).unionByName(
        _link_shared_ids(members, representatives)
    )
    components = representatives.join(
        connected_components(edges, GLOBAL_KEY).select("node", "component"),
        "node",
        "left",
    )
    component_ids = components.selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    return lookup_join(fingerprints, component_ids, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _link_shared_ids(members: DataFrame, representatives: DataFrame) -> DataFrame:
    """Build edges from each id with multiple fingerprints to the representative nodes of those fingerprints."""
    conflicting_ids = (
        members.groupBy("node")
        .agg(expr("min(fingerprint) != max(fingerprint) AS differ"))
        .filter("differ")
    )
    conflicting_rows = lookup_join(members, conflicting_ids, "node", how="left_semi")
    edges = lookup_join(
        conflicting_rows,
        representatives.withColumnRenamed("node", "lower"),
        "fingerprint",
        how="inner",
    )
    return edges.filter("lower < node").select("node", "lower")


def first_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rows with the smallest id in each group or a null id, deduplicated on ``doc_id`` and ``text``."""
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .select(*docs.columns)
    )
