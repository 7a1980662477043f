"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ba", "ke", "lo", "mi", "nu", "pra", "sé", "ti", "vo", "zü", "dor", "fen")
WORDS = [
    "".join(parts)
    for size in (2, 3)
    for parts in itertools.product(SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score spans shard slot place seed source target size words word count item item_id shingle variant length "
    "fingerprint node component_id n_words notices n_bytes kept removed runs bucket _doc _variant _suspects _seed "
    "piece_ids rare rule verdict tokens host path own rank query_id block group"
).split()


def prose(chance: random.Random, n_words: int) -> str:
    return " ".join(chance.choices(WORDS, k=n_words))


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns that collide with internal column names."""
    arrays = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(columns.items())
    }
    extra_cols = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in columns
    )
    return spark.createDataFrame(pa.table(arrays)).coalesce(3).select("*", *extra_cols)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def make_edge_case_rows(chance: random.Random, first_id: int = 9_000) -> list[tuple]:
    """Build rows with null, empty, blank, unusual and very long texts, a duplicate row, a reused ID and a null ID."""
    texts = [
        None,
        "",
        " \t\n ",
        "x",
        "\x00  İß \U0001f642",
        "y" * 30_000,
        prose(chance, 25_000),
    ]
    duplicate_row = (first_id + 50, prose(chance, 40))
    shared_id = first_id + 51
    id_edge_cases = [
        (shared_id, prose(chance, 40)),
        (shared_id, prose(chance, 40)),
        (None, prose(chance, 40)),
    ]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *id_edge_cases]
