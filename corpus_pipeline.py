"""Turn raw documents into training tokens. Each stage processes the full output of the previous stage.

A stage takes a session, the documents and the directory containing the ``labels`` and ``benchmark`` tables. All stages
but the last preserve their input columns. Null and empty texts form one duplicate group, whose first document is kept.
Identical rows are deduplicated, rows with a null ID are never dropped as duplicates or as contaminated, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from ambula.llm.decontamination import find_contamination, remove_contaminated_docs
from ambula.llm.near_duplicates import first_of_each_group, group_near_duplicates
from ambula.llm.pieces import encode
from ambula.llm.queries import (
    TOXICITY_THRESHOLD,
    default_piece_model,
    held_out,
    read_table,
    with_piece_counts,
)
from ambula.llm.repeats import deduplicate_substrings
from ambula.llm.toxicity import fit_toxicity, score_toxicity
from ambula.scratch import materialize


def _pack_metadata_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, packing all columns but ``text`` into an ``others`` struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct(*docs.drop("text").columns).alias("others")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model and keep the documents that score below the threshold."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out(3)))
    scored = score_toxicity(
        _pack_metadata_columns(docs), model, keep=["text", "others"]
    )
    return (
        scored.filter(col("score") < TOXICITY_THRESHOLD)
        .select("others.*", "text")
        .select(*docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster, using three-word shingles and a Hamming distance of up to 3."""
    return first_of_each_group(
        docs, group_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate substrings of at least 100 bytes. Drop documents that become empty."""
    deduped = deduplicate_substrings(
        _pack_metadata_columns(docs), min_bytes=100, keep=["others"]
    ).filter("n_bytes = 0 OR text != ''")
    n_chars = when(size("removed") > 0, length("text"))
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "others",
            col("others").withField(
                "n_chars", n_chars.otherwise(col("others.n_chars"))
            ),
        )
    return deduped.select("others.*", "text").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matches = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )
    return remove_contaminated_docs(docs, matches)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's sampled ``piece_ids``, its token count, and whether the tokens decode to its text."""
    return with_piece_counts(encode(docs, default_piece_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
