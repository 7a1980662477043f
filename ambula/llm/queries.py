"""Queries that apply each corpus operator to a full table with its production parameters.

``source`` is a directory of Parquet tables: ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from ambula.llm.decontamination import find_contamination
from ambula.llm.language_model import fit_language_model, score_texts
from ambula.llm.licence_templates import NOTICE_TEMPLATES, LicenceTemplate
from ambula.llm.licences import scan_licences
from ambula.llm.near_duplicates import group_near_duplicates
from ambula.llm.pieces import PieceModel, encode, load_piece_model
from ambula.llm.repeats import deduplicate_substrings
from ambula.llm.sharding import shard_rows
from ambula.llm.toxicity import fit_toxicity, score_toxicity
from ambula.llm.url_filter import (
    apply_url_list,
    apply_rules,
    extract_host,
    mine_rules,
    extract_path,
)
from ambula.llm.vector_search import quantize, top_inner_products
from ambula.scratch import materialize

TOXICITY_THRESHOLD = 0.7

# Storage overhead per document in addition to its text, in bytes.
RECORD_OVERHEAD = 16

# Phrases that identify a licence anywhere in a document.
BASE_PHRASES = (
    LicenceTemplate("mit", "under the mit license"),
    LicenceTemplate("apache-2", "apache license version 2"),
    LicenceTemplate("cc-by-nc", "cc by nc"),
)

URL_LIST = """
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/') AS entries(verdict, host, path)
"""


# Brute-force DuckDB equivalent of :func:`nearest_vectors` with its default arguments.
NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    products AS (
        SELECT query.vec_id AS query_id, item.vec_id, list_inner_product(query.vector, item.vector)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS item ON query.vec_id <> item.vec_id
        WHERE query.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM products
    QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def default_piece_model() -> PieceModel:
    """Load the SentencePiece model from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return load_piece_model(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def document_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts. Shard row counts differ by at most one.

    ``law`` records that shards are balanced by row count. ``grown_shard`` is null because changing the shard count
    requires a new run. Every row gets a unique slot, even if its id is null or duplicated.
    """
    text = coalesce("text", lit(""))
    docs = read_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    return shard_rows(materialize(docs), "digest", shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on the labels of two thirds of the ids."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(docs, read_table(spark, source, "labels").filter(~held_out(3)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(3).alias("held_out"), "score", predicted, "spans"
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a raw-count baseline.

    Both are trained on four fifths of the documents.
    """
    docs = read_table(spark, source, "documents")
    model = fit_language_model(docs.filter(~held_out(5)))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = quantize(read_table(spark, source, "embeddings"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count, highest similarity and match locations."""
    docs = read_table(spark, source, "documents")
    leaks = find_contamination(docs, read_table(spark, source, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*leaks.columns[1:]))).alias("leaks")
    )
    annotated_docs = (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .withColumn("leaks", coalesce("leaks", array()))
    )
    return annotated_docs.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "leaks",
    )


def licence_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's base phrase positions, licence labels and highest notice coverage."""
    scanned = scan_licences(
        read_table(spark, source, "documents"), (*BASE_PHRASES, *NOTICE_TEMPLATES)
    )
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.template < len(BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.coverage), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more. Return each document's removal counts and a digest of the rest."""
    return deduplicate_substrings(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sampled_pieces(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Encode each document as a sampled sequence of piece ids, and report whether it decodes to the same text."""
    piece_model = load_piece_model(model) if model else default_piece_model()
    return with_piece_counts(
        encode(read_table(spark, source, "documents"), piece_model)
    )


def with_piece_counts(encoded: DataFrame) -> DataFrame:
    """Add ``n_pieces``, which is 0 for a null text."""
    return encoded.withColumn(
        "n_pieces", coalesce(array_size("piece_ids"), lit(0)).cast("bigint")
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 3.
    """
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    A matching URL list entry takes precedence. Matched pages also serve as labels for mining the rules applied to
    unmatched pages. A page that matches neither the list nor a mined rule is allowed.
    """
    pages = materialize(
        apply_url_list(
            read_table(spark, source, "pages").select("page_id", "url"),
            spark.sql(URL_LIST),
        )
    )
    return apply_rules(pages, mine_rules(pages)).select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", "mined_verdict", lit("allow")).alias("verdict"),
        "mined_verdict",
        array_join("mined_tokens", " ").alias("mined_rule"),
        "confidence",
    )
