"""Test the jobs against Python reference implementations on sample tables, and the pipeline on synthetic cases."""

import hashlib
import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ambula.llm import queries
from ambula.llm.__main__ import main
from ambula.llm.pieces import decode
from ambula.scratch import materialize
from tests.llm import test_repeats
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose
from tests.llm.test_language_model import score_from_counts, tokens
from tests.llm.test_licences import tokenize
from tests.llm.test_near_duplicates import (
    near_duplicate_pairs,
    connected_components,
    simhash,
)
from tests.llm.test_sharding import validate_shard_assignments
from tests.llm.test_toxicity import insulting

pytestmark = pytest.mark.background


def column(directory, table_name="documents", key="doc_id", value="text") -> dict:
    return dict(
        zip(
            *pq.read_table(f"{directory}/{table_name}.parquet", columns=[key, value])
            .to_pydict()
            .values()
        )
    )


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 1


def test_document_shards(spark, sample):
    texts = column(sample)
    assignments_df = materialize(queries.document_shards(spark, sample))

    shard_by_id = validate_shard_assignments(assignments_df, texts, 40)

    actual = {
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in assignments_df.collect()
    }
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert actual == {
        (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded.items()
    }
    assert len({(text, shard_by_id[doc_id]) for doc_id, text in texts.items()}) == len(
        set(texts.values())
    )


def test_toxicity_scores_of_held_out_documents(spark, sample):
    labels = column(sample, "labels", value="toxic")
    scored = queries.toxicity_scores(spark, sample).collect()

    assert all(
        row.held_out == is_held_out(row.doc_id, 3)
        and row.predicted == (row.score >= 0.7)
        for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample
):
    texts = column(sample)
    scored = queries.language_model_scores(spark, sample).collect()
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not is_held_out(doc_id, 5)
        for token in tokens(text)
    )

    assert len(scored) == len(texts)
    for row in scored:
        assert (row.held_out, row.train_tokens) == (
            is_held_out(row.doc_id, 5),
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            score_from_counts(texts[row.doc_id], counts), 1e-9
        )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_nearest_vectors_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert expected and sorted(
        queries.nearest_vectors(spark, sample).collect()
    ) == sorted(expected)


def test_benchmark_contamination_detects_leaked_items(spark, sample):
    texts = column(sample)
    items = column(sample, "benchmark", "item_id")

    results = queries.benchmark_contamination(spark, sample).collect()

    expected = {
        doc_id: [item_id for item_id, item in sorted(items.items()) if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in results
    } == expected
    assert all(row.contaminated == bool(expected[row.doc_id]) for row in results)


def test_licence_labels_via_cli(spark, sample, output):
    main(["licence_labels", "--input", sample, "--output", output])

    texts = column(sample)
    patterns = [
        (tokenize(phrase.text), phrase.label) for phrase in queries.BASE_PHRASES
    ]
    for row in spark.read.parquet(output).collect():
        text = texts.pop(row.doc_id)
        words = tokenize(text)
        matches = {
            i: label
            for pattern, label in patterns
            for i in range(len(words))
            if words[i : i + len(pattern)] == pattern
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert ("gpl-3" in row.labels) == (
            "GNU General Public License, version 3" in text
        )
    assert not texts


def test_repeated_passages(spark, sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in test_repeats.brute_force_remove_repeats(
            column(sample).items(), 100
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample).collect()) == sorted(
        expected
    )


def test_sampled_pieces_decode_to_original_documents(spark, sample):
    decoded_df = decode(
        queries.sampled_pieces(spark, sample), queries.default_piece_model()
    )
    assert dict(decoded_df.collect()) == column(sample)


def test_near_duplicate_groups(spark, sample):
    fingerprints = {doc_id: simhash(text) for doc_id, text in column(sample).items()}
    component_ids = connected_components(
        fingerprints, near_duplicate_pairs(fingerprints.items(), 3)
    )

    actual = queries.near_duplicate_groups(spark, sample).collect()

    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_url_verdicts(spark, sample):
    urls = column(sample, "pages", "page_id", "url")
    entries = spark.sql(queries.URL_LIST).collect()

    for row in queries.url_verdicts(spark, sample).collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", urls.pop(row.page_id)).groups()
        matches = [
            entry
            for entry in entries
            if f".{host}".endswith(f".{entry.host}") and path.startswith(entry.path)
        ]
        longest = max(
            matches, key=lambda entry: len(entry.host + entry.path), default=None
        )
        decision = (
            (longest.host + longest.path, longest.verdict)
            if longest
            else (None, row.mined_verdict or "allow")
        )
        assert row[1:5] == (host, path, *decision)
    assert not urls


def write_tables(directory, texts, labels, items) -> str:
    for table_name, key, value, value_type, rows in [
        ("documents", "doc_id", "text", pa.string(), texts),
        ("labels", "doc_id", "toxic", pa.int32(), labels),
        ("benchmark", "item_id", "text", pa.string(), items),
    ]:
        columns = {
            key: pa.array(rows.keys(), pa.int64()),
            value: pa.array(rows.values(), value_type),
        }
        pq.write_table(pa.table(columns), directory / f"{table_name}.parquet")
    return str(directory)


def test_each_pipeline_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: (prose if doc_id % 4 else insulting)(rng, rng.randint(60, 200))
        for doc_id in range(300)
    }
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in texts}
    passage = prose(rng, 60)
    benchmark_item = prose(rng, 30)
    long_text = prose(rng, 4_000)
    texts |= {
        400: long_text,
        401: f"{long_text} again",
        402: texts[1].replace(" ", "\n"),
        403: insulting(rng, 90),
    }
    texts |= {
        doc_id: f"{prose(rng, 70)}{doc_id}{passage}{doc_id % 10}{prose(rng, 70)}"
        for doc_id in (410, 411)
    }
    texts |= {
        412: passage,
        420: f"{prose(rng, 80)} {benchmark_item.upper()} {prose(rng, 80)}",
    }
    rows = [*texts.items(), *make_edge_case_rows(rng)]
    input_dir = write_tables(tmp_path, {}, labels, {1: benchmark_item})
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    drops_by_stage = [{*range(0, 300, 4), 403}, {401, 402, 9001, 9002}, {412}, {420}]

    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, drops_by_stage):
        input_ids, docs_df, input_dtypes = (
            {row.doc_id for row in docs_df.collect()},
            stage(spark, docs_df, input_dir),
            docs_df.dtypes,
        )
        docs_df = materialize(docs_df)
        assert docs_df.dtypes == input_dtypes, name
        assert {
            row.doc_id for row in docs_df.collect()
        } == input_ids - dropped_ids, name

    assert docs_df.filter("n_chars != length(text)").isEmpty()
    deduplicated = {411: texts[411].replace(passage, ""), 9005: "y"}
    expected = {
        (doc_id, deduplicated.get(doc_id, text))
        for doc_id, text in rows
        if doc_id not in set().union(*drops_by_stage)
    }
    decoded_df = decode(
        corpus_pipeline.tokenize(spark, docs_df, input_dir),
        queries.default_piece_model(),
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {}, {}, {})).count() == 0
