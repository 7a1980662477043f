"""Sampled segmentations follow the lattice distribution, are reproducible, and decode to the original text."""

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from ambula.llm.pieces import decode, encode, load_piece_model
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, table

pytestmark = pytest.mark.background


@cache
def models():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return load_piece_model(path), sentencepiece.SentencePieceProcessor(model_file=path)


def segmentations(text, processor):
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:end]), text[end:])
        for end in range(1, len(text) + 1)
    )
    return [
        (piece_id, *rest)
        for piece_id, suffix in splits
        if piece_id
        for rest in segmentations(suffix, processor)
    ]


def test_encode_decode_round_trip_is_lossless(spark):
    (model, processor), rng = models(), random.Random(1)
    special_texts = [
        "  two  spaces  ",
        "▁mark▁",
        "<s> <0x41> </s>",
        "\r\n\t",
        "é ﬁ 梦 \U00010348",
        " " * 500,
    ]
    random_texts = [
        "".join(chr(rng.randrange(0xD800)) for _ in range(60)) for _ in range(20)
    ]
    rows = [
        *enumerate(special_texts + random_texts + [prose(rng, 80) for _ in range(30)]),
        *make_edge_case_rows(rng),
    ]

    encoded_df = encode(make_documents_df(spark, rows), model)
    decoded = decode(encoded_df, model, keep=["piece_ids", "lossless"]).collect()

    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(rows)
    assert all(row.lossless for row in decoded)
    assert all(
        processor.decode(row.piece_ids) == row.text for row in decoded if row.text
    )
    assert {row.text: row.piece_ids for row in decoded if not row.text} == {
        None: None,
        "": [],
    }


@pytest.mark.parametrize("alpha", [0.0, 0.1])
def test_sampled_segmentations_follow_expected_distribution(spark, alpha):
    (model, processor), n_samples = models(), 20_000
    paths = segmentations("▁there", processor)
    weights = np.array(
        [np.exp(alpha * model.log_probabilities[list(path)].sum()) for path in paths]
    )

    samples = encode(
        make_documents_df(spark, [(doc_id, "there") for doc_id in range(n_samples)]),
        model,
        alpha,
    ).toArrow()

    counts = Counter(map(tuple, samples["piece_ids"].to_pylist()))
    expected = n_samples * weights / weights.sum()
    assert counts.keys() == set(paths)
    assert (
        np.abs([counts[path] for path in paths] - expected) < 5 * np.sqrt(expected)
    ).all()


def test_sampling_is_deterministic_given_key_and_seed(spark):
    (model, processor), rng = models(), random.Random(2)
    text = prose(rng, 200)
    docs_df = make_documents_df(
        spark,
        [(1, text), (2, text), *((doc_id, prose(rng, 50)) for doc_id in range(3, 40))],
    )

    def sample_piece_ids(df, **options):
        return {
            row.doc_id: row.piece_ids for row in encode(df, model, **options).collect()
        }

    baseline = sample_piece_ids(docs_df)
    assert sample_piece_ids(docs_df.repartition(7)) == baseline
    assert (
        baseline[1] != baseline[2]
        and baseline[1] != sample_piece_ids(docs_df, seed=1)[1]
    )
    best_path = max(
        segmentations("▁thereupon", processor),
        key=lambda path: model.log_probabilities[list(path)].sum(),
    )
    assert sample_piece_ids(
        make_documents_df(spark, [(1, "thereupon")]), alpha=1_000
    ) == {1: list(best_path)}


def test_decode_handles_special_ids_invalid_ids_and_empty_input(spark):
    model, processor = models()
    there_id = processor.piece_to_id("▁there")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    rows = [
        (1, [1, there_id, None, -4, 99_999, 2]),
        (2, [there_id, lead_byte_id]),
        (3, []),
        (4, None),
    ]

    decoded_df = decode(
        table(spark, rows, doc_id=pa.int64(), piece_ids=pa.list_(pa.int32())), model
    )

    assert [row.text for row in sorted(decoded_df.collect())] == [
        "there",
        "there�",
        "",
        None,
    ]
    assert decode(encode(make_documents_df(spark, []), model), model).count() == 0
