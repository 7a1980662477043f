"""CRF marginals are exact, and the model detects unseen toxic documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from ambula.llm.crf import TokenSequences, CrfTagger
from ambula.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, table

# Insults made up for the tests.
INSULTS = ("grumph", "snarkle", "blargh", "wretchling")
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def insulting(chance, n_words):
    words = prose(chance, n_words).split()
    for _ in range(2 + n_words // 60):
        words.insert(chance.randrange(len(words)), chance.choice(INSULTS))
    return " ".join(words)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 9, 40)
    is_continuation = np.concatenate([np.arange(length) > 0 for length in lengths])
    tagger = CrfTagger(rng.normal(0, 3, len(is_continuation)), bias=-0.5, coupling=2.5)
    feature_ids = np.arange(len(is_continuation))

    unary, pairwise = tagger.marginals(
        TokenSequences(feature_ids[:, None], feature_ids, is_continuation)
    )

    for tokens in np.split(feature_ids, np.cumsum(lengths)[:-1]):
        taggings = np.array(list(itertools.product([0, 1], repeat=len(tokens))))
        tagged_pairs = taggings[:, 1:] * taggings[:, :-1]
        weights = np.exp(
            taggings @ (tagger.weights[tokens] + tagger.bias)
            + tagger.coupling * tagged_pairs.sum(axis=1)
        )
        assert unary[tokens] == pytest.approx(weights @ taggings / weights.sum())
        assert pairwise[tokens] == pytest.approx(
            [0, *(weights @ tagged_pairs / weights.sum())]
        )


@pytest.mark.background
def test_model_trained_on_document_labels_detects_unseen_toxic_texts_and_spans(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, (prose if doc_id % 5 else insulting)(rng, rng.randint(20, 300)))
        for doc_id in range(600)
    ]
    # Near-duplicates of one toxic text. The model must not learn its benign words as toxic.
    repeated_text = insulting(rng, 150)
    rows += [
        (doc_id, f"{repeated_text} {prose(rng, 2)}")
        for doc_id in range(1_000, 3_000, 5)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows if not 400 <= doc_id < 600
    ]
    labels += [(None, 1), (1, None), (77_777, 1), (0, 1), (9000, 0), (9001, 1)]
    edge_cases = [
        (5_000, "Sélo \U0001f642 “GRUMPH”, baba blargh."),
        *make_edge_case_rows(rng),
    ]
    docs_df = make_documents_df(spark, rows + edge_cases)

    scored = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, make_labels_df(spark, labels)),
        keep=["text", "score"],
    ).collect()

    assert len(scored) == len(rows + edge_cases)
    assert all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert [doc_id for doc_id in range(400, 600) if by_id[doc_id].score >= 0.7] == list(
        range(400, 600, 5)
    )
    assert [
        by_id[5_000].text[span.start : span.end] for span in by_id[5_000].spans
    ] == ["GRUMPH", "blargh"]
    assert [
        (by_id[doc_id].score, by_id[doc_id].spans) for doc_id in (9000, 9001, 9002)
    ] == [(0, [])] * 3
    assert max(by_id[doc_id].score for doc_id, _ in edge_cases[1:]) < 0.7


@pytest.mark.background
def test_model_trained_on_span_labels_flags_words_only_within_toxic_phrase(spark):
    rng = random.Random(3)
    phrase = "utter grumph face"
    rows, labels = [], []
    for doc_id in range(240):
        prefix = f"{prose(rng, 9)} utter {prose(rng, 5)} face {prose(rng, 4)} "
        rows.append(
            (doc_id, prefix + (phrase if doc_id % 2 else "") + " " + prose(rng, 9))
        )
        labels.append(
            (
                doc_id,
                doc_id % 2,
                [(len(prefix), len(prefix) + len(phrase))] if doc_id % 2 else None,
            )
        )
    docs_df = make_documents_df(spark, rows)
    labels = table(
        spark, labels[:200], doc_id=pa.int64(), toxic=pa.int32(), marks=SPANS_TYPE
    )

    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 200"),
        fit_toxicity(docs_df, labels, spans="marks"),
        keep=["text"],
    )

    for row in scored_df.collect():
        assert [row.text[span.start : span.end] for span in row.spans] == [phrase] * (
            row.doc_id % 2
        )
        assert (row.score >= 0.7) == row.doc_id % 2


@pytest.mark.background
def test_model_fit_on_empty_corpus_predicts_non_toxic(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))

    assert score_toxicity(make_documents_df(spark, []), model).count() == 0
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, "grumph grumph")]), model
    ).collect()
    assert row.score < 0.01 and row.spans == []
