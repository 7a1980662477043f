"""Counts are exact, probabilities sum to 1, and the network learns word order that unigram counts cannot capture."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ambula.llm.language_model import ModelSize, fit_language_model, score_texts
from ambula.llm.log_bilinear import NO_TARGET, LogBilinearNetwork
from tests.llm.corpus import WORDS, make_documents_df, make_edge_case_rows, prose

SMALL_MODEL_SIZE = ModelSize(
    predicted_words=20, classes=8, input_words=30, input_shapes=16, head_words=40
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def score_from_counts(text, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(
        math.log10((counts[token] + 0.5) / total) for token in tokens(text)
    )
    return len(tokens(text)), sum(token in counts for token in tokens(text)), base_score


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[0] or -1, *row[1:]))


def test_network_probabilities_sum_to_one_for_each_context():
    rng = np.random.default_rng(1)
    network = LogBilinearNetwork.untrained(
        7, np.arange(1, 8) / 28, context=2, dimensions=6, seed=0
    )
    cycle = np.tile(np.arange(7), 30_000)
    network.train(cycle, cycle, rng)

    for context in ([0, 1], [4, 5], [6, 6]):
        inputs = np.array([[*context, symbol] for symbol in range(7)])
        probabilities = np.exp(
            network.log_probabilities(
                inputs.ravel(), np.where([0, 0, 1], inputs, NO_TARGET).ravel()
            )
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        assert context[0] == context[1] or probabilities[context[1] + 1] > 0.8


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    weights, direction = rng.normal(0, 0.5, (2, 7 + 7 + 2 * 6, 6))
    inputs = rng.integers(0, 7, (3, 65))
    noise = rng.integers(0, 7, (3, 16))
    targets = rng.integers(NO_TARGET, 7, (3, 64))
    gradient = np.zeros(weights.shape)

    class GradientRecorder(LogBilinearNetwork):
        def _ascend(self, rows, gradients):
            np.add.at(gradient, rows, gradients.reshape(len(rows), -1))

    def objective(params):
        total = 0
        for sequence, position in zip(*np.nonzero(targets != NO_TARGET)):
            predicted = (
                params[inputs[sequence, position : position + 2]].ravel() @ params[14:]
            )
            logits = params[7:14] @ np.append(predicted[:-1], 1) - np.log(16)
            total -= (
                np.logaddexp(0, -logits[targets[sequence, position]])
                + np.logaddexp(0, logits[noise[sequence]]).sum()
            )
        return total

    GradientRecorder(
        weights, np.ones(len(weights)), np.full(7, 1 / 7), n_inputs=7, context=2
    )._step(inputs, targets, noise)

    slope = (
        objective(weights + 1e-5 * direction) - objective(weights - 1e-5 * direction)
    ) / 2e-5
    assert (gradient * direction).sum() == pytest.approx(slope, rel=1e-4)


@pytest.mark.background
def test_counts_match_reference_and_scores_are_independent_of_head_size(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, prose(rng, rng.randint(1, 80)).title()) for doc_id in range(1, 120)
    ] + make_edge_case_rows(rng)
    rows.append((200, "Ünseen\x0bwords\x0cand\rno\x1cbreak"))
    train_rows = [row for row in rows if (row[0] or 1) % 4 and row[0] != 9006]
    counts = Counter(token for _, text in train_rows for token in tokens(text))

    model = fit_language_model(
        make_documents_df(spark, train_rows), SMALL_MODEL_SIZE, rounds=2
    )
    scored = sort_rows(score_texts(make_documents_df(spark, rows), model).collect())
    small_head_model = replace(
        model, head=model.head[:30], head_counts=model.head_counts[:30]
    )
    small_head_scored = sort_rows(
        score_texts(make_documents_df(spark, rows), small_head_model).collect()
    )

    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    expected = sort_rows(
        (doc_id, *score_from_counts(text, counts)) for doc_id, text in rows
    )
    assert [row[:3] for row in scored] == [row[:3] for row in expected]
    assert [row.base_score for row in scored] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert [row.score for row in small_head_scored] == pytest.approx(
        [row.score for row in scored], rel=1e-6
    )
    assert all(-math.inf < row.score < 0 for row in scored)


@pytest.mark.background
def test_unseen_texts_score_higher_in_order_than_shuffled(spark):
    rng = random.Random(3)

    def random_walk():
        steps = np.cumsum(
            [rng.choice([1, 1, 1, 2]) for _ in range(400)]
        ) + rng.randrange(16)
        return [WORDS[step % 16] for step in steps]

    model = fit_language_model(
        make_documents_df(
            spark, [(doc_id, " ".join(random_walk())) for doc_id in range(400)]
        ),
        SMALL_MODEL_SIZE,
    )
    words = random_walk()
    test_df = make_documents_df(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    )
    ordered, shuffled = sorted(score_texts(test_df, model).collect())

    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < 2 * ordered.score


@pytest.mark.background
def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(make_documents_df(spark, []), SMALL_MODEL_SIZE, rounds=1)

    assert score_texts(make_documents_df(spark, []), model).count() == 0
    (row,) = score_texts(make_documents_df(spark, [(1, "two words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
