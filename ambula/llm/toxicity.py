"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on labelled tokens from a bounded sample. Scoring is a single pass over the full texts with no
shuffle: forward-backward gives each token's probability of being toxic, runs of likely toxic tokens form the spans,
and a logistic regression on the summed probabilities gives the document score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, octet_length, xxhash64

from ambula.llm.arrays import (
    RollingHash,
    changes,
    build_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    build_struct_array,
)
from ambula.llm.crf import TokenSequences, CrfTagger, fit_tagger
from ambula.llm.tasks import annotate
from ambula.llm.texts import ALPHANUMERIC, Texts
from ambula.scratch import materialize

_N_FEATURES = 1 << 20
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTHS = (4, 5)
_N_FOLDS = 3

# Log odds representing a probability of effectively zero.
_MIN_LOGIT = -30.0

# Thresholds for a word or prefix to count as a toxicity cue: the minimum toxic document frequency, odds ratio of
# toxic to clean documents, and log-likelihood ratio against the base rate.
_CUE_DOCUMENTS = 3
_CUE_ODDS = 8.0
_CUE_EVIDENCE = 9.0


class _Tokens:
    """Tokenized texts with hashed word, prefix and suffix features."""

    def __init__(self, column: pa.Array) -> None:
        self.texts = Texts.of(column)
        self.words = self.texts.words(_word_byte_mask(self.texts))
        self.rows = offsets_to_segment_ids(self.words.bounds)
        encoded = self.words.spellings.binary().dictionary_encode()
        vocab = Texts.of(pc.utf8_lower(Texts.of(encoded.dictionary).strings()))
        starts = vocab.offsets[:-1]
        ends = vocab.offsets[1:]
        ranges = [
            (starts, ends),
            *(
                (starts, np.minimum(starts + length, ends))
                for length in _PREFIX_LENGTHS
            ),
        ]
        ranges += [
            (np.maximum(ends - length, starts), ends) for length in _SUFFIX_LENGTHS
        ]
        hasher = RollingHash(len(vocab.data))
        self.hashes = np.array(
            [
                mix64(hasher.of(vocab.data, *bounds) + salt)
                for salt, bounds in enumerate(ranges)
            ]
        ).T
        features = (self.hashes % _N_FEATURES).astype(np.int32)
        self.chains = TokenSequences(
            features, encoded.indices.to_numpy().astype(np.intp), ~changes(self.rows)
        )

    def characters(
        self, token_indices: np.ndarray | slice, positions: np.ndarray
    ) -> np.ndarray:
        """Convert the selected tokens' byte ``positions`` to character offsets within their texts."""
        continuations = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        positions = positions[token_indices]
        text_starts = self.texts.offsets[self.rows[token_indices]]
        return (
            positions
            - text_starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, text_starts)
        )

    def summary(self, token_probs: np.ndarray) -> np.ndarray:
        """Build per-document features: an intercept and the log-scaled probability sum, sum of squares and length."""
        prob_sum, squared_sum = (
            np.bincount(self.rows, values, len(self.texts))
            for values in (token_probs, token_probs**2)
        )
        length = np.diff(self.words.bounds) + 100
        return np.column_stack(
            [
                np.ones(len(prob_sum)),
                np.log(prob_sum + 0.1),
                np.log(squared_sum + 0.1),
                np.log(length / 400),
            ]
        )


def _word_byte_mask(texts: Texts) -> np.ndarray:
    """Return a mask of alphanumeric bytes, treating Latin-1 symbols and Unicode general punctuation as separators."""
    mask, data = texts.among(ALPHANUMERIC), texts.data
    latin1_starts = np.flatnonzero(data[:-1] == 0xC2)
    e2_starts = np.flatnonzero(data[:-2] == 0xE2)
    mask[latin1_starts[:, None] + np.arange(2)] = False
    mask[e2_starts[data[e2_starts + 1] == 0x80, None] + np.arange(3)] = False
    return mask


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger and the calibration coefficients that map its probabilities to a document score."""

    tagger: CrfTagger
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None = None,
    max_documents: int = 2_000,
    max_bytes: int = 3_000_000,
) -> ToxicityModel:
    """Fit the model to a sample of the labelled documents, chosen by a hash of their ids.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Null labels and unknown ids are ignored; conflicting labels resolve
            to toxic. With no toxic examples, the model classifies everything as clean.
        spans: the column of ``labels`` listing toxic spans as structs of ``start`` and ``end`` character offsets.
            If omitted, tokens in toxic documents are labelled toxic when they are much rarer in clean documents.
        max_documents, max_bytes: per-class limits on the sample size. Texts are never truncated.
    """
    sample, class_counts = _sample_labelled_docs(
        docs, labels, spans, max_documents, max_bytes
    )
    # Fit the calibration on out-of-fold predictions.
    folds = sample.withColumn("fold", explode(lit(list(range(_N_FOLDS))))).groupBy(
        "fold"
    )
    out_of_fold = sorted(
        folds.applyInArrow(
            _evaluate_fold, "toxic boolean, weight double, summary array<double>"
        ).collect()
    )
    if not any(row.toxic for row in out_of_fold):
        return ToxicityModel(
            CrfTagger(np.zeros(_N_FEATURES, np.float32), _MIN_LOGIT, 0),
            np.array([_MIN_LOGIT, 0, 0, 0]),
        )
    is_toxic, weights, features = map(np.array, zip(*out_of_fold))
    calibration = _fit_logistic_regression(features, is_toxic, weights)
    downsampling_factors = (class_counts + 1) / (np.bincount(is_toxic, minlength=2) + 1)
    calibration[0] += np.log(downsampling_factors[1] / downsampling_factors[0])

    (fitted,) = (
        sample.groupBy()
        .applyInArrow(_fit_full_sample, "weights binary, bias double, coupling double")
        .collect()
    )
    return ToxicityModel(
        CrfTagger(
            np.frombuffer(fitted.weights, np.float32), fitted.bias, fitted.coupling
        ),
        calibration,
    )


class _TrainingExamples:
    """The training sample within a task, sorted so that results do not depend on shuffle order."""

    def __init__(self, sample: pa.Table) -> None:
        self.rows = sample.sort_by(
            [(name, "ascending") for name in ("toxic", "doc_id", "text")]
        )
        self.tokens, self.toxic = (
            _Tokens(self.rows["text"].combine_chunks()),
            self.rows["toxic"].to_numpy(),
        )
        self.weights = _inverse_duplicate_weights(self.tokens)

    def fit(self, train_mask: np.ndarray) -> CrfTagger:
        """Train a tagger on the documents selected by ``train_mask``."""
        if "spans" in self.rows.column_names:
            tags = _tag_span_tokens(self.tokens, self.rows["spans"].to_pylist())
        else:
            tags = _tag_cue_words(self.tokens, self.toxic, self.weights * train_mask)
        mask = train_mask[self.tokens.rows]
        sequences = self.tokens.chains
        return fit_tagger(
            TokenSequences(
                sequences.features, sequences.kinds[mask], sequences.continues[mask]
            ),
            tags[mask],
            _N_FEATURES,
        )


def _evaluate_fold(sample: pa.Table) -> pa.Table:
    examples = _TrainingExamples(sample)
    held_out = np.arange(len(sample)) % _N_FOLDS == sample["fold"][0].as_py()
    features = examples.tokens.summary(
        examples.fit(~held_out).marginals(examples.tokens.chains)[0]
    )
    return pa.table(
        {"toxic": examples.toxic, "weight": examples.weights, "summary": list(features)}
    ).filter(held_out)


def _fit_full_sample(sample: pa.Table) -> pa.Table:
    tagger = _TrainingExamples(sample).fit(np.ones(len(sample), bool))
    return pa.table(
        {
            "weights": [tagger.weights.tobytes()],
            "bias": [tagger.bias],
            "coupling": [tagger.coupling],
        }
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's toxicity ``score``, from 0 to 1, and its toxic ``spans``.

    Each span has zero-based ``start`` and exclusive ``end`` character offsets and its tokens' mean ``probability``.
    Texts that are null or have no words score 0. Scoring uses only the text, so null and duplicate ids pass through.
    """

    def score_chunk(chunk: pa.RecordBatch) -> list:
        tokens = _Tokens(chunk["text"])
        token_probs, _ = model.tagger.marginals(tokens.chains)
        scores = _logistic(tokens.summary(token_probs) @ model.calibration) * (
            np.diff(tokens.words.bounds) > 0
        )

        toxic_indices = np.flatnonzero(token_probs >= 0.5)
        span_ids = (
            np.cumsum(
                changes(
                    toxic_indices - np.arange(len(toxic_indices)),
                    tokens.rows[toxic_indices],
                )
            )
            - 1
        )
        span_lengths = np.bincount(span_ids)
        first_tokens = toxic_indices[lengths_to_offsets(span_lengths)[:-1]]
        spans = build_struct_array(
            start=tokens.characters(first_tokens, tokens.words.starts),
            end=tokens.characters(first_tokens + span_lengths - 1, tokens.words.ends),
            probability=np.bincount(span_ids, token_probs[toxic_indices])
            / span_lengths,
        )
        return [scores, build_list_array(tokens.rows[first_tokens], spans, len(chunk))]

    schema = "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
    return annotate(docs, score_chunk, schema, keep)


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    spans: str | None,
    max_documents: int,
    max_bytes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample and the total clean and toxic document counts. Only sampled texts are shuffled."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.max(col("toxic").cast("boolean")).alias("toxic"),
            F.max(spans or lit(0)).alias("spans"),
        )
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = np.array(
        doc_labels.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first()
    )
    sort_keys = xxhash64("doc_id"), col("doc_id")

    def sample_class(is_toxic: bool) -> DataFrame:
        # The limit runs in a single task, so prefilter to twice the hash range expected to contain the sample.
        in_range = sort_keys[0] / 2.0**64 + 0.5 <= (2 * max_documents + 100) / max(
            int(class_counts[int(is_toxic)]), 1
        )
        return (
            doc_labels.filter(in_range & (col("toxic") == is_toxic))
            .orderBy(*sort_keys)
            .limit(max_documents)
        )

    texts = docs.select("doc_id", "text").join(
        broadcast(sample_class(False).unionByName(sample_class(True))), "doc_id"
    )
    texts = texts.filter(octet_length("text") <= max_bytes).distinct()
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(*sort_keys, "text")
    )
    sample = texts.withColumn("taken", cumulative_bytes).filter(
        col("taken") <= max_bytes
    )
    return (
        materialize(
            sample.select("doc_id", "text", "toxic", *(["spans"] if spans else []))
        ),
        class_counts,
    )


def _inverse_duplicate_weights(tokens: _Tokens) -> np.ndarray:
    """Weight the texts so that each group of exact or near duplicates has a total weight of about 1.

    A text's weight is the reciprocal of the median document frequency of its word trigrams.
    """
    hashes = tokens.hashes[tokens.chains.kinds, 0]
    ends_trigram = tokens.chains.continues & np.roll(tokens.chains.continues, 1)
    trigrams = (mix64(mix64(np.roll(hashes, 2)) + np.roll(hashes, 1)) + hashes)[
        ends_trigram
    ]
    rows = tokens.rows[ends_trigram]
    order = np.argsort(trigrams, kind="stable")
    order = order[changes(trigrams[order], rows[order])]
    trigram_ids = np.cumsum(changes(trigrams[order])) - 1
    rows = rows[order]
    doc_freqs = np.bincount(trigram_ids)[trigram_ids]
    counts = np.bincount(rows, minlength=len(tokens.texts))
    medians = np.append(doc_freqs[np.lexsort((doc_freqs, rows))], 1)[
        lengths_to_offsets(counts)[:-1] + counts // 2
    ]
    return np.where(counts > 0, 1 / medians, 1.0)


def _tag_cue_words(
    tokens: _Tokens, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Tag tokens in toxic texts whose word or prefix is far more frequent in toxic texts than in clean ones."""
    n_texts = max(len(is_toxic), 1)
    vocab_size = len(tokens.hashes)
    word_doc_keys = np.sort(tokens.chains.kinds * n_texts + tokens.rows)
    word_ids, rows = np.divmod(word_doc_keys[changes(word_doc_keys)], n_texts)
    toxic_weights = (weights * is_toxic)[rows]
    clean_weights = (weights * ~is_toxic)[rows]
    base_rate = (toxic_weights.sum() + 1) / (weights[rows].sum() + 2)

    is_cue = np.zeros(vocab_size, bool)
    for hashes in tokens.hashes.T[: 1 + len(_PREFIX_LENGTHS)]:
        feature_ids = np.unique(hashes, return_inverse=True)[1]
        n_toxic, n_clean = (
            np.bincount(feature_ids[word_ids], w, vocab_size) + 1e-9
            for w in (toxic_weights, clean_weights)
        )
        unique_indices = np.unique(
            feature_ids[word_ids] * n_texts + rows, return_index=True
        )[1]
        toxic_doc_freqs = np.bincount(
            feature_ids[word_ids[unique_indices]],
            toxic_weights[unique_indices],
            vocab_size,
        )
        toxic_rate = n_toxic / (n_toxic + n_clean)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            n_clean / (n_toxic + n_clean) / (1 - base_rate)
        )
        odds_ratio = n_toxic / n_clean * (1 - base_rate) / base_rate
        is_cue |= (
            (toxic_doc_freqs >= _CUE_DOCUMENTS)
            & (odds_ratio >= _CUE_ODDS)
            & (llr >= _CUE_EVIDENCE)
        )[feature_ids]
    return is_cue[tokens.chains.kinds] & is_toxic[tokens.rows]


def _tag_span_tokens(tokens: _Tokens, spans: list[list[dict] | None]) -> np.ndarray:
    """Tag tokens that overlap a labelled span in their text. Spans with a null start or end are ignored."""
    starts, ends = (
        tokens.characters(slice(None), offsets)
        for offsets in (tokens.words.starts, tokens.words.ends)
    )
    tags = np.zeros(len(starts), bool)
    for row, doc_spans in enumerate(spans):
        doc_slice = slice(*tokens.words.bounds[row : row + 2])
        for span in doc_spans or ():
            if span and None not in (span["start"], span["end"]):
                tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    span["start"] < ends[doc_slice]
                )
    return tags


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (weights * (labels - probs)) - penalty * coefficients
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + penalty * np.eye(len(coefficients))
        coefficients += 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients
