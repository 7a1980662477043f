"""Train a log-bilinear language model on a corpus and score texts with it.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. The network predicts the most
frequent tokens directly. For any other token it predicts a *class*, a hash of the token's first two bytes. Within a
class, probability is proportional to the smoothed corpus count, with some mass reserved for out-of-vocabulary words.
Token probabilities therefore sum to 1 even though the softmax has a fixed size.

The word count table grows with the corpus and stays distributed. Tasks hold only its head (the most frequent words);
counts for rarer words are looked up with a join.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    pmod,
    rint,
    xxhash64,
)

from ambula.llm.arrays import build_list_array, mix64, offsets_to_segment_ids
from ambula.llm.log_bilinear import NO_TARGET, LogBilinearNetwork
from ambula.llm.tasks import (
    DOC_KEY_COLUMNS,
    Batches,
    annotate,
    split_batches,
    with_doc_key,
    coalesce_batches,
    sum_over_partitions,
)
from ambula.llm.texts import NOT_SPACE, Texts, Words
from ambula.operators.joins import lookup_join
from ambula.scratch import materialize

# Additive smoothing constant, also applied to the zero count of out-of-vocabulary words.
_SMOOTHING = 0.5
_MAX_HEAD_WORD_LENGTH = 48
_BANDS_PER_DOUBLING = 16
_COUNT_BATCH_BYTES = 16 << 20

# Symbol 0 is the end-of-text token as an output, and start-of-text padding as an input.
_BOUNDARY_SYMBOL = 0


@dataclass(frozen=True)
class ModelSize:
    """Size limits for the model state that is sent to tasks.

    Attributes:
        context: number of preceding words in the context window.
        predicted_words, classes: output vocabulary sizes: the most frequent words, and hash classes for the rest.
        input_words, input_shapes: input vocabulary sizes: the most frequent words, and prefix/suffix hashes for the rest.
        head_words: maximum number of word counts held by a task. Other counts are looked up with a join.
    """

    dimensions: int = 16
    context: int = 4
    predicted_words: int = 255
    classes: int = 256
    input_words: int = 16_384
    input_shapes: int = 4_096
    head_words: int = 262_144


@dataclass(frozen=True)
class _SymbolEncoder:
    """Encodes words as network symbols, given the most frequent words in descending order of count."""

    head: pa.Array
    size: ModelSize

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's index in the head vocabulary, or -1 if absent."""
        return pc.index_in(words.spellings.binary(), self.head).fill_null(-1).to_numpy()

    def outputs(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        in_shortlist = (ranks >= 0) & (ranks < self.size.predicted_words)
        return 1 + np.where(
            in_shortlist,
            self.size.classes + ranks,
            _assign_word_classes(words.spellings, self.size.classes),
        )

    def sequences(
        self, words: Words, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the input and target sequences, left-padding each text and appending an end-of-text target."""
        size, spellings = self.size, words.spellings
        last_idx = spellings.offsets[1:] - 1
        suffixes = _pack_byte_pair(
            spellings, np.maximum(last_idx - 1, spellings.offsets[:-1]), last_idx
        )
        shapes = (
            mix64(_word_prefixes(spellings) << 16 | suffixes) % size.input_shapes
        ).astype(np.intp)
        positions = (
            np.arange(len(ranks))
            + (offsets_to_segment_ids(words.bounds) + 1) * (size.context + 1)
            - 1
        )
        ends = (
            words.bounds[1:] + np.arange(1, len(words.bounds)) * (size.context + 1) - 1
        )
        inputs = np.full(ends[-1] + 1, _BOUNDARY_SYMBOL)
        targets = np.full(ends[-1] + 1, NO_TARGET)
        inputs[positions] = 1 + np.where(
            (ranks >= 0) & (ranks < size.input_words), size.input_shapes + ranks, shapes
        )
        targets[positions], targets[ends] = self.outputs(words, ranks), _BOUNDARY_SYMBOL
        return inputs, targets


def _pack_byte_pair(
    spellings: Texts, first_idx: np.ndarray, second_idx: np.ndarray
) -> np.ndarray:
    return spellings.data[first_idx].astype(np.uint64) << 8 | spellings.data[second_idx]


def _word_prefixes(spellings: Texts) -> np.ndarray:
    starts = spellings.offsets[:-1]
    return _pack_byte_pair(
        spellings, starts, np.minimum(starts + 1, spellings.offsets[1:] - 1)
    )


def _assign_word_classes(spellings: Texts, n_classes: int) -> np.ndarray:
    return (mix64(_word_prefixes(spellings)) % n_classes).astype(np.int32)


def _tokenize(batch: pa.RecordBatch) -> Words:
    texts = Texts.of(batch["text"])
    return texts.words(texts.among(NOT_SPACE))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: every ``word`` in the training corpus with its ``count``.
        head, head_counts: the most frequent words and their counts.
        masses: the smoothed count of each output symbol.
        n_texts, n_tokens, n_distinct: number of training texts, tokens and distinct tokens, including end-of-text.
    """

    network: LogBilinearNetwork
    size: ModelSize
    counts: DataFrame
    head: pa.Array
    head_counts: np.ndarray
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame, size: ModelSize = ModelSize(), rounds: int = 4, seed: int = 0
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network for one epoch.

    In each round, every partition trains a local replica and the parameters are then averaged. Each round uses twice as
    many documents as the last, so the replicas share an embedding space before they can diverge. Training is
    deterministic for a given partitioning and seed. Null texts are treated as empty, duplicate rows are counted each
    time, and empty input yields an untrained model.
    """
    counts = materialize(_count_words(docs, size.classes))
    n_texts = docs.count()
    top_words = _get_top_words(
        counts, max(size.head_words, size.input_words, size.predicted_words)
    )
    head = top_words["word"].combine_chunks().cast(pa.large_binary())
    head_counts = top_words["count"].to_numpy()

    class_tokens, class_distinct = np.zeros((2, size.classes), np.int64)
    for class_id, *totals in (
        counts.groupBy("class").agg(F.sum("count"), count("*")).collect()
    ):
        class_tokens[class_id], class_distinct[class_id] = totals
    word_masses = head_counts[: size.predicted_words] + _SMOOTHING
    excluded_mass = np.bincount(
        top_words["class"].to_numpy()[: len(word_masses)], word_masses, size.classes
    )
    masses = np.concatenate(
        [
            [n_texts + _SMOOTHING],
            class_tokens + _SMOOTHING * (class_distinct + 1) - excluded_mass,
            word_masses,
        ]
    )

    n_inputs = 1 + size.input_shapes + size.input_words
    network = LogBilinearNetwork.untrained(
        n_inputs, masses / masses.sum(), size.context, size.dimensions, seed
    )
    encoder = _SymbolEncoder(
        pa.concat_arrays([head[: max(size.input_words, size.predicted_words)]]), size
    )
    bucket = pmod(xxhash64("doc_id", lit(seed)), lit(2**rounds - 1)) + 1
    for round_idx in range(rounds):
        network = _train_round(
            docs.filter(bucket.between(2**round_idx, 2 ** (round_idx + 1) - 1)),
            network,
            encoder,
            seed,
        )

    n_tokens = int(class_tokens.sum()) + n_texts
    n_distinct = int(class_distinct.sum()) + (n_texts > 0)
    return LanguageModel(
        network, size, counts, head, head_counts, masses, n_texts, n_tokens, n_distinct
    )


def _count_words(docs: DataFrame, n_classes: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        batch_counts = (
            _tokenize(batch).spellings.binary().value_counts()
            for batch in split_batches(batches)
        )
        for merged in coalesce_batches(
            map(pa.RecordBatch.from_struct_array, batch_counts), _COUNT_BATCH_BYTES
        ):
            encoded = merged["values"].dictionary_encode()
            totals = np.bincount(encoded.indices, merged["counts"]).astype(np.int64)
            columns = (
                encoded.dictionary.cast(pa.binary()),
                _assign_word_classes(Texts.of(encoded.dictionary), n_classes),
                totals,
            )
            yield pa.record_batch(list(columns), ["word", "class", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, class int, count bigint"
    )
    return partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))


def _get_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent words, sorted by descending count.

    The cutoff comes from a histogram of the counts, because a sort with a limit sends every partition's top rows to a
    single task.
    """
    short_words = counts.filter(length("word") <= _MAX_HEAD_WORD_LENGTH)
    band = floor(log2("count") * _BANDS_PER_DOUBLING)
    histogram = sorted(short_words.groupBy(band).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    cutoff_band = next(
        (
            band_id
            for (band_id, _), total in zip(histogram, cumulative_sizes)
            if total > max_words
        ),
        -1,
    )
    return (
        short_words.filter(band > cutoff_band)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _train_round(
    docs: DataFrame, initial: LogBilinearNetwork, encoder: _SymbolEncoder, seed: int
) -> LogBilinearNetwork:
    def train_partition(batches: Batches) -> np.ndarray:
        network = initial.with_flat(initial.flat())
        n_tokens = 0
        for batch in split_batches(batches):
            words = _tokenize(batch)
            rng = np.random.default_rng([seed, zlib.crc32(words.spellings.data)])
            network.train(*encoder.sequences(words, encoder.ranks(words)), rng)
            n_tokens += len(words.starts) + len(batch)
        return np.append((network.flat() - initial.flat()) * n_tokens, n_tokens)

    update_sums = sum_over_partitions(
        docs.select("text"), train_partition, len(initial.flat()) + 1
    )
    return initial.with_flat(
        initial.flat() + update_sums[:-1] / max(update_sums[-1], 1)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's log10 probability under the model as ``score``.

    ``base_score`` is the smoothed unigram baseline, ``n_tokens`` counts the words plus the end-of-text token, and
    ``n_known`` counts the tokens seen in training. A null text is treated as empty, so it has one token. Null and
    duplicate ids are preserved.
    """
    network = model.network
    encoder = _SymbolEncoder(model.head, model.size)
    n_texts = model.n_texts
    log_counts = np.log10(np.append(model.head_counts, 0) + _SMOOTHING)
    log_masses = np.log10(model.masses)
    log_total = np.log10(model.n_tokens + _SMOOTHING * (model.n_distinct + 1))

    def score_batch(batch: pa.RecordBatch) -> list:
        """Score a batch treating words outside the head as unknown, and list those words for later correction."""
        words = _tokenize(batch)
        ranks = encoder.ranks(words)
        row_ids = offsets_to_segment_ids(words.bounds)
        n_tokens = np.diff(words.bounds) + 1
        inputs, targets = encoder.sequences(words, ranks)
        log_count_sums = (
            np.bincount(row_ids, log_counts[ranks], len(batch))
            + log_masses[_BOUNDARY_SYMBOL]
        )
        log_ratios = (
            network.log_probabilities(inputs, targets) / np.log(10)
            - log_masses[targets[targets != NO_TARGET]]
        )
        log_ratio_sums = np.add.reduceat(
            log_ratios, words.bounds[:-1] + np.arange(len(batch))
        )
        rare_idx = np.flatnonzero(ranks < 0)
        n_known = (
            n_tokens
            - np.bincount(row_ids[rare_idx], minlength=len(batch))
            - (n_texts == 0)
        )
        rare_words = build_list_array(
            row_ids[rare_idx],
            words.spellings.binary().take(rare_idx).cast(pa.binary()),
            len(batch),
        )
        return [
            n_tokens,
            n_known,
            log_count_sums - n_tokens * log_total,
            log_count_sums + log_ratio_sums,
            rare_words,
        ]

    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"
    scored = materialize(
        annotate(
            with_doc_key(docs), score_batch, schema, DOC_KEY_COLUMNS, chunk_size=2 << 20
        )
    )

    rare_tokens = scored.select(*DOC_KEY_COLUMNS, explode("rare").alias("word"))
    # Use fixed-point integers so that the sum does not depend on row order.
    adjustment = rint(log10(col("count") / _SMOOTHING + 1) * 1e10).cast("bigint")
    matched = lookup_join(rare_tokens, model.counts, "word", how="inner").select(
        *DOC_KEY_COLUMNS, adjustment.alias("bonus")
    )
    corrections = (
        matched.unionByName(scored.select(*DOC_KEY_COLUMNS), allowMissingColumns=True)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            count("bonus").alias("found"),
            F.sum("bonus").alias("bonus"),
            expr("count_if(bonus IS NULL) AS rows"),
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "found DIV rows AS found",
            "coalesce(bonus, 0) / rows / 1e10 AS bonus",
        )
    )
    return lookup_join(scored.drop("rare"), corrections, *DOC_KEY_COLUMNS).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + found AS n_known",
        "base_score + bonus AS base_score",
        "score + bonus AS score",
    )
