"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of every template word. Each template is then indexed by its words with
the highest inverse document frequency, along with their positions. The second pass looks up each document's words in
the index. Postings that agree on a template's start position form a candidate, which matches if it contains all key
phrases and meets the coverage threshold. Neither pass shuffles document text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ambula.llm.arrays import (
    changes,
    build_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_by_cost,
    build_struct_array,
)
from ambula.llm.licence_templates import NOTICE_TEMPLATES, LicenceTemplate
from ambula.llm.tasks import Batches, annotate, split_batches, sum_over_partitions
from ambula.llm.texts import ALPHANUMERIC, Texts

# Minimum number of agreeing postings per candidate. Enough words are indexed that every true match reaches it.
_MIN_AGREEING_HITS = 2
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word ids, with its key phrase spans and the minimum number of matching words."""

    words: np.ndarray
    phrases: list[slice]
    n_needed: int

    def verify(
        self, windows: np.ndarray, drift: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the match flag, coverage and first key phrase offset for each candidate's window of word ids."""
        is_equal = sliding_window_view(windows, len(self.words), axis=1) == self.words
        phrase_hits = [is_equal[:, :, phrase].all(axis=2) for phrase in self.phrases]
        n_matched = is_equal.any(axis=1).sum(axis=1)
        is_match = (n_matched >= self.n_needed) & np.all(
            [hits.any(axis=1) for hits in phrase_hits], axis=0
        )
        shifts = np.arange(-drift, drift + 1)
        nearest_shift = shifts[
            np.where(phrase_hits[0], np.abs(shifts), drift + 1).argmin(axis=1)
        ]
        return (
            is_match,
            n_matched / len(self.words),
            self.phrases[0].start + nearest_shift,
        )


def _compile_templates(
    templates: Sequence[LicenceTemplate], min_coverage: float
) -> tuple[pa.Array, list[_CompiledTemplate]]:
    template_parts = [
        re.split(
            r"[\[\]]", template.text if "[" in template.text else f"[{template.text}]"
        )
        for template in templates
    ]
    texts = Texts.of(
        pa.array([part for parts in template_parts for part in parts], pa.string())
    )
    words = texts.words(texts.among(ALPHANUMERIC))
    encoded = words.spellings.binary().dictionary_encode()
    patterns = []
    for template, parts, offset in zip(
        templates,
        template_parts,
        lengths_to_offsets([len(parts) for parts in template_parts]),
    ):
        bounds = words.bounds[offset : offset + len(parts) + 1]
        word_ids, bounds = (
            encoded.indices.to_numpy()[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )
        phrases = [
            slice(start, end)
            for start, end in zip(bounds[1::2], bounds[2::2])
            if end > start
        ]
        if not phrases:
            raise ValueError(f"The template {template} has no key phrase.")
        n_phrase_words = sum(phrase.stop - phrase.start for phrase in phrases)
        patterns.append(
            _CompiledTemplate(
                word_ids,
                phrases,
                max(n_phrase_words, math.ceil(min_coverage * len(word_ids) - 1e-9)),
            )
        )
    return encoded.dictionary, patterns


def _encode_words(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id (-1 if absent) and the word offsets of each document."""
    texts = Texts.of(batch["text"])
    words = texts.words(texts.among(ALPHANUMERIC))
    return (
        pc.index_in(words.spellings.binary(), vocabulary).fill_null(-1).to_numpy(),
        words.bounds,
    )


def _document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(vocabulary))
        for batch in split_batches(batches):
            word_ids, bounds = _encode_words(batch, vocabulary)
            doc_word_pairs = np.unique(
                (offsets_to_segment_ids(bounds) * len(vocabulary) + word_ids)[
                    word_ids >= 0
                ]
            )
            counts += np.bincount(
                doc_word_pairs % len(vocabulary), minlength=len(vocabulary)
            )
        return counts

    return sum_over_partitions(docs.select("text"), count_partition, len(vocabulary))


class _InvertedIndex:
    """Maps each template's rarest words to postings of (template id, position in the template)."""

    def __init__(
        self, patterns: list[_CompiledTemplate], frequencies: np.ndarray, drift: int
    ) -> None:
        self.patterns, self.drift = patterns, drift
        self.quorums = np.array(
            [min(_MIN_AGREEING_HITS, pattern.n_needed) for pattern in patterns]
        )
        postings = []
        for template_id, (pattern, min_hits) in enumerate(zip(patterns, self.quorums)):
            rarest_first = np.argsort(frequencies[pattern.words], kind="stable")
            indexed_positions = rarest_first[
                : len(pattern.words) - pattern.n_needed + min_hits
            ]
            postings += [
                (pattern.words[position], template_id, position)
                for position in indexed_positions
            ]
        word_ids, self.templates, self.places = np.array(sorted(postings)).T
        # The extra last entry covers out-of-vocabulary words (id -1).
        self.counts = np.bincount(word_ids, minlength=len(frequencies) + 1)

    def candidates(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the (template, document, start) rows on which enough postings agree, within the drift tolerance."""
        hits = np.flatnonzero(self.counts[word_ids])
        counts = self.counts[word_ids[hits]]
        postings = concat_ranges(
            lengths_to_offsets(self.counts)[word_ids[hits]], counts
        )
        hits = np.repeat(hits, counts)
        template_ids = self.templates[postings]
        starts = hits - self.places[postings]
        keys = (template_ids << 40) + starts
        sorted_keys = np.sort(keys)
        tolerance = 2 * self.drift
        n_agreeing = np.searchsorted(
            sorted_keys, keys + tolerance, "right"
        ) - np.searchsorted(sorted_keys, keys - tolerance)
        candidates = np.column_stack(
            [template_ids, np.searchsorted(bounds, hits, "right") - 1, starts]
        )
        return np.unique(candidates[n_agreeing >= self.quorums[template_ids]], axis=0)

    def matches(self, word_ids: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Return verified matches as document, word offset, template and coverage arrays.

        Matches are sorted and deduplicated on the first three, keeping the highest coverage.
        """
        candidates = self.candidates(word_ids, bounds)
        results = [(*np.zeros((3, 0), np.int64), np.zeros(0))]
        for template_id in np.unique(candidates[:, 0]):
            pattern = self.patterns[template_id]
            group = candidates[candidates[:, 0] == template_id]
            window_offsets = np.arange(-self.drift, len(pattern.words) + self.drift)
            for batch_slice in slice_by_cost(
                np.full(len(group), len(window_offsets) * (2 * self.drift + 1)),
                _CELLS_PER_BATCH,
            ):
                template_ids, row_ids, starts = group[batch_slice].T
                positions = starts[:, None] + window_offsets
                in_bounds = (positions >= bounds[row_ids, None]) & (
                    positions < bounds[row_ids + 1, None]
                )
                windows = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
                valid, coverage, phrase_offsets = pattern.verify(windows, self.drift)
                results.append(
                    (
                        row_ids[valid],
                        (starts + phrase_offsets - bounds[row_ids])[valid],
                        template_ids[valid],
                        coverage[valid],
                    )
                )
        row_ids, word_offsets, template_ids, coverage = map(
            np.concatenate, zip(*results)
        )
        order = np.lexsort((-coverage, template_ids, word_offsets, row_ids))
        order = order[changes(row_ids[order], word_offsets[order], template_ids[order])]
        return [
            column[order] for column in (row_ids, word_offsets, template_ids, coverage)
        ]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = NOTICE_TEMPLATES,
    min_coverage: float = 0.8,
    drift: int = 2,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's word count as ``n_words`` and its licence ``notices`` in order of appearance.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each notice has a ``template``
    index, a ``label``, the zero-based ``word`` offset of its first key phrase, and its ``coverage``: the fraction of
    template words found within ``drift`` words of their expected position. Notices may overlap. Null texts are treated
    as empty and have no notices. Null and duplicate ids are preserved, and empty input yields empty output.
    """
    if not templates:
        raise ValueError("There must be at least one template.")
    vocabulary, patterns = _compile_templates(templates, min_coverage)
    index = _InvertedIndex(patterns, _document_frequencies(docs, vocabulary), drift)
    labels = pa.array([template.label for template in templates])

    def scan_batch(batch: pa.RecordBatch) -> list:
        word_ids, bounds = _encode_words(batch, vocabulary)
        row_ids, word_offsets, template_ids, coverage = index.matches(word_ids, bounds)
        notices = build_struct_array(
            template=template_ids.astype(np.int32),
            label=labels.take(template_ids),
            word=word_offsets,
            coverage=coverage,
        )
        return [np.diff(bounds), build_list_array(row_ids, notices, len(batch))]

    schema = "n_words bigint, notices array<struct<template: int, label: string, word: bigint, coverage: double>>"
    return annotate(docs, scan_batch, schema, keep)
