"""Exact substring deduplication with partitioned suffix arrays, keeping the first occurrence of each long passage.

A *window* is the first ``min_bytes`` bytes of a suffix. It is a duplicate if its longest previous factor is at least
that long. Its *anchor* is its minimizer: the lowest hash among its shorter, fixed-length substrings (Roberts et al.,
Bioinformatics 2004). Equal windows have equal anchors, so suffixes can be partitioned by anchor into many small suffix
arrays without missing a match. Consecutive windows usually share an anchor and are shuffled together as a *run*.

1. Shuffle all runs without their bytes. Runs with a unique anchor contain no duplicates; the rest are candidates.
2. Shuffle the candidates with their bytes, deduplicating identical runs before and after the shuffle. Each bucket sorts
   its suffixes and emits the windows that have no full-length previous factor.
3. Remove the bytes of all other candidate windows, which are duplicates.

Hashes are used only for partitioning; matches are determined by comparing bytes. Runs with a skewed anchor are split
into individual windows, which are partitioned separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from ambula.llm.arrays import (
    RollingHash,
    changes,
    build_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_cost,
    build_struct_array,
)
from ambula.llm.buckets import deal, bucketed_schema, map_buckets
from ambula.llm.suffix_array import longest_previous_factors
from ambula.llm.tasks import (
    DOC_KEY_COLUMNS,
    Batches,
    annotate,
    split_batches,
    with_doc_key,
    coalesce_batches,
)
from ambula.llm.texts import Texts
from ambula.scratch import materialize

_SEGMENT_BYTES = 1 << 16
_COALESCE_BYTES = 8 << 20
_SUFFIXES_PER_BATCH = 1 << 15
_MAX_SKEWED_ANCHORS = 1 << 22

# A run's document key and the byte offset of its first window, followed by the columns each shuffle adds.
_POSITION_SCHEMA = "_doc bigint, _variant int, start int"
_RUNS_SCHEMA = bucketed_schema(f"{_POSITION_SCHEMA}, windows smallint")
_ANCHORED_RUNS_SCHEMA = bucketed_schema(
    f"{_POSITION_SCHEMA}, windows smallint, anchor bigint, uses int"
)
_RUNS_WITH_BYTES_SCHEMA = bucketed_schema(
    f"{_POSITION_SCHEMA}, bytes binary, anchor bigint"
)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    keep: Sequence[str] = (),
    bucket_bytes: int = 4 << 20,
    crowded_runs: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the input.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Substrings never span texts. Each
    output row has ``n_bytes``, the ``removed`` spans as ``start`` and exclusive ``end`` byte offsets, the ``kept``
    bytes, and those bytes decoded as ``text``, dropping any partial characters left at span boundaries.

    A null text has zero bytes and stays null. Duplicate rows count as one document and each gets its result. Rows with
    a null id are ordered last, and texts that share an id are ordered by hash. Empty input produces empty output.

    Args:
        bucket_bytes: corpus bytes per suffix bucket.
        crowded_runs: run count above which an anchor is treated as skewed and split. Neither this nor ``bucket_bytes``
            affects the result.
    """
    if not 1 <= min_bytes < 1 << 15:
        raise ValueError("min_bytes must be from 1 to 32767.")
    docs = with_doc_key(docs, keep)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = n_bytes // bucket_bytes + 1
    n_text_buckets = n_buckets // 4 + 1
    # A corpus never has more runs than bytes, which bounds the number of skewed anchors.
    counter = _AnchorCounter(
        min_bytes, n_text_buckets, max(crowded_runs, n_bytes // _MAX_SKEWED_ANCHORS)
    )

    # A run's bucket depends on its coalesced batch. Sorting keeps those batches deterministic across task retries.
    runs = (
        docs.select(*DOC_KEY_COLUMNS, "text")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(counter.deal, _ANCHORED_RUNS_SCHEMA)
    )
    counted = materialize(
        map_buckets(runs, counter.judge, f"{_RUNS_SCHEMA}, crowded bigint")
    )
    skewed_anchors = counted.select("crowded").dropna().toArrow()["crowded"].to_numpy()

    # Both consumers of this join read the same columns, so they reuse one shuffle of the texts.
    with_candidates = docs.join(
        _group_runs_by_text(
            counted.filter("crowded IS NULL").drop("crowded"), "_suspects"
        ),
        list(DOC_KEY_COLUMNS),
        "left",
    )
    search = _FirstOccurrenceSearch(
        min_bytes, n_buckets, n_text_buckets, np.sort(skewed_anchors)
    )
    candidates = with_candidates.mapInArrow(search.deal, _RUNS_WITH_BYTES_SCHEMA)
    first_occurrences = map_buckets(candidates, search.first_copies, _RUNS_SCHEMA)

    joined = with_candidates.join(
        _group_runs_by_text(first_occurrences, "_firsts"), list(DOC_KEY_COLUMNS), "left"
    )
    schema = "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, text string"
    return annotate(
        joined,
        lambda batch: _remove_duplicate_spans(batch, min_bytes),
        schema,
        keep,
        ("text", "_suspects", "_firsts"),
    )


def _group_runs_by_text(bucketed_runs: DataFrame, output_col: str) -> DataFrame:
    """Collect runs already bucketed by text into one list per text. A list is never longer than its text."""
    run_lists = map_buckets(
        bucketed_runs, _build_run_lists, "_doc bigint, _variant int, runs array<bigint>"
    )
    return run_lists.withColumnRenamed("runs", output_col)


def _build_run_batch(
    source: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    """Build a batch of runs, taking document keys from the given rows of ``source``."""
    return pa.record_batch(
        {name: source[name].take(rows) for name in DOC_KEY_COLUMNS}
        | {"start": starts.astype("i4")}
        | extra_columns
    )


def _corpus_sort_indices(runs: pa.RecordBatch) -> np.ndarray:
    return np.lexsort(
        [runs[name].to_numpy() for name in ("start", *reversed(DOC_KEY_COLUMNS))]
    )


def _pack_runs(runs: pa.RecordBatch) -> np.ndarray:
    """Pack each run's start offset and window count into one integer."""
    return runs["start"].to_numpy().astype(np.int64) << 16 | runs["windows"].to_numpy()


def _deduplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort runs in corpus order and drop the copies produced by duplicate input rows."""
    runs = runs.take(_corpus_sort_indices(runs))
    return runs.filter(
        changes(*(runs[name].to_numpy() for name in DOC_KEY_COLUMNS), _pack_runs(runs))
    )


def _bucket_by_text(runs: pa.RecordBatch, n_buckets: int) -> pa.Table:
    runs = _deduplicate_runs(runs)
    return pa.table(
        deal(runs, runs["_doc"].to_numpy() + runs["_variant"].to_numpy(), n_buckets)
    )


def _build_run_lists(runs: pa.RecordBatch) -> pa.Table:
    runs = _deduplicate_runs(runs)
    is_new_text = changes(*(runs[name].to_numpy() for name in DOC_KEY_COLUMNS))
    run_lists = build_list_array(
        np.cumsum(is_new_text) - 1, _pack_runs(runs), is_new_text.sum()
    )
    return pa.table(
        runs.select(DOC_KEY_COLUMNS)
        .filter(is_new_text)
        .append_column("runs", run_lists)
    )


def _unpack_run_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a column of packed run lists into row indices, start offsets and window counts."""
    packed = pc.list_flatten(column).to_numpy()
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), packed >> 16, packed & 0xFFFF


class _AnchorFinder:
    """Finds runs of consecutive windows that share an anchor position."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.anchor_width = max(width * 2 // 5, 1)
        self.hash = RollingHash(_SEGMENT_BYTES + width)
        self.places = np.arange(_SEGMENT_BYTES + width, dtype=np.uint64)

    def runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start offset in the concatenated texts, its window count and its anchor."""
        n_windows = max(len(texts.data) - self.width + 1, 0)
        is_run_start = np.zeros(n_windows, bool)
        anchors = np.empty(n_windows, np.uint64)
        boundaries = np.concatenate([texts.offsets, texts.offsets - self.width + 1])
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
        for offset in range(0, n_windows, _SEGMENT_BYTES):
            data = texts.data[offset : offset + _SEGMENT_BYTES + self.width - 1]
            hashes = self.hash.of(
                data, slice(-self.anchor_width), slice(self.anchor_width, None)
            )
            hashes_with_positions = hashes >> 20 << 20 | self.places[: len(hashes)]
            minimizers = _sliding_minimum(
                hashes_with_positions, self.width - self.anchor_width + 1
            )
            segment_mask = is_run_start[offset : offset + len(minimizers)]
            segment_mask |= changes(minimizers)
            starts = np.flatnonzero(segment_mask)
            anchors[offset + starts] = hashes[minimizers[starts] & 0xFFFFF]
        starts = np.flatnonzero(is_run_start)
        in_bounds = starts + self.width <= texts.offsets[texts.row_at(starts) + 1]
        return (
            starts[in_bounds],
            np.diff(starts, append=n_windows)[in_bounds],
            anchors[starts[in_bounds]].view(np.int64),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class _AnchorCounter:
    """First shuffle: counts anchors to find runs that share one and to detect skewed anchors."""

    width: int
    n_buckets: int
    crowded_runs: int

    def _runs(self, batches: Batches) -> Batches:
        finder = _AnchorFinder(self.width)
        for batch in split_batches(batches):
            texts = Texts.of(batch["text"])
            starts, window_counts, anchors = finder.runs(texts)
            rows = texts.row_at(starts)
            yield _build_run_batch(
                batch,
                rows,
                starts - texts.offsets[rows],
                windows=window_counts.astype(np.int16),
                anchor=anchors,
            )

    def deal(self, batches: Batches) -> Batches:
        """Bucket the runs, pre-aggregating anchor counts within each coalesced batch.

        One run per anchor carries the count in ``uses``. The others are known candidates and can go to any bucket.
        """
        for runs in coalesce_batches(self._runs(batches), _COALESCE_BYTES):
            anchors = runs["anchor"].to_numpy()
            partial_counts = np.zeros(len(runs), np.int32)
            _, first_indices, counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            partial_counts[first_indices] = counts
            keys = np.where(
                partial_counts > 0,
                anchors,
                runs["_doc"].to_numpy() ^ np.arange(len(runs)) >> 10,
            )
            yield deal(
                runs.append_column("uses", pa.array(partial_counts)),
                keys,
                self.n_buckets,
            )

    def judge(self, runs: pa.RecordBatch) -> pa.Table:
        anchors, anchor_ids = np.unique(runs["anchor"].to_numpy(), return_inverse=True)
        partial_counts = runs["uses"].to_numpy()
        totals = np.bincount(anchor_ids, partial_counts)
        candidates = _bucket_by_text(
            runs.filter((partial_counts == 0) | (totals[anchor_ids] > 1)),
            self.n_buckets,
        )
        skewed_anchors = pa.table({"crowded": anchors[totals > self.crowded_runs]})
        return pa.concat_tables(
            [candidates.drop_columns(["anchor", "uses"]), skewed_anchors],
            promote_options="default",
        )


def _deduplicate_runs_by_bytes(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first run for each distinct byte sequence, in corpus order."""
    order = _corpus_sort_indices(runs)
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    return runs.take(
        order[np.sort(np.unique(content_ids[order], return_index=True)[1])]
    )


def _extract_substrings(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    data = texts.data.tobytes()
    return pa.array(
        [
            data[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


@dataclass(frozen=True)
class _FirstOccurrenceSearch:
    """Second shuffle: finds the first occurrence of each distinct candidate window."""

    width: int
    n_buckets: int
    n_text_buckets: int
    crowded: np.ndarray

    def _suspects(self, batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts, (rows, starts, window_counts) = Texts.of(
                batch["text"]
            ), _unpack_run_lists(batch["_suspects"])
            lengths = window_counts + self.width - 1
            for part in slice_by_cost(lengths, _COALESCE_BYTES):
                substrings = _extract_substrings(
                    texts, texts.offsets[rows[part]] + starts[part], lengths[part]
                )
                yield _build_run_batch(
                    batch, rows[part], starts[part], bytes=substrings
                )

    def _windows(self, runs: pa.RecordBatch) -> tuple[Texts, np.ndarray]:
        """Return the runs' concatenated bytes and the start offset of each window in them."""
        texts = Texts.of(runs["bytes"])
        return texts, concat_ranges(texts.offsets[:-1], texts.lengths - self.width + 1)

    def _hashes(self, texts: Texts, starts: np.ndarray) -> np.ndarray:
        """Hash the full contents of each window."""
        hashes = np.empty(len(starts), np.uint64)
        hasher = RollingHash(_SEGMENT_BYTES + self.width)
        for part in slice_by_cost(np.diff(starts, prepend=0), _SEGMENT_BYTES):
            offsets = starts[part] - starts[part.start]
            hashes[part] = hasher.of(
                texts.data[starts[part.start] :][: offsets[-1] + self.width],
                offsets,
                offsets + self.width,
            )
        return hashes

    def _within(
        self, runs: pa.RecordBatch, texts: Texts, starts: np.ndarray, **extra_columns
    ) -> pa.RecordBatch:
        """Build sub-runs starting at the given offsets in the concatenated bytes of ``runs``."""
        rows = texts.row_at(starts)
        return _build_run_batch(
            runs,
            rows,
            runs["start"].to_numpy()[rows] + starts - texts.offsets[rows],
            **extra_columns,
        )

    def _single_windows(self, runs: pa.RecordBatch) -> Batches:
        for part in slice_by_cost(
            (pc.binary_length(runs["bytes"]).to_numpy() - self.width + 1) * self.width,
            _COALESCE_BYTES,
        ):
            texts, starts = self._windows(runs[part])
            substrings = _extract_substrings(texts, starts, self.width)
            hashes = self._hashes(texts, starts).view(np.int64)
            yield _deduplicate_runs_by_bytes(
                self._within(runs[part], texts, starts, bytes=substrings, anchor=hashes)
            )

    def deal(self, batches: Batches) -> Batches:
        finder = _AnchorFinder(self.width)
        for runs in map(
            _deduplicate_runs_by_bytes,
            coalesce_batches(self._suspects(batches), _COALESCE_BYTES),
        ):
            *_, anchors = finder.runs(
                Texts.of(pc.binary_slice(runs["bytes"], 0, self.width))
            )
            runs = runs.append_column("anchor", pa.array(anchors))
            is_skewed = np.isin(anchors, self.crowded)
            yield deal(runs.filter(~is_skewed), anchors[~is_skewed], self.n_buckets)
            for windows in self._single_windows(runs.filter(is_skewed)):
                yield deal(windows, windows["anchor"].to_numpy(), self.n_buckets)

    def _parts(self, texts: Texts, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Split a bucket's suffixes into arrays of bounded size, keeping equal windows together."""
        n_parts = len(starts) // _SUFFIXES_PER_BATCH + 1
        part_ids = (mix64(self._hashes(texts, starts)) % n_parts).astype(
            np.min_scalar_type(n_parts)
        )
        order = np.argsort(part_ids, kind="stable")
        return filter(len, np.split(order, np.flatnonzero(changes(part_ids[order]))))

    def first_copies(self, runs: pa.RecordBatch) -> pa.Table:
        runs = _deduplicate_runs_by_bytes(runs)
        _, anchor_ids, counts = np.unique(
            runs["anchor"].to_numpy(), return_inverse=True, return_counts=True
        )
        # A run whose anchor is unique after deduplication shares no window with another run.
        singletons = runs.filter(counts[anchor_ids] == 1)
        runs = runs.filter(counts[anchor_ids] > 1)
        window_counts = (
            pc.binary_length(singletons["bytes"]).to_numpy() - self.width + 1
        ).astype(np.int16)
        full_runs = _build_run_batch(
            singletons,
            np.arange(len(singletons)),
            singletons["start"].to_numpy(),
            windows=window_counts,
        )

        texts, starts = self._windows(runs)
        is_first = np.empty(len(starts), bool)
        for part in self._parts(texts, starts):
            is_first[part] = (
                longest_previous_factors(texts.data, starts[part], self.width)
                < self.width
            )
        starts = starts[is_first]
        boundaries = np.flatnonzero(
            changes(starts - np.arange(len(starts)), texts.row_at(starts))
        )
        partial_runs = self._within(
            runs,
            texts,
            starts[boundaries],
            windows=np.diff(boundaries, append=len(starts)).astype(np.int16),
        )
        return _bucket_by_text(
            pa.concat_batches([full_runs, partial_runs]), self.n_text_buckets
        )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by the given ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_bytes(texts: Texts, removal_mask: np.ndarray) -> Texts:
    starts, ends = texts.stretches(removal_mask)
    offset_shifts = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return Texts(texts.data[~removal_mask], texts.offsets - offset_shifts)


def _remove_duplicate_spans(batch: pa.RecordBatch, width: int) -> list:
    texts = Texts.of(batch["text"])

    def build_window_mask(column: str) -> np.ndarray:
        rows, starts, window_counts = _unpack_run_lists(batch[column])
        return _coverage_mask(
            len(texts.data),
            texts.offsets[rows] + starts,
            texts.offsets[rows] + starts + window_counts,
        )

    starts, ends = texts.stretches(
        build_window_mask("_suspects") & ~build_window_mask("_firsts")
    )
    removal_mask = _coverage_mask(len(texts.data), starts, ends + width - 1)
    starts, ends = texts.stretches(removal_mask)
    rows = texts.row_at(starts)
    spans = build_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    retained_bytes = _remove_bytes(texts, removal_mask).binary().cast(pa.binary())

    is_utf8_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_utf8_continuation[texts.offsets] = False
    for _ in range(3):
        starts, ends = (
            starts - is_utf8_continuation[starts],
            ends + is_utf8_continuation[ends],
        )
        removal_mask[starts] = removal_mask[ends - 1] = True
    text = pc.if_else(
        batch["text"].is_valid(), _remove_bytes(texts, removal_mask).strings(), None
    )
    return [
        texts.lengths,
        build_list_array(rows, spans, len(batch)),
        retained_bytes,
        text,
    ]
