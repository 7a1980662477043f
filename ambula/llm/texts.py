"""Texts packed into a single UTF-8 byte array for vectorized tokenization and comparison."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ambula.llm.arrays import lengths_to_offsets

# Lookup tables of word bytes: either all non-whitespace bytes, or digits, ASCII letters and all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def binary(self) -> pa.Array:
        """Return the texts as a zero-copy binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> pa.Array:
        """Return the texts as a string column, replacing invalid UTF-8 with U+FFFD."""
        try:
            return self.binary().cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in self.binary().to_pylist()],
                pa.string(),
            )

    def among(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that are set in a 256-entry boolean lookup table."""
        return np.frombuffer(bytearray(self.data).translate(table), bool)

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of true values in ``mask``, split at text boundaries."""
        before = np.insert(mask, 0, False)
        after = np.append(mask, False)
        is_start = after & ~before
        is_end = before & ~after
        is_start[self.offsets], is_end[self.offsets] = (
            after[self.offsets],
            before[self.offsets],
        )
        return np.flatnonzero(is_start), np.flatnonzero(is_end)

    def words(self, mask: np.ndarray) -> Words:
        """Tokenize the texts into runs of bytes selected by ``mask``, lowercasing ASCII letters."""
        starts, ends = self.stretches(mask)
        lowercased = np.frombuffer(self.data[mask].tobytes().lower(), np.uint8)
        return Words(
            Texts(lowercased, lengths_to_offsets(ends - starts)),
            starts,
            ends,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where text ``i`` contains the words at indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are each word's byte offsets in the original text buffer.
    """

    spellings: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
