"""Helpers for running operators in Python tasks with memory usage that is independent of the dataset size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from ambula.llm.arrays import slice_by_cost

Batches = Iterable[pa.RecordBatch]

# Key columns added by :func:`with_doc_key`.
DOC_KEY_COLUMNS = ("_doc", "_variant")

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 32
_SUM_BLOCK_SIZE = 1 << 14


def with_doc_key(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``keep`` columns, and add a non-null key made of the id and the text's hash.

    Duplicate rows share a key and count as one document. Rows with a null id sort last.
    """
    key_exprs = coalesce(col("doc_id").cast("bigint"), lit((1 << 63) - 1)), F.hash(
        "text"
    )
    return docs.select(*dict.fromkeys(["doc_id", "text", *keep])).withColumns(
        dict(zip(DOC_KEY_COLUMNS, key_exprs))
    )


def split_batches(
    batches: Batches, chunk_size: int = _CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_size`` bytes (or list elements) in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        for row_slice in slice_by_cost(
            length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES, chunk_size
        ):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Merge small batches into non-empty ones of about ``target_bytes``, to improve map-side aggregation."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            merged = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep: Sequence[str] = (),
    input_columns: Sequence[str] = ("text",),
    chunk_size: int = _CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep`` columns and the computed columns in ``schema``, without a shuffle.

    ``compute`` receives chunks containing ``input_columns``. Chunks are sized by the first of these columns.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough = [
        name
        for name in dict.fromkeys(["doc_id", *keep])
        if name.lower() not in added_schema.names
    ]
    output_columns = [*passthrough, *added_schema.names]

    def annotate_partition(batches: Batches) -> Batches:
        for chunk in split_batches(batches, chunk_size, input_columns[0]):
            yield pa.record_batch(
                [*(chunk[name] for name in passthrough), *compute(chunk)],
                output_columns,
            )

    output_schema = StructType([*docs.select(*passthrough).schema, *added_schema])
    return docs.select(*dict.fromkeys([*input_columns, *passthrough])).mapInArrow(
        annotate_partition, output_schema
    )


def sum_over_partitions(
    df: DataFrame, compute: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``compute`` to each partition and sum the resulting vectors of length ``size``.

    Blocks are summed on the executors, so the driver collects only one vector regardless of the partition count.
    """

    def serialize_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"start": [start], "values": [values.astype(np.float64).tobytes()]}
        )

    def compute_blocks(batches: Batches) -> Batches:
        vector = np.ravel(compute(batches))
        if vector.any():
            yield from (
                serialize_block(start, vector[start : start + _SUM_BLOCK_SIZE])
                for start in range(0, size, _SUM_BLOCK_SIZE)
            )

    def sum_blocks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_py())
        yield from (serialize_block(start, values) for start, values in sums.items())

    schema = "start bigint, values binary"
    total = np.zeros(size)
    for start, values in (
        df.mapInArrow(compute_blocks, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
        .collect()
    ):
        total[start : start + _SUM_BLOCK_SIZE] = np.frombuffer(values)
    return total
