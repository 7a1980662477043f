"""Hash bucketing for large numbers of small records, packed so that Spark shuffles one row per bucket per batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ambula.llm.arrays import changes, mix64, lengths_to_offsets, build_struct_array
from ambula.llm.texts import Texts

# zstd compresses text excerpts to about half the size that Spark's default shuffle codec does.
_CODEC = "zstd"
_PACKED_BYTES_TYPE = "struct<lengths: array<int>, data: binary>"


def bucketed_schema(record_schema: str) -> str:
    """Return the output schema of :func:`deal` for a record schema of primitive types."""
    fields = (field.split() for field in record_schema.split(","))
    packed = (
        (
            f"{name} {_PACKED_BYTES_TYPE}"
            if dtype == "binary"
            else f"{name} array<{dtype}>"
        )
        for name, dtype in fields
    )
    return ", ".join(["bucket bigint", *packed])


def deal(records: pa.RecordBatch, keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition records by their 64-bit ``keys`` and pack each non-empty bucket into one row."""
    bucket_ids = (mix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(changes(bucket_ids[order]))
    bucket_offsets = np.append(starts, len(order)).astype(np.int32)
    columns = [
        _pack_column(column, bucket_offsets) for column in records.take(order).columns
    ]
    return pa.record_batch(
        [bucket_ids[order[starts]].astype(np.int64), *columns],
        ["bucket", *records.schema.names],
    )


def map_buckets(
    bucketed_df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket's records. The caller must use enough buckets for each to fit in memory."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        names = [name for name in bucket.schema.names if name != "bucket"]
        return func(
            pa.record_batch(
                {name: _unpack_column(bucket[name].combine_chunks()) for name in names}
            )
        )

    return bucketed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def _pack_column(column: pa.Array, bucket_offsets: np.ndarray) -> pa.Array:
    if not pa.types.is_binary(column.type):
        return pa.ListArray.from_arrays(bucket_offsets, column)
    texts = Texts.of(column)
    chunks = np.split(texts.data, texts.offsets[bucket_offsets[1:]])[:-1]
    frames = pa.array(
        [pa.compress(chunk, _CODEC, asbytes=True) for chunk in chunks], pa.binary()
    )
    return build_struct_array(
        lengths=pa.ListArray.from_arrays(
            bucket_offsets, texts.lengths.astype(np.int32)
        ),
        data=frames,
    )


def _unpack_column(column: pa.Array) -> pa.Array:
    if not pa.types.is_struct(column.type):
        return column.flatten()
    lengths, frames = column.flatten()
    offsets = lengths_to_offsets(lengths.flatten().to_numpy())
    data = pa.decompress(Texts.of(frames).data, int(offsets[-1]), _CODEC)
    return Texts(np.frombuffer(data, np.uint8), offsets).binary()
