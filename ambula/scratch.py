"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ambula.sources.folders import Folder, temporary_folder

_workspace: ContextVar[Folder | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    In local mode without that setting, it is a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="ambula-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/ambula-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit. Commit any results before leaving the block."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _workspace.set(folder)
        try:
            yield
        finally:
            _workspace.reset(token)


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, partitioned by ``split_by`` if given, and read it back to avoid recomputation.

    Unlike a checkpoint, this gives Spark accurate size statistics. Small batches are broadcast in joins with large
    tables while large batches are not, and size estimates do not compound across loop iterations.
    """
    spark = df.sparkSession
    workspace_dir = _workspace.get()
    path = (
        f"{workspace_dir.location}/{uuid.uuid4().hex}"
        if workspace_dir
        else new_scratch_path(spark)
    )
    df.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)
