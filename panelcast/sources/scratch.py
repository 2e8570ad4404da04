"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_scratch_root(spark: SparkSession, parent: str) -> str:
    root = f"{parent}/panelcast-scratch-{uuid4().hex}"
    files.NewFolder(spark, root).remove_at_exit()
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    return f"{_get_scratch_root(spark, get_shared_folder(spark))}/{label}-{uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, requested_folder: str | None, label: str
) -> str:
    """Return the requested folder, defaulting to a new persistent path in the shared folder."""
    folder = (
        requested_folder
        or f"{get_shared_folder(spark)}/panelcast-output/{label}-{uuid4().hex}"
    )
    log.info("writing %s to %s", label, folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, so it is computed once.

    Downstream plans benefit from column pruning and from accurate size statistics when deciding
    whether to broadcast the table.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
