"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import gc
import io
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, wraps
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.columns import text_or_empty
from panelcast.sources import files
from panelcast.sources.scratch import new_scratch_path

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20

# The JVM and the Python worker each hold several copies of a batch, in buffers that stay allocated.
BATCH_BYTES = 6 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_BATCH_ROWS = 2048

Built = TypeVar("Built")

# Maps each populated cache in this process to the ID of the stage that last accessed it.
_LAST_USE: dict[Callable, int | None] = {}


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that all of the session's Python workers can import it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was loaded from an archive already submitted with the application.
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, 'code')}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def worker_cache(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the latest result of ``build`` until the worker runs a stage that does not use it."""
    cached_func = lru_cache(maxsize=1)(build)

    @wraps(build)
    def wrapper(*args: object) -> Built:
        _LAST_USE[cached_func] = _stage()
        return cached_func(*args)

    return wrapper


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield contiguous slices of about ``target_bytes``, never splitting an individual text."""
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def map_column(
    column: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a column, one Arrow batch at a time.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` if none is configured.
    """
    spark = SparkSession.active()
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)

    def apply(batch: pa.Array) -> pa.Array:
        result = func(batch)
        _evict_idle_caches()
        return result

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in downstream filters.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column, with nulls replaced by empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    return map_column(text_or_empty(text), apply_to_slices, result_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition and emit its tuples in size-bounded Arrow batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in func(batches):
            buffered_rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if len(buffered_rows) >= _BATCH_ROWS or buffered_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), arrow_schema)

    return df.mapInArrow(apply, schema)


def iter_tuples(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting ``chunk_size`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def _stage() -> int | None:
    task_context = TaskContext.get()
    return task_context.stageId() if task_context else None


def _evict_idle_caches() -> None:
    if idle_caches := [
        cached_func
        for cached_func, stage_id in _LAST_USE.items()
        if stage_id != _stage()
    ]:
        for cached_func in idle_caches:
            cached_func.cache_clear()
            del _LAST_USE[cached_func]
        gc.collect()
        pa.default_memory_pool().release_unused()
