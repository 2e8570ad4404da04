"""Parallelism helpers: run independent Spark jobs concurrently and size their tasks."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item on threads that inherit the caller's job group and scheduler pool.

    Results are returned in input order. After a failure, pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, for expensive work on data read from too few files.

    Streaming DataFrames and those that already have enough partitions are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores)


def compute_task_count(
    n_rows: int, rows_per_task: tuple[int, int], target_tasks: int
) -> int:
    """Return ``target_tasks``, clamped to respect the ``(min, max)`` bounds in ``rows_per_task``."""
    min_rows, max_rows = rows_per_task
    return math.ceil(max(1, n_rows / max_rows, min(n_rows / min_rows, target_tasks)))


class SharedConcurrencyLimiter:
    """A weighted semaphore that limits concurrent work across threads, including nested pools."""

    def __init__(self) -> None:
        self._free = Fraction(1)
        self._changed = threading.Condition()

    @contextmanager
    def one_of(self, max_concurrency: int) -> Iterator[None]:
        """Acquire one permit worth ``1 / max_concurrency`` of the capacity, blocking if needed."""
        with self.several_of(max_concurrency) as resize_permits:
            resize_permits(1)
            yield

    @contextmanager
    def several_of(self, max_concurrency: int) -> Iterator[Callable[[int], int]]:
        """Yield a function that holds up to a requested number of permits and returns the count held.

        Permits are weighted as in ``one_of``. The function releases only permits in excess of the
        request, and blocks only while it holds none.
        """
        permit_weight, n_held = Fraction(1, max_concurrency), 0

        def resize_permits(n_requested: int) -> int:
            nonlocal n_held
            with self._changed:
                self._changed.wait_for(
                    lambda: n_held or not n_requested or self._free >= permit_weight
                )
                delta = min(n_requested - n_held, self._free // permit_weight)
                self._free -= delta * permit_weight
                n_held += delta
                self._changed.notify_all()
            return n_held

        try:
            yield resize_permits
        finally:
            resize_permits(0)
