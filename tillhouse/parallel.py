"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group and are cancelled with it."""

    def __init__(self, spark: SparkSession, max_workers: int) -> None:
        super().__init__(max(max_workers, 1))
        self._spark = spark

    def submit(self, job: Callable, /, *args: object) -> Future:
        wrapped_job = inheritable_thread_target(self._spark)(job)
        return super().submit(copy_context().run, wrapped_job, *args)


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on a few items, one thread each. All finish before the first failure is raised."""
    items = list(items)
    with JobPool(spark, len(items)) as pool:
        futures = [pool.submit(job, item) for item in items]
    return [future.result() for future in futures]


def run_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the given jobs concurrently."""
    return parallel_map(spark, lambda job: job(), jobs)
