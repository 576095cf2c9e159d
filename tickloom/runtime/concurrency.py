"""Submit independent Spark jobs concurrently, so one can start while another's last tasks run."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        # Each job gets its own copy of the caller's job group and other thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
