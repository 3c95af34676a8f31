"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply `action` to `items` concurrently in the caller's job group and return results by item.

    Waits for all actions to finish before returning or raising, so a failure never leaves a write
    running in the background.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run distinct actions concurrently using `parallel_map` and return their results in order."""
    return list(parallel_map(spark, actions, lambda action: action()).values())
