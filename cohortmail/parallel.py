"""Concurrent submission of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first error. Actions
    inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
