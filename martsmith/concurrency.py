"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run the steps concurrently in the caller's job group and return their results in input order.

    If a step fails, the others still finish, and the first failure is raised afterwards.
    """
    steps = list(steps)
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
    return [future.result() for future in futures]
