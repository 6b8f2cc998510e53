"""Submit independent Spark jobs side by side, and share the results that several of them need."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLELISM_CONFIG_KEY = "spark.gatelag.parallelism"


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to every item in threads that inherit the caller's job group and scheduler pool.

    An iterative fit leaves the cluster idle between its steps; running several at once fills those gaps.
    The session setting ``spark.gatelag.parallelism`` (8 unless set) says how many one call runs at a time.
    """
    with ThreadPoolExecutor(int(spark.conf.get(PARALLELISM_CONFIG_KEY, "8"))) as pool:
        # Wrapping once per item gives each its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps side by side and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def computed_once(method: Callable[..., Result]) -> Callable[..., Result]:
    """Remember a method's result per object and arguments; threads that ask meanwhile wait for the first."""

    @functools.wraps(method)
    def remembered(self, *args):
        slots = vars(self).setdefault("_computed", {})
        lock, result = slots.setdefault((method.__name__, args), (threading.Lock(), []))
        with lock:
            if not result:
                result.append(method(self, *args))
        return result[0]

    return remembered
