"""Fit multiple models in parallel."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Choice = TypeVar("Choice")
Fitted = TypeVar("Fitted")


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[Choice], Fitted], params: Sequence[Choice]
) -> list[Fitted]:
    """Call `fit` concurrently for each of `params`. A single fit runs short sequential jobs, leaving executors idle."""
    with ThreadPoolExecutor(len(params)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), param)
            for param in params
        ]
        return [future.result() for future in futures]
