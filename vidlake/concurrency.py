"""Submit independent Spark jobs concurrently to make use of otherwise idle executors."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Wait for all jobs, then return their results or raise the first error in submission order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
    return [future.result() for future in futures]
