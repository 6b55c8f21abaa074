"""Helpers for creating a SparkSession and running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Recommended, not required: no result depends on a session setting.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("cardwatch").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs use the capacity that large ones leave idle.

    Results are returned in input order. Exceptions are raised only after every step has finished,
    so no writes continue in the background.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
