"""Spark session configuration and helpers shared by all jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every Column doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or a micro-batch needs more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("stocktide").config(
        map={**SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same config but ``num_partitions`` shuffle partitions. ``spark`` is unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave executors idle.

    Returns the results in argument order. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
