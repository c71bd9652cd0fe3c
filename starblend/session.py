"""SparkSession defaults and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from queue import LifoQueue
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many short queries. These three settings reduce per-query planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SCHEDULER_POOL_KEY = "spark.scheduler.pool"


def build_session(
    app_name: str = "starblend", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; master and resource sizing come from `spark-submit`."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent actions concurrently so that executors don't idle between short jobs.

    Each action runs in its own scheduler pool. With fair scheduling, a sequence of short jobs such as training gets
    the next free cores instead of waiting at every step for another action's long stage to launch all its tasks.
    """
    sc = spark.sparkContext
    free_pool_ids = LifoQueue()
    parent_pool = sc.getLocalProperty(_SCHEDULER_POOL_KEY) or "starblend"
    # Reuse pool names because Spark never removes a scheduler pool.
    for pool_id in reversed(range(at_once)):
        free_pool_ids.put(pool_id)

    def run_in_pool(action: Callable[[], T]) -> T:
        pool_id = free_pool_ids.get()
        sc.setLocalProperty(_SCHEDULER_POOL_KEY, f"{parent_pool}/{pool_id}")
        try:
            return action()
        finally:
            free_pool_ids.put(pool_id)

    with ThreadPoolExecutor(at_once) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(run_in_pool), action)
            for action in actions
        ]
        return [future.result() for future in futures]
