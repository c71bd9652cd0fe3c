"""Tests for fair scheduling of concurrent Spark actions."""

import time
from functools import partial

from starblend.session import side_by_side


def test_short_jobs_are_not_blocked_by_long_stage(spark):
    sc = spark.sparkContext
    n_tasks = 60 * sc.defaultParallelism
    tracker = sc.statusTracker()

    def run_long_stage():
        spark.range(0, n_tasks, 1, n_tasks).selectExpr(
            "reflect('java.lang.Thread', 'sleep', 100L)"
        ).collect()

    def count_completed_tasks():
        stages = filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
        return sum(
            stage.numCompletedTasks for stage in stages if stage.numTasks == n_tasks
        )

    def run_short_jobs():
        deadline = time.monotonic() + 60
        while not count_completed_tasks() and time.monotonic() < deadline:
            time.sleep(0.02)
        for _ in range(3):
            spark.range(0, 1, 1, 1).collect()
        return count_completed_tasks()

    assert 0 < side_by_side(spark, [run_long_stage, run_short_jobs])[1] < 0.9 * n_tasks


def test_scheduler_pools_are_reused_and_nested(spark):
    get_pool = partial(spark.sparkContext.getLocalProperty, "spark.scheduler.pool")
    assert set(side_by_side(spark, [get_pool] * 30, at_once=2)) <= {
        "starblend/0",
        "starblend/1",
    }
    assert (
        side_by_side(spark, [partial(side_by_side, spark, [get_pool])])
        == [["starblend/0/0"]]
        and get_pool() is None
    )
