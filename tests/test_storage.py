"""Tests for predictions output, materialized tables and the scratch directory."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from starblend.operators.baseline import BiasBaseline
from starblend.operators.components import connected_components
from starblend.plans.refresh import merge_records
from starblend.session import build_session
from starblend.sources import byte_ranges, files
from starblend.sources.predictions import read_predictions, write_predictions
from starblend.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_scratch_root,
    temporary_tables,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_ratings_df,
    collect_tuples,
)

PREDICTIONS_SCHEMA = "seq bigint, user_id string, business_id string, prediction double"
RECORDS_SCHEMA = "key string, seq bigint"


def test_predictions_file_layout(spark, tmp_path):
    invalid_rows = [(2, "a,b", "x", 1.0), (3, "u", "x\r", 1.0)]
    rows = [
        (9, ' "é" ', "", None),
        *invalid_rows,
        (-4, "u", "b", 10 / 3),
        (5, "u", "b", 5.0),
    ]
    path = tmp_path / "out.csv"
    path.write_text("an earlier, much longer output\n" * 50)
    write_predictions(make_df(spark, rows, PREDICTIONS_SCHEMA), str(path))
    assert (
        path.read_text("utf-8")
        == f'user_id, business_id, prediction\nu,b,{10 / 3}\nu,b,5.0\n "é" ,,\n'
    )
    assert [
        entry.name for entry in tmp_path.iterdir() if not entry.name.endswith(".crc")
    ] == ["out.csv"]
    expected = [(2, "u", "b", 10 / 3), (3, "u", "b", 5.0), (4, ' "é" ', "", None)]
    assert_same_rows(read_predictions(spark, str(path)).drop("header"), expected)


def test_part_files_match_single_file_content_and_order(spark, tmp_path, no_coalescing):
    df = spark.range(5000).selectExpr(
        "-id AS seq", "string(id) AS user_id", "'b' AS business_id", "3d AS prediction"
    )
    write_predictions(df, str(tmp_path / "one.csv"))
    write_predictions(df, str(tmp_path / "many"), single_file=False)
    parts = sorted(
        path for path in (tmp_path / "many").iterdir() if path.name[0] not in "._"
    )
    expected = "user_id, business_id, prediction\n" + "".join(
        f"{n},b,3.0\n" for n in reversed(range(5000))
    )
    assert (
        len(parts) > 2
        and "".join(map(Path.read_text, parts))
        == (tmp_path / "one.csv").read_text()
        == expected
    )


def test_byte_range_concat_overwrites_smaller_output(
    spark, tmp_path, no_coalescing, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "RANGE_BYTES", 5_001)
    path = str(tmp_path / "my folder" / "out.csv")
    write_predictions(make_df(spark, [], PREDICTIONS_SCHEMA), path)
    df = spark.range(5000).selectExpr(
        "id AS seq",
        "'é' || id AS user_id",
        "'b' AS business_id",
        "id / 7 AS prediction",
    )
    write_predictions(df, path)
    expected = [(n + 2, f"é{n}", "b", n / 7) for n in range(5000)]
    assert_same_rows(read_predictions(spark, path).drop("header"), expected)


def write_with_dying_tasks(folder):
    """Write predictions with each copy task failing on its first attempt.

    Must run in a separate process because the shared session does not retry tasks.
    """
    settings = {
        "spark.master": "local[4,2]",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    spark = build_session(settings=settings)

    def corrupt_and_fail_once(target, batches):
        from starblend.sources.byte_ranges import _copy_all

        task = TaskContext.get()
        Path(f"{folder}/attempt-{task.partitionId()}-{task.attemptNumber()}").touch()
        if task.attemptNumber():
            return _copy_all(target, batches)
        (byte_range,) = next(batches).to_pylist()
        with open(target, "r+b") as output_file:
            output_file.seek(byte_range["offset"])
            output_file.write(b"?" * (byte_range["length"] // 2))
        raise RuntimeError("this task fails on purpose")

    df = spark.range(5000).selectExpr(
        "id AS seq", "string(id) AS user_id", "'b' AS business_id", "3d AS prediction"
    )
    with patch.object(byte_ranges, "_copy_all", corrupt_and_fail_once):
        write_predictions(df, f"{folder}/out.csv")


def test_parallel_single_file_write_recovers_from_task_failures(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(write_with_dying_tasks, str(tmp_path)).result()
    assert (
        len(list(tmp_path.glob("attempt-*-0")))
        == len(list(tmp_path.glob("attempt-*-1")))
        == 4
    )
    expected = "user_id, business_id, prediction\n" + "".join(
        f"{n},b,3.0\n" for n in range(5000)
    )
    assert (tmp_path / "out.csv").read_text() == expected


def test_single_file_write_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(IsADirectoryError):
        write_predictions(
            make_df(spark, [], PREDICTIONS_SCHEMA), str(tmp_path / "precious")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_part_files_overwrite_only_previous_predictions(spark, tmp_path):
    for user in ("earlier", "later"):
        df = make_df(spark, [(1, user, "b", 3.0)], PREDICTIONS_SCHEMA)
        write_predictions(df, str(tmp_path / "out"), single_file=False)
    assert collect_tuples(
        read_predictions(spark, str(tmp_path / "out")).select("line_no", "user_id")
    ) == [(2, "later")]
    with pytest.raises(FileExistsError):
        write_predictions(df, str(tmp_path), single_file=False)
    df.write.parquet(str(tmp_path / "table"))
    with pytest.raises(FileExistsError):
        write_predictions(df, str(tmp_path / "table"), single_file=False)


def test_uses_native_file_system_concat_when_supported(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(f"{name}\n")
    # Without its checksum layer, the local file system supports the same concat API as HDFS.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    try:
        for key, value in settings.items():
            hadoop_conf.set(key, value)
        assert files.can_concat(spark, str(tmp_path))
        files.concat_files(
            spark, [f"{tmp_path}/b", f"{tmp_path}/a"], f"{tmp_path}/whole"
        )
    finally:
        for key in settings:
            hadoop_conf.unset(key)
    assert (tmp_path / "whole").read_text() == "b\na\n"


def test_rename_refuses_to_overwrite(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(OSError):
        files.rename(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def find_nearest_joins_or_exchanges(plan, folder):
    """Yield the nearest Join or Exchange ancestor of each FileScan of `folder` in the physical plan."""
    ancestors = {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "FileScan" in line and folder in line:
            yield next(
                node
                for node in reversed(ancestors.values())
                if "Join " in node or "Exchange " in node
            )


def test_iterative_operators_leave_only_results_in_scratch_directory(spark):
    root = Path(get_scratch_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    connected_components(spark.range(1, 40).selectExpr("id AS high", "id - 1 AS low"))
    BiasBaseline.fit(make_ratings_df(spark, [("u", "b", 4.0)]), lit(3.0), iterations=4)
    with temporary_tables(spark) as materialize_temp:
        assert materialize_temp(spark.range(3)).count() == 3
    assert sorted(path.name.split("-")[0] for path in set(root.iterdir()) - before) == [
        "edges",
        "offsets",
        "offsets",
    ]


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    root = spark.conf.get(CHECKPOINT_SETTING, None) or get_scratch_root(spark)
    assert all(
        root.removeprefix("file:") in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
