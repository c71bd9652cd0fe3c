"""Tests for jobs that persist their results: CLI commands, reruns and restarts."""

from dataclasses import replace

import pytest

from starblend import cli
from starblend.plans import refresh
from starblend.plans.backfill import DailyBackfill
from starblend.plans.file_jobs import evaluate_predictions_file
from starblend.queries import (
    features_sql,
    files_sql,
    incremental_sql,
    inputs,
    ratings_sql,
    streams_sql,
)
from starblend.queries.inputs import AS_OF
from starblend.sources.feeds import FEEDS, REJECT_REASONS
from starblend.sources.tables import read_table
from starblend.streaming.ratings import RatingMeans
from tests.line_rules import validate_feed_lines, read_raw_feeds
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    make_ratings_df,
    run_sql,
    session_setting,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def delivery(tiny_dir, tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    for feed_name, lines in read_raw_feeds(tiny_dir).items():
        (delivery_dir / FEEDS[feed_name].file_name).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return delivery_dir


def run(*args):
    return cli.main([str(arg) for arg in args])


def read_prediction_rows(path):
    header, *lines = path.read_text("utf-8").splitlines()
    assert header == "user_id, business_id, prediction"
    return [
        (user, business, float(value))
        for user, business, value in (line.split(",") for line in lines)
    ]


def test_cf_command_writes_predictions_in_pair_order(
    spark, delivery, tiny_dir, tmp_path
):
    assert (
        run(
            "cf", delivery / "ratings.csv", delivery / "pairs.csv", tmp_path / "out.csv"
        )
        == 0
    )
    expected = sorted(collect_tuples(run_sql(files_sql.CF_RATING_JOB, tiny_dir)))
    assert read_prediction_rows(tmp_path / "out.csv") == [
        (row[1], row[2], pytest.approx(row[3])) for row in expected
    ]
    assert spark.read.parquet(f"{tmp_path}/out.csv.quarantine").count() > 0


def test_hybrid_command_accepts_file_and_field_name_overrides(
    spark, delivery, tiny_dir, tmp_path
):
    (delivery / "people.json").write_text(
        (delivery / "user.json").read_text().replace("member_since", "joined")
    )
    overrides = ["--file", "user=people.json", "--field", "user.member_since=joined"]
    options = [
        "--as-of",
        AS_OF,
        "--n-trees",
        4,
        "--max-depth",
        2,
        "--quarantine",
        tmp_path / "rejects",
        "--extended",
    ]
    assert (
        run(
            "hybrid",
            delivery,
            delivery / "pairs.csv",
            tmp_path / "out.csv",
            *overrides,
            *options,
        )
        == 0
    )
    rows = read_prediction_rows(tmp_path / "out.csv")
    assert [row[:2] for row in rows] == [
        row[2:4]
        for row in sorted(collect_tuples(run_sql(files_sql.READ_PAIRS, tiny_dir)))
    ]
    assert all(1 <= row[2] <= 5 for row in rows)
    rejected = [
        (feed, line_no, status)
        for feed, line_no, _, status, _ in validate_feed_lines(tiny_dir)
        if status in REJECT_REASONS
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").drop("raw_line"), rejected
    )


def test_strict_commands_fail_and_preserve_existing_output(
    spark, delivery, tmp_path, capsys
):
    (tmp_path / "out.csv").write_text("earlier")
    assert (
        run(
            "cf",
            delivery / "ratings.csv",
            delivery / "pairs.csv",
            tmp_path / "out.csv",
            "--strict",
        )
        == 1
    )
    assert run("check", delivery, tmp_path / "rejects", "--strict") == 1
    assert (
        capsys.readouterr().err.count("was rejected") == 2
        and (tmp_path / "out.csv").read_text() == "earlier"
    )


def test_query_command(spark, tiny_dir, tmp_path):
    assert run("query", "item_mean_rating", tiny_dir, tmp_path / "means") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/means"), ratings_sql.ITEM_MEAN_RATING, tiny_dir
    )
    with pytest.raises(SystemExit):
        run("query", "no_such_query", tiny_dir, tmp_path / "nothing")


def test_stream_command_processes_files_added_between_runs(
    spark, awkward_dir, tmp_path
):
    ratings = inputs.ratings(spark, awkward_dir)
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with session_setting(spark, provider_key, spark.conf.get(provider_key)):
        for predicate in ("seq < 0", "seq >= 0"):
            ratings.filter(predicate).write.mode("append").parquet(
                f"{tmp_path}/landing/ratings.parquet"
            )
            assert run("stream", "means", tmp_path / "landing", tmp_path / "means") == 0
    assert_matches_sql(
        RatingMeans(spark, f"{tmp_path}/means").read(),
        streams_sql.RATING_MEANS,
        awkward_dir,
    )


def test_refresh_command_builds_the_store(spark, awkward_dir, tmp_path):
    assert run("refresh", awkward_dir, tmp_path) == 0
    matrix = refresh.matrix_table(spark, f"{tmp_path}/ratings")
    assert_matches_sql(matrix.read(), streams_sql.RATING_MATRIX, awkward_dir)
    users, _ = refresh.profile_tables(spark, str(tmp_path))
    assert_same_rows(
        users.read(), run_sql(features_sql.LATEST_USER_PROFILES, awkward_dir)
    )


def test_evaluates_predictions_file_against_labelled_pairs(spark, tmp_path):
    (tmp_path / "out.csv").write_text(
        "user_id, business_id, prediction\nu,a,1.0\nu,a,4.0\nu,b,\n"
    )
    (tmp_path / "pairs.csv").write_text(
        "user_id,business_id,stars\nu,a,3\nu,a,5\nu,a,\nu,b,1\nu,c,1\n"
    )
    report = evaluate_predictions_file(
        spark, f"{tmp_path}/out.csv", f"{tmp_path}/pairs.csv"
    )
    assert collect_tuples(report) == [(2, 1.0, 0, 2, 0, 0, 0)]


def test_backfill_resumes_and_overwrites_only_requested_partitions(
    spark, awkward_dir, tmp_path
):
    pairs = read_table(spark, awkward_dir, "score_pairs")
    job = DailyBackfill(inputs.ratings(spark, awkward_dir), pairs, str(tmp_path))
    days = job.pending_days()
    job.run(days[1::2])
    first_run_mtimes = get_file_mtimes(tmp_path / f"request_date={days[1]}")
    assert job.run() == days[::2]
    mtimes = {day: get_file_mtimes(tmp_path / f"request_date={day}") for day in days}
    assert mtimes[days[1]] == first_run_mtimes and job.run() == []
    job.run([days[0]])
    assert [
        day
        for day in days
        if get_file_mtimes(tmp_path / f"request_date={day}") != mtimes[day]
    ] == days[:1]
    assert_matches_sql(job.read(), incremental_sql.DAILY_CF_BACKFILL, awkward_dir)


def test_merging_same_increment_twice_rewrites_no_files(spark, tmp_path):
    ratings = make_ratings_df(
        spark,
        [
            ("u", "a", 1.0),
            ("u", "b", 2.0),
            ("v", "a", 3.0),
            ("v", "b", 5.0),
            ("u", "a", 2.0),
        ],
    )
    matrix = refresh.matrix_table(spark, f"{tmp_path}/matrix")
    similarities = refresh.SimilarityStore(spark, f"{tmp_path}/similarities")
    predictions = refresh.prediction_table(spark, f"{tmp_path}/predictions")

    def merge(new_ratings, prediction_rows):
        refresh.merge_records(matrix, refresh.rating_records(new_ratings))
        similarities.merge(new_ratings)
        schema = "user_id string, business_id string, cf_prediction double, n_neighbors bigint"
        refresh.merge_predictions(predictions, make_df(spark, prediction_rows, schema))

    merge(ratings.filter("seq <= 3"), [("u", "a", None, 0), ("u", "b", 3.0, 1)])
    increment = ratings.filter("seq > 3"), [("u", "a", None, 0), ("u", "b", 3.001, 1)]
    merge(*increment)
    mtimes = get_file_mtimes(tmp_path)
    merge(*increment)
    assert get_file_mtimes(tmp_path) == mtimes
    assert collect_tuples(similarities.read()) == [("a", "b", 1, 2, 0.8)]
    assert_same_rows(predictions.read(), increment[1])
