"""Test that estimates are close to exact values and matrix factorization beats the baseline on held-out pairs."""

from bisect import bisect_left, bisect_right
from math import sqrt
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starblend.operators.audits import estimate_item_audience
from starblend.operators.factorization import (
    FactorSettings,
    matrix_factorization_predict,
    solve_factors,
)
from starblend.operators.item_cf import NeighborIndex
from starblend.queries import (
    audits,
    audits_sql,
    collaborative,
    collaborative_sql,
    ratings_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_pairs_df,
    make_ratings_df,
    run_sql,
    capture_write_row_counts,
    collect_tuples,
)


def test_sampled_predictions_are_exact_for_light_users_and_close_for_heavy_users(
    spark, large_dir
):
    exact = {
        row[0]: row[3:5]
        for row in collect_tuples(run_sql(collaborative_sql.ITEM_CF_PREDICT, large_dir))
    }
    history_sizes = {
        user: n
        for user, _, n in collect_tuples(run_sql(ratings_sql.USER_BASKETS, large_dir))
    }
    rows = collaborative.approx_cf_predict(spark, large_dir).collect()
    assert sorted(row.seq for row in rows) == sorted(exact)
    assert all(
        0 <= row.n_neighbors <= row.n_history == history_sizes.get(row.user_id, 0)
        for row in rows
    )
    light_rows = [row for row in rows if row.n_history <= 100]
    heavy_rows = [row for row in rows if row.n_history > 100]
    assert_same_rows(
        [(row.seq, *row[4:]) for row in light_rows],
        [(row.seq, *exact[row.seq]) for row in light_rows],
    )
    assert (
        0
        < fmean(abs(row.cf_prediction - exact[row.seq][0]) for row in heavy_rows)
        < 0.25
    )
    neighbor_count_error = sum(
        abs(row.n_neighbors - exact[row.seq][1]) for row in heavy_rows
    )
    assert neighbor_count_error < 0.25 * sum(exact[row.seq][1] for row in heavy_rows)


@pytest.mark.parametrize("block", [50, 1_000])
def test_sample_is_representative_of_history_despite_edge_case_rows(spark, block):
    history = [("u", f"b{i}", 2.0 if i % 4 else 5.0) for i in range(400)]
    edge_case_rows = [
        ("u", "b0", 5.0),
        ("u", "unrated", None),
        ("u", "b1", float("nan")),
        ("U", "b2", 2.0),
    ]
    pairs_df = make_pairs_df(
        spark, [("u", "b0"), ("u", "b1"), ("u", "b1"), ("u", "unrated"), ("", "b0")]
    )
    estimates_df = NeighborIndex.build(
        make_ratings_df(spark, history + edge_case_rows), block=block
    ).estimate(pairs_df, sample_size=20)
    expected = [
        (400, 5.0, 100),
        (400, 2.0, 300),
        (400, 2.0, 300),
        (400, 1105 / 401, 0),
        (0, 2.75, 0),
    ]
    assert_same_rows(estimates_df.drop(*pairs_df.columns), expected)


def test_estimate_computes_similarities_only_for_sampled_items(spark):
    ratings_df = make_ratings_df(
        spark,
        [
            (user, f"b{n}", 1.0 + n * len(user) % 5)
            for user in ("u", "uu")
            for n in range(600)
        ],
    )
    pairs_df = make_pairs_df(spark, [("u", f"b{n}") for n in range(50)])
    with capture_write_row_counts() as exact_writes:
        NeighborIndex.build(ratings_df, pairs_df).predict(pairs_df)
    with capture_write_row_counts() as sampled_writes:
        NeighborIndex.build(ratings_df, pairs_df).estimate(pairs_df)
    assert (
        "links" not in dict(sampled_writes)
        and sum(dict(sampled_writes)["candidates"])
        == 50 * 100
        < sum(dict(exact_writes)["links"]) / 5
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sorted_values_expr = "list(value ORDER BY value) FILTER (dataset = 'train' AND counts AND value IS NOT NULL)"
    sql = f"SELECT feature, coalesce({sorted_values_expr}, []) FROM ({audits_sql.FEATURE_VALUES}) GROUP BY feature"
    values_by_feature = dict(collect_tuples(run_sql(sql, data_dir)))
    rows = collect_tuples(audits.approx_feature_quantiles(spark, data_dir))
    assert len(rows) == 18 * 7
    for feature, percentile, n, value in rows:
        values = values_by_feature[feature]
        tolerance = 0.005 * n + 1
        assert n == len(values) and (value is None) == (n == 0)
        if n:
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
            )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_small_audience_estimates_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        audits.approx_item_audience(spark, data_dir),
        audits_sql.EXACT_ITEM_AUDIENCE,
        data_dir,
    )


def test_large_audience_estimates_are_close_and_ignore_duplicates_and_order(spark):
    def make_visits_df(start, end):
        return spark.range(start, end).selectExpr(
            "'b' AS business_id", "string(id) AS user_id", "4d AS stars"
        )

    ratings_df = make_visits_df(0, 200_000)
    tips_df = make_visits_df(150_000, 300_000)
    (baseline,) = collect_tuples(estimate_item_audience(ratings_df, tips_df))
    assert baseline[1:] == pytest.approx((200_000, 150_000, 300_000), rel=0.03)
    assert collect_tuples(
        estimate_item_audience(
            ratings_df.union(ratings_df).repartition(3), tips_df.coalesce(1)
        )
    ) == [baseline]


def test_factorization_beats_baseline_and_cold_start_pairs_fall_back(spark, sample_dir):
    labelled_sql = f"({ratings_sql.COLD_START_FALLBACK}) JOIN score_pairs USING (seq)"
    expected = collect_tuples(
        run_sql(f"SELECT seq, fallback, source, stars FROM {labelled_sql}", sample_dir)
    )
    actual = {
        row.seq: row
        for row in collaborative.matrix_factorization_predict(
            spark, sample_dir
        ).collect()
    }
    assert len(actual) == len(expected)
    squared_errors = []
    for seq, fallback, source, stars in expected:
        row = actual[seq]
        assert (
            row.source == source.replace("known", "factors")
            and 1 <= row.prediction <= 5
        )
        if source != "known":
            assert row.prediction == pytest.approx(min(5, max(1, fallback)))
        elif stars is not None:
            squared_errors.append(
                ((row.prediction - stars) ** 2, (fallback - stars) ** 2)
            )
    model_rmse, baseline_rmse = (sqrt(fmean(errors)) for errors in zip(*squared_errors))
    assert model_rmse < 0.95 * baseline_rmse


def test_sharded_factors_learn_interactions_that_biases_cannot(spark):
    ratings_df = spark.range(3600).selectExpr(
        "id AS seq",
        "string(id div 60) AS user_id",
        "string(id % 60) AS business_id",
        "1d + 4 * ((id div 60 + id) % 2) AS stars",
    )
    is_held_out = pmod(xxhash64("seq"), lit(10)) == 0
    settings = FactorSettings(regularization=0.05, shard_size=30)
    predictions_df = matrix_factorization_predict(
        ratings_df.filter(~is_held_out), ratings_df.filter(is_held_out), settings
    )
    assert (
        predictions_df.agg(F.max(F.abs(col("prediction") - col("stars")))).first()[0]
        < 0.5
    )


def test_solve_factors_matches_least_squares_for_small_and_large_groups(spark):
    rng = np.random.default_rng(0)
    samples_by_id = {
        key: rng.normal(size=(size, 11))
        for key, size in (("small", 1), ("large", 5_000))
    }
    rows = [
        (key, row[:10], row[10])
        for key, samples in samples_by_id.items()
        for row in samples.tolist()
    ]
    df = make_df(
        spark, rows, "id string, given array<double>, residual double"
    ).repartition(5)
    for key, factors in collect_tuples(
        solve_factors(df, "id", "given", FactorSettings())
    ):
        fixed_factors = samples_by_id[key][:, :10]
        residuals = samples_by_id[key][:, 10]
        expected = np.linalg.solve(
            fixed_factors.T @ fixed_factors + 0.3 * len(fixed_factors) * np.eye(10),
            fixed_factors.T @ residuals,
        )
        assert factors == pytest.approx(expected)


def test_factorization_scores_all_edge_case_pairs(spark, awkward_dir):
    predictions = collect_tuples(
        collaborative.matrix_factorization_predict(spark, awkward_dir)
    )
    fallbacks = collect_tuples(run_sql(ratings_sql.COLD_START_FALLBACK, awkward_dir))
    assert_same_rows(
        [row[:4] for row in predictions],
        [(*row[:3], row[4].replace("known", "factors")) for row in fallbacks],
    )
    assert all(1 <= row[4] <= 5 for row in predictions)


def test_factorization_without_ratings(spark):
    predictions_df = matrix_factorization_predict(
        make_ratings_df(spark, [("u", "b", None)]), make_pairs_df(spark, [("u", "b")])
    )
    assert collect_tuples(predictions_df) == [(1, "u", "b", "cold_user", None)]
