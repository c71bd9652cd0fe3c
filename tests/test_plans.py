"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from starblend.queries import collaborative, features, ratings, recommendations
from tests.support import get_physical_plan, capture_write_plans, run_concurrently

QUERIES = [
    collaborative.item_cf_predict,
    collaborative.item_similarity,
    collaborative.similar_users_top_k,
    collaborative.user_cf_predict,
    recommendations.content_top_n,
    recommendations.item_cf_top_n,
    recommendations.city_top_items,
    features.pair_features,
    features.checkin_features,
    features.item_reaction_means,
    features.item_profile_features,
    ratings.cold_start_fallback,
    ratings.item_mean_rating,
    ratings.item_rating_stats,
    ratings.latest_ratings,
]


@pytest.fixture(scope="module")
def plan_of(spark, tiny_dir):
    plan_futures = run_concurrently(
        QUERIES, lambda query: get_physical_plan(query(spark, tiny_dir))
    )
    return lambda query: plan_futures[query].result()


@pytest.mark.parametrize("query", QUERIES)
def test_no_cross_joins_or_python_udfs_in_any_plan(spark, tiny_dir, query):
    with capture_write_plans() as plans:
        plans.append(get_physical_plan(query(spark, tiny_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", "".join(plans)
    )


@pytest.mark.parametrize(
    "query",
    [
        ratings.latest_ratings,
        ratings.item_mean_rating,
        features.checkin_features,
        features.item_profile_features,
    ],
)
def test_one_shuffle_after_partial_aggregation(plan_of, query):
    assert plan_of(query).count("Exchange") == 1 and "partial_" in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        collaborative.similar_users_top_k,
        recommendations.item_cf_top_n,
        recommendations.city_top_items,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan_of(
        ratings.item_mean_rating
    )
    assert "PushedFilters: [IsNotNull(stars)" in plan_of(ratings.item_mean_rating)
    assert "user_id" not in plan_of(features.item_reaction_means)
    assert "categories" not in plan_of(features.item_profile_features)


def test_pair_features_uses_two_joins(plan_of):
    assert plan_of(features.pair_features).count("Join ") == 2
