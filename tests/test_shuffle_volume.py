"""Tests that shuffle volume scales with the ratings and requests, not with the much larger number of derived pairs."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, posexplode, spark_partition_id

from starblend.operators import joins, overlaps
from starblend.operators.factorization import FactorSettings, solve_factors
from starblend.operators.item_cf import NeighborIndex
from starblend.operators.overlaps import BLOCK_SIZE, Overlaps
from starblend.queries import (
    collaborative,
    collaborative_sql,
    evaluation,
    evaluation_sql,
    incremental,
    incremental_sql,
    recommendations,
    recommendations_sql,
)
from starblend.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_shuffle_metrics,
    capture_write_shuffle_sizes,
    collect_tuples,
    write_tables,
)

N_USERS, HISTORY, N_REQUESTS = 30, 80, 30
N_RATINGS = N_USERS * HISTORY + BLOCK_SIZE + 1

CASES = [
    (incremental.similarity_refresh, incremental_sql.SIMILARITY_REFRESH),
    (incremental.prediction_table_refresh, incremental_sql.PREDICTION_TABLE_REFRESH),
    (incremental.daily_cf_backfill, incremental_sql.DAILY_CF_BACKFILL),
    (evaluation.cf_threshold_sweep, evaluation_sql.CF_THRESHOLD_SWEEP),
    (collaborative.item_neighbors, collaborative_sql.ITEM_NEIGHBORS),
    (collaborative.co_rating_stats, collaborative_sql.CO_RATING_STATS),
    (collaborative.item_cf_predict, collaborative_sql.ITEM_CF_PREDICT),
]


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write short histories (94,800 pairs, 72,000 comparisons) and one long history that slightly overlaps them."""
    rng = random.Random(1)
    days = [datetime(2023, 6, 1)] * 9 + [datetime(2024, 1, 5)]
    rated = [
        (f"u{user}", item)
        for user in range(N_USERS)
        for item in rng.sample(range(3_000), HISTORY)
    ]
    rated += [("heavy", item) for item in range(2_800, 2_801 + BLOCK_SIZE)]
    ratings = [
        (seq, user, f"b{item}", float(rng.randint(1, 5)), rng.choice(days))
        for seq, (user, item) in enumerate(rated)
    ]
    user_ids = ["heavy", *(f"u{user}" for user in range(N_USERS))] * N_REQUESTS
    pairs = [
        (seq, user, f"b{rng.choice(rated)[1]}", 3.0, datetime(2024, 1, 9))
        for seq, user in enumerate(user_ids)
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"), {"ratings": ratings, "score_pairs": pairs}
    )


def assert_shuffles_at_most(spark, query, sql, data_dir, max_rows):
    """Assert that the result matches `sql` and no shuffle exceeds the larger of `max_rows` and the result row count."""
    with capture_write_shuffle_sizes() as shuffle_sizes:
        result = materialize(query(spark, data_dir), "result")
    assert_matches_sql(result, sql, data_dir)
    assert max(shuffle_sizes) <= max(max_rows, result.count())


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_individual_pairs_are_not_shuffled(spark, busy_dir, no_broadcasts, query, sql):
    assert_shuffles_at_most(spark, query, sql, busy_dir, 5 * N_RATINGS)


def test_hot_member_is_partially_aggregated_before_shuffle(spark, no_broadcasts):
    n = 10_000
    columns = "id AS group", "explode(array(0, 1 + id % 1000)) AS member", "2d AS value"
    sums = (
        Overlaps(spark.range(n).selectExpr(*columns), with_self=True)
        .sums()
        .select("a", "b", "n_common", "sum_xy")
    )
    other_pairs = [(a, b, 10, 40.0) for b in range(1, 1_001) for a in (0, b)]
    assert_same_rows(sums, [(0, 0, n, 4.0 * n), *other_pairs])
    assert max(collect_shuffle_metrics(sums)) == n


def test_explode_and_lookup_spreads_hot_key_across_partitions(spark, no_broadcasts):
    columns = (
        "id",
        "if(id % 2 = 0, -1, id) AS owner",
        "sequence(id, id + 2) AS entry",
        "array(7, 8, 9) AS extra",
    )
    df = spark.range(4_000).selectExpr(*columns)
    lookup_df = spark.range(0, 4_000, 3).selectExpr(
        "explode(array(-1, id)) AS owner", "id AS entry", "-id AS value"
    )
    actual = joins.explode_and_lookup(
        df, ["entry", "extra"], lookup_df, "owner", [-1], like=df
    )
    expected = df.selectExpr("id", "owner", "inline(arrays_zip(entry, extra))").join(
        lookup_df, ["owner", "entry"], "left"
    )
    assert_same_rows(actual, expected.select(actual.columns))
    assert (
        max(
            size
            for _, size in collect_tuples(actual.groupBy(spark_partition_id()).count())
        )
        < 1.5 * 12_000 / 8
    )


def test_factors_are_solved_without_shuffling_a_matrix_per_rating(spark, no_broadcasts):
    """One hot ID has 10% of the rows. Every other ID has at most one row per partition."""
    columns = (
        "if(id % 10 = 0, -1, id % 5000) AS id",
        "array_repeat(float(1), 10) AS given",
        "2d AS residual",
    )
    with capture_write_shuffle_sizes("dataSize") as shuffle_bytes:
        factors = solve_factors(
            spark.range(0, 40_000, 1, 8).selectExpr(*columns),
            "id",
            "given",
            FactorSettings(),
        )
    expected = {
        key: pytest.approx([2 / 10.3] * 10) for key in range(-1, 5_000) if key % 10
    }
    assert (
        factors.count() == len(expected) and dict(collect_tuples(factors)) == expected
    )
    assert max(shuffle_bytes) < 150 * 40_000


def test_only_top_content_matches_are_shuffled(spark, tmp_path, no_broadcasts):
    """Each user matches all 100 category sets in their city. A set has two businesses; a user rates one or both."""
    profiles = [
        {
            "seq": i,
            "business_id": f"b{i}",
            "city": f"c{i % 2}",
            "categories": f"food,x{i % 200}",
            "is_open": 1,
        }
        for i in range(400)
    ]
    rated = [
        (user, (user + offset) % 400) for user in range(300) for offset in (0, 2, 200)
    ]
    ratings = [
        (seq, f"u{user}", f"b{item}", 1.0 + seq % 5)
        for seq, (user, item) in enumerate(rated)
    ]
    data_dir = write_tables(
        tmp_path, {"business_profiles": profiles, "ratings": ratings}
    )
    assert_shuffles_at_most(
        spark,
        recommendations.content_top_n,
        recommendations_sql.CONTENT_TOP_N,
        data_dir,
        9_000,
    )


def make_ratings_with_history_lengths(spark, lengths, n_items):
    """Generate synthetic ratings in which user `n` rates `lengths[n]` distinct businesses."""
    users = spark.range(1).select(posexplode(lit(lengths)).alias("number", "length"))
    exploded = users.selectExpr("number", "explode(sequence(1, length)) AS at")
    id_columns = (
        "md5(string(number)) AS user_id",
        f"md5(string((number * 97 + at) % {n_items})) AS business_id",
    )
    columns = (
        "number * 100000L + at AS seq",
        *id_columns,
        "1d + pmod(hash(number, at), 5) AS stars",
    )
    return materialize(exploded.selectExpr(*columns), "ratings")


@pytest.mark.parametrize("n_groups", [100, 300])
def test_pairs_per_task_stay_bounded_as_input_grows(spark, monkeypatch, n_groups):
    monkeypatch.setattr(overlaps, "PAIRS_PER_TASK", 20_000, raising=False)
    df = spark.range(70 * n_groups).selectExpr(
        "id AS member", "id div 70 AS group", "2d AS value"
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            Overlaps(df).sums().groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == n_groups * 70 * 69 // 2
        and max(partition_sizes) < 30_000
    )


def test_explode_and_lookup_avoids_sort_and_spreads_null_arrays_across_partitions(
    spark, no_broadcasts
):
    df = spark.range(4_000).selectExpr(
        "id", "if(id < 40, id, null) owner", "if(id < 40, array(1, 2), null) entry"
    )
    lookup_df = spark.range(40).selectExpr("id AS owner", "1 AS entry", "-id AS value")
    actual = joins.explode_and_lookup(df, ["entry"], lookup_df, "owner", [3], like=df)
    exploded_rows = [
        (i, entry, value) for i in range(40) for entry, value in ((1, -i), (2, None))
    ]
    assert_same_rows(
        actual.select("id", "entry", "value"),
        exploded_rows + [(i, None, None) for i in range(40, 4_000)],
    )
    assert (
        max(
            size
            for _, size in collect_tuples(actual.groupBy(spark_partition_id()).count())
        )
        < 1.5 * 4_040 / 8
    )
    assert (
        "Sort" not in get_physical_plan(actual)
        and len(collect_shuffle_metrics(actual)) == 2
    )


@pytest.mark.parametrize(("n_others", "are_sparse"), [(8, True), (1, False)])
def test_long_histories_are_expanded_only_if_they_add_few_pairs(
    spark, n_others, are_sparse
):
    index = NeighborIndex.build(
        make_ratings_with_history_lengths(
            spark, [1_200] * 2 + [1_000] * n_others, 1_200
        )
    )
    assert (
        index.links.are_sparse
        == (index.longest_history <= index.short_history)
        == are_sparse
    )


@pytest.fixture(scope="module")
def asked_index(spark):
    """Return a neighbor index of 40 users with 60 ratings each, and 2,400 request pairs."""
    ratings = make_ratings_with_history_lengths(spark, [60] * 40, 500)
    return NeighborIndex.build(ratings), ratings.select("user_id", "business_id")


def test_additional_thresholds_do_not_increase_shuffled_rows(
    asked_index, no_broadcasts
):
    index, pairs = asked_index
    single_df, multi_df = (
        index.answer_at(pairs, thresholds)
        for thresholds in ([0], [0, 0.2, 0.4, 0.6, 0.8, 0.9])
    )
    assert sum(collect_shuffle_metrics(multi_df)) == sum(
        collect_shuffle_metrics(single_df)
    )


def test_history_ids_are_not_shuffled_with_each_request(asked_index, no_broadcasts):
    index, pairs = asked_index
    n_comparisons, id_bytes = 2_400 * 60, 40
    assert (
        max(collect_shuffle_metrics(index.neighbors(pairs), "dataSize"))
        < n_comparisons * id_bytes
    )


@pytest.mark.parametrize("min_common", [1, 2, 3])
def test_members_of_different_oversized_groups_are_not_joined_pairwise(
    spark, no_broadcasts, min_common
):
    """All 1,240 members are in one of 40 oversized groups. Nearly all 65,250 small-group pairs span two of them."""
    rng = random.Random(2)
    rows = [(member, -1 - member % 40) for member in range(1_240)]
    rows += [
        (member, group)
        for group in range(150)
        for member in rng.sample(range(1_240), 30)
    ]
    df = make_df(
        spark,
        [(*row, float(rng.randint(1, 5))) for row in rows],
        "member int, group int, value double",
    )
    with capture_write_shuffle_sizes() as shuffle_sizes:
        actual = materialize(Overlaps(df, min_common, block=30).sums(), "result")
    expected = overlaps.aggregate_pairs(
        df.toDF("a", "group", "x")
        .join(df.toDF("b", "group", "y"), "group")
        .filter("a < b")
    )
    assert_same_rows(actual, expected.filter(col("n_common") >= min_common))
    assert max(shuffle_sizes) < 25_000


def test_long_history_shuffles_only_requested_links(spark, no_broadcasts):
    """Short histories shuffle all similarity links once, in both directions. The long history adds far fewer rows."""
    ratings = make_ratings_with_history_lengths(spark, [101] + [100] * 60, 2_000)
    pairs = materialize(
        ratings.filter("seq % 100000 = 1").select("user_id", "business_id"), "pairs"
    )
    index = NeighborIndex.build(ratings, block=100)
    predictions = index.answer(pairs)
    n_links = index.links.stored.count()
    assert_same_rows(predictions, NeighborIndex.build(ratings).answer(pairs))
    assert sum(size > n_links for size in collect_shuffle_metrics(predictions)) == 1
