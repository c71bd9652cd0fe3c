"""Test that comparing equivalence classes preserves results and keeps materialized rows linear in the input size."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starblend.operators import classes
from starblend.operators.classes import Classes
from starblend.operators.clusters import similar_item_clusters
from starblend.operators.item_cf import NeighborIndex, item_cf_predict
from starblend.operators.overlaps import Overlaps
from starblend.operators.ratings import ITEM, USER
from starblend.operators.user_cf import user_cf_predict
from starblend.queries import collaborative_sql, inputs
from starblend.sources.scratch import materialize
from starblend.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    capture_write_row_counts,
    collect_tuples,
    write_tables,
)

BLOCK_SIZE = 12
CASES = [
    "predict",
    "loose",
    "neighbors",
    "backfill",
    "sums",
    "baskets",
    "items",
    "users",
    "peers",
    "votes",
]


def make_skewed_tables():
    """Build sparse ratings skewed by four heavy users and four popular businesses with few distinct star values."""
    rng = random.Random(5)
    users = [f"u{n}" for n in range(110)]
    items = [f"b{n}" for n in range(110)]
    dense_pairs = [(user, item) for user in users[:4] for item in items] + [
        (user, item) for item in items[:4] for user in users
    ]
    ratings = [
        (*pair, rng.choice([1.0, 4.0, 4.5]))
        for pair in dense_pairs
        if rng.random() < 0.8
    ]
    ratings += [
        (users[4], item, rng.choice([2.0, 5.0])) for item in rng.sample(items, 15)
    ]
    ratings += [
        (rng.choice(users), rng.choice(items), float(rng.randint(1, 5)))
        for _ in range(330)
    ]
    query_pairs = [
        (user, item, None)
        for user in (*users[:2], users[4])
        for item in [*items, "new"]
    ]
    query_pairs += [
        (rng.choice(users), rng.choice(items[: rng.choice([4, 110])]), None)
        for _ in range(300)
    ]

    def add_seq_and_timestamp(rows):
        day_offsets = [0] * 12 + [1, 2, 3]
        return [
            (seq, *row, datetime(2024, 1, 1) + timedelta(rng.choice(day_offsets)))
            for seq, row in enumerate(rows)
        ]

    score_pairs = [
        (*row[:-1], datetime(2024, 1, rng.randint(2, 5)))
        for row in add_seq_and_timestamp(query_pairs)
    ]
    return {"ratings": add_seq_and_timestamp(ratings), "score_pairs": score_pairs}


@pytest.mark.parametrize("most_crowds", [1, 100])
def test_individual_and_expanded_pairs_match_brute_force(
    spark, monkeypatch, no_broadcasts, most_crowds
):
    monkeypatch.setattr(classes, "MAX_DEFINING_CROWDS", most_crowds)
    monkeypatch.setattr(classes, "PAGE_MEMBERS", 3)
    rng, vectors = random.Random(0), defaultdict(dict)
    for group, size in enumerate((40, 36, 17, 9, 5, 4, 3, 2)):
        for member in rng.sample(range(42), size):
            vectors[member][group] = rng.randint(1, 2)
    shared_groups = {
        pair: vectors[pair[0]].keys() & vectors[pair[1]].keys()
        for pair in combinations(sorted(vectors), 2)
    }
    expected = [
        (a, b, len(groups), sum(vectors[a][g] * vectors[b][g] for g in groups))
        for (a, b), groups in shared_groups.items()
    ]
    rows = [
        (member, group, value)
        for member, vector in vectors.items()
        for group, value in vector.items()
    ]
    member_classes = Classes.of(
        Overlaps(make_df(spark, rows, "member int, group int, value int"), 2, block=6)
    )
    terms = {"product": col("x") * col("y")}
    individual_df = member_classes.sums(terms).drop("class_a", "class_b")
    actual = collect_tuples(
        individual_df.union(
            member_classes.expand(member_classes.between.sums(terms), individual_df)
        )
    )
    assert_same_rows(
        [(*sorted(row[:2]), *row[2:]) for row in actual],
        [row for row in expected if row[2] >= 2],
    )
    assert member_classes.members.isEmpty() == (most_crowds == 1)


def test_smaller_groups_that_would_fragment_classes_do_not_define_them(spark):
    dense_df = spark.range(2 * 4_000).selectExpr(
        "id div 2", "id % 2", "pmod(hash(id), 5)"
    )
    sparse_df = spark.range(60 * 4_000).filter("pmod(xxhash64(id), 40) = 0")
    df = dense_df.union(
        sparse_df.selectExpr("id div 60", "2 + id % 60", "pmod(hash(id), 5)")
    )
    members_df = Classes.of(
        Overlaps(df.toDF("member", "group", "value"), 2, block=50)
    ).members
    assert collect_tuples(
        members_df.agg(count("*"), count_distinct("class"), count_distinct("pattern"))
    ) == [(4_000, 25, 1)]


def make_two_heavy_user_ratings(spark, n):
    """Build ratings where two heavy users define 25 classes. Businesses 25 apart get 1 and 5 stars from a third user."""
    heavy_df = spark.range(2 * n).selectExpr(
        "'heavy-' || id % 2", "id div 2", "1d + id div if(id % 2 = 0, 2, 10) % 5"
    )
    light_df = spark.range(n).selectExpr(
        "id div 50 || '/' || id % 25", "id", "1d + 4 * (id div 25 % 2)"
    )
    return materialize(
        heavy_df.union(light_df).toDF(USER, ITEM, "stars").withColumn("seq", lit(1)),
        "ratings",
    )


def get_max_row_count(writes):
    return max(sum(row_counts) for _, row_counts in writes)


def test_item_cf_scales_linearly_when_two_heavy_users_rate_every_business(spark):
    """The input implies 1.8 billion edges. A business's neighbors are its class, minus the one sharing its third rater."""
    n = 60_000
    ratings_df = make_two_heavy_user_ratings(spark, n)
    with capture_write_row_counts() as writes:
        predictions_df = item_cf_predict(
            ratings_df, ratings_df.filter("user_id = 'heavy-0'")
        )
    # These businesses have three identical ratings (zero variance), so they don't even correlate with themselves.
    has_zero_variance = (col(ITEM) % 50).isin(0, 49).cast("int")
    grouped = predictions_df.groupBy(
        F.round(col("cf_prediction") - col("stars"), 8) == 0,
        col("n_neighbors") + has_zero_variance,
    )
    assert collect_tuples(grouped.count()) == [(True, n // 25 - 1, n)]
    assert get_max_row_count(writes) <= 4 * n


def test_many_small_classes_are_compared_in_balanced_tasks(spark):
    """Five users with uncorrelated ratings put nearly every business in a singleton class."""
    columns = (
        "id seq",
        "'heavy-' || id % 5 user_id",
        "string(id div 5) business_id",
        "1d + pmod(hash(id), 5) stars",
    )
    ratings_df = spark.range(0, 750, 1, 1).selectExpr(*columns)
    with capture_write_row_counts() as writes:
        NeighborIndex.build(ratings_df, block=100).answer(ratings_df.drop("stars"))
    row_counts = dict(writes)["met-classes"]
    assert (
        sum(row_counts) > 90_000
        and max(row_counts)
        < 2 * sum(row_counts) / spark.sparkContext.defaultParallelism
    )


def test_materialized_rows_are_bounded_by_total_neighbor_list_length(spark):
    n = 5_000
    ratings_df = make_two_heavy_user_ratings(spark, n)
    pairs_df = ratings_df.filter("user_id = 'heavy-0' AND business_id % 10 = 3")
    with capture_write_row_counts() as writes:
        neighbors_df = NeighborIndex.build(ratings_df, pairs_df).neighbors(pairs_df)
    summary_df = neighbors_df.groupBy(ITEM).agg(
        count("*"), F.max("rank"), F.max((col(ITEM) - col("neighbor_id")) % 25)
    )
    assert collect_tuples(summary_df.drop(ITEM).distinct()) == [
        (n // 25 - 1, n // 25 - 1, 0)
    ]
    assert get_max_row_count(writes) == n // 10 * (n // 25 - 1)


@pytest.fixture(scope="module")
def three_famous(spark):
    """Build 60,000 users' ratings of three businesses: ascending for even users, descending for odd, in steps of 1 or 2."""
    stars_expr = (
        "3d + (id % 3 - 1) * if(id div 3 % 2 = 0, 1, -1) * (1 + id div 6 % 2) AS stars"
    )
    return materialize(
        spark.range(180_000).selectExpr(
            "id seq", "id div 3 user_id", "id % 3 business_id", stars_expr
        ),
        "all",
    )


def test_user_cf_aggregates_neighbor_contributions_by_class(three_famous):
    with capture_write_row_counts() as writes:
        predictions_df = user_cf_predict(
            three_famous, three_famous.filter("business_id = 1")
        )
    assert_same_rows(
        predictions_df.groupBy(F.round("cf_prediction", 9), "n_neighbors").count(),
        [(3.0, 29_999, 60_000)],
    )
    assert get_max_row_count(writes) <= 180_000


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def test_connect_preserves_connected_components_of_valid_edges(spark, no_broadcasts):
    """Check 400 disjoint graphs of up to four classes each, with 0% to 100% of their edges excluded."""
    rng = random.Random(3)
    members = []
    class_pairs = []
    excluded_edges = []
    valid_edges = []
    for _ in range(400):
        graph_classes, exclusion_rate = [], rng.choice([0, 0.3, 0.6, 0.8, 0.9, 1])
        for size in rng.choices(range(1, 6), k=rng.randint(1, 4)):
            graph_classes.append(range(len(members), len(members) + size))
            members += [(member, graph_classes[-1][0]) for member in graph_classes[-1]]
        for left, right in (
            pair
            for pair in combinations_with_replacement(graph_classes, 2)
            if rng.random() < 0.5
        ):
            class_pairs.append((left[0], right[0]))
            for pair in ((a, b) for a in left for b in right if a < b):
                (
                    excluded_edges if rng.random() < exclusion_rate else valid_edges
                ).append(pair)
    member_classes = Classes(
        make_df(spark, members, "member long, class long"), None, None, None
    )
    edges_df = member_classes.connect(
        *(
            make_df(spark, pairs, "a long, b long")
            for pairs in (class_pairs, excluded_edges)
        )
    )
    assert find_connected_components(
        collect_tuples(edges_df)
    ) == find_connected_components(valid_edges)


def test_class_based_clusters_match_reference_sql(spark, tmp_path):
    """Six heavy users rate most businesses in one of nine patterns, while light users both add and remove edges."""
    rng = random.Random(8)
    items = [f"b{n}" for n in range(70)]
    patterns = [[float(rng.randint(1, 5)) for _ in range(6)] for _ in range(9)]
    dense_ratings = [
        (f"heavy{user}", item, stars)
        for item in items
        for user, stars in enumerate(rng.choice(patterns))
    ]
    ratings = [rating for rating in dense_ratings if rng.random() < 0.85]
    ratings += [
        (f"u{user}", item, float(rng.randint(1, 5)))
        for user in range(60)
        for item in rng.sample(items, 9)
    ]
    data_dir = write_tables(
        tmp_path, {"ratings": [(seq, *rating) for seq, rating in enumerate(ratings)]}
    )
    with capture_write_row_counts() as writes:
        clusters_df = similar_item_clusters(
            inputs.matrix(spark, data_dir), block=BLOCK_SIZE
        )
    assert "class-edges" in dict(writes)
    assert_matches_sql(clusters_df, collaborative_sql.SIMILAR_ITEM_CLUSTERS, data_dir)


def test_clustering_avoids_materializing_all_edges(spark):
    """Five users give ascending ratings to even businesses and descending to odd ones, implying 900 million edges.

    Businesses two apart get opposite ratings from a sixth user, so each business is missing one edge within its class.
    """
    n = 60_000
    heavy_df = spark.range(5 * n).selectExpr(
        "'heavy-' || id % 5", "id div 5", "3d + (id % 5 - 2) * pow(-1, id div 5)"
    )
    light_df = spark.range(n).selectExpr(
        "id div 4 || '/' || id % 2", "id", "1d + 4 * (id div 2 % 2)"
    )
    matrix_df = materialize(
        heavy_df.union(light_df).toDF(USER, ITEM, "stars"), "ratings"
    )
    with capture_write_row_counts() as writes:
        clusters_df = similar_item_clusters(matrix_df)
    grouped = clusters_df.groupBy(
        col("cluster_id") == col(ITEM) % 2, "cluster_size", "n_links"
    )
    assert collect_tuples(grouped.count()) == [(True, n // 2, n // 2 - 2, n)]
    assert get_max_row_count(writes) <= 6 * n
