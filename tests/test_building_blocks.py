"""Test ordering, list intersection, connected components and feature expressions."""

import random
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, floor

from starblend.operators import features, rating_stats
from starblend.operators.checkins import checkin_features
from starblend.operators.components import connected_components
from starblend.operators.joins import intersect_lists
from starblend.operators.ordering import latest_by_key, number_rows, running_totals
from starblend.operators.ratings import ITEM, USER, paginate_baskets
from tests.support import (
    assert_same_rows,
    make_df,
    make_ratings_df,
    table,
    collect_tuples,
)


def test_latest_by_key_preserves_nulls_in_latest_record(spark):
    df = make_df(
        spark,
        [("k", 1, 4.0), ("k", 3, None), ("k", 2, 5.0)],
        "key string, seq bigint, value double",
    )
    assert collect_tuples(latest_by_key(df, ["key"])) == [("k", 3, None)]


def test_number_rows_supports_full_bigint_range(spark):
    positions = [
        -(2**63),
        -(2**48) - 1,
        -1,
        0,
        1,
        2**16 - 1,
        2**16,
        2**32,
        2**42,
        2**48,
        2**63 - 1,
    ]
    df = make_df(
        spark, list(product("ab", reversed(positions))), "key string, position bigint"
    )
    expected = [
        (key, position, row_number)
        for key in "ab"
        for row_number, position in enumerate(positions, 1)
    ]
    assert_same_rows(number_rows(df, "position", "number", ["key"]), expected)


def test_running_totals_accumulate_across_blocks(spark):
    amounts = [float(random.Random(seed).randint(-9, 9)) for seed in range(100)]
    df = make_df(spark, list(enumerate(amounts)), "place int, amount double")
    blocks = [floor(col("place") / 30), floor(col("place") / 10)]
    totals_df = running_totals(df, [], ["place"], blocks, {"total": col("amount")})
    assert_same_rows(totals_df, list(zip(range(100), amounts, accumulate(amounts))))


def test_intersect_lists_handles_shorter_list_on_either_side(spark):
    left_df = make_df(
        spark, [("a", 1), ("a", 2), ("a", 3), ("b", 2)], "left string, entry int"
    )
    right_df = make_df(spark, [("x", 2), ("x", 3), ("y", 9)], "right string, entry int")
    pairs_with_sizes = [("a", "x", 3, 2), ("b", "x", 1, 2), ("b", "y", 1, 1)]
    pairs_df = make_df(
        spark,
        pairs_with_sizes,
        "left string, right string, left_size int, right_size int",
    )
    intersection_df = intersect_lists(pairs_df, left_df, right_df).select(
        "left", "right", "entry"
    )
    assert_same_rows(intersection_df, [("a", "x", 2), ("a", "x", 3), ("b", "x", 2)])


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    chain, star = nodes[:300], nodes[300:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_baskets_are_paginated_in_sorted_order(spark):
    ratings_df = make_ratings_df(
        spark, [(user, "b", 3.0) for user in ("c1", "a1", "b2", "a1", "", "b1")]
    )
    expected = [("b", 1, ["", "a1"]), ("b", 2, ["b1", "b2"]), ("b", 3, ["c1"])]
    assert_same_rows(paginate_baskets(ratings_df, ITEM, USER, page_size=2), expected)


def test_checkin_feature_edge_cases(spark):
    cases = {
        "day tie goes to the first written": (
            {"Fri-20": 3, "Mon-9": 2, "Mon-20": 1},
            (6, 3.0, 5, 20),
        ),
        "a day with count 0 is in the divisor": (
            {"Sun-23": 2, "Sat-x": 2, "Wed-1": 0},
            (4, 4 / 3, 7, 23),
        ),
        "an unknown day still sets the hour": (
            {"Xyz-7": 5, "Tue-x": 2},
            (2, 2.0, 2, 7),
        ),
        "an unreadable hour is 0": ({"Sat-x": 2}, (2, 2.0, 6, 0)),
        "no known day": ({"Xyz-7": 5}, (0, 0.0, None, 7)),
        "no entry": ({}, (0, 0.0, None, None)),
    }
    rows = [
        (seq, name, list(counts.items()))
        for seq, (name, (counts, _)) in enumerate(cases.items())
    ]
    expected = [(name, *values) for name, (_, values) in cases.items()]
    assert_same_rows(checkin_features(table(spark, "checkins", rows)), expected)


def test_rating_statistics(spark):
    stars = {"varied": [5, 2, 5, 2, 1, 4], "constant": [4, 4], "zero mean": [1, -1]}
    reviews_df = make_ratings_df(
        spark,
        [
            ("u", item, float(value))
            for item, values in stars.items()
            for value in values
        ],
    )
    stats_by_item = {
        row[0]: row[1:]
        for row in collect_tuples(rating_stats.item_rating_stats(reviews_df))
    }
    assert stats_by_item["varied"] == pytest.approx(
        (6, 1, 5, 1.572330, 3, -0.019056, -1.668729, 0.496525, 5), abs=1e-6
    )
    assert stats_by_item["constant"] == (2, 4, 4, 0, 4, None, None, 0, 4)
    assert stats_by_item["zero mean"] == (2, -1, 1, 1, 0, 0, -2, None, 1)


def test_tip_features_count_distinct_businesses(spark):
    dates = [date(2024, 1, 1), date(2024, 1, 22), date(2023, 12, 31), date(2024, 1, 31)]
    tips_df = table(spark, "tips", list(zip("AABA", ("u1", "u1", "u1", "u2"), dates)))
    assert_same_rows(
        features.user_tip_features(tips_df, date(2024, 2, 1)),
        [("u1", 10, 2), ("u2", 1, 1)],
    )
    assert_same_rows(features.item_tip_features(tips_df), [("A", 3, 2), ("B", 1, 1)])
