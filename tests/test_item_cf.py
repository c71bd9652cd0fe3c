"""Tests for item-based collaborative filtering against hand-computed results for a small rating matrix."""

import pytest
from pyspark.sql import functions as F
from starblend.operators.item_cf import NeighborIndex
from starblend.operators.ratings import default_rating
from tests.support import (
    assert_same_rows,
    make_df,
    make_pairs_df,
    make_ratings_df,
    collect_tuples,
)

MATRIX = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 4, "E": 5, "F": 5, "G": 4},
    "u2": {"A": 3, "B": 3, "C": 3, "D": 4, "E": 4, "F": 3},
    "u3": {"A": 1, "B": 2, "C": 5, "D": 4},
    "u4": {"B": 5, "C": 2, "D": 1, "E": 2, "F": 4, "G": 2, "H": 3},
    "u5": {"G": 4, "H": 2},
    "u6": {"H": 3},
    "u7": {"H": 3},
    "u8": {"I": 5},
}
# (user, business, actual stars, raw model score)
REQUESTS = [
    ("u4", "A", 4.0, 3.0),
    ("u3", "A", 1.0, 0.5),
    ("u5", "A", 2.0, 4.0),
    ("u8", "A", 1.0, 5.6),
    ("u9", "A", 5.0, 2.0),
    ("u1", "Z", 5.0, 4.0),
    ("u9", "Z", 1.0, 3.0),
]


def round_to_six_places(column):
    return F.round(column, 6)


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (user, item, float(stars))
        for user, user_ratings in MATRIX.items()
        for item, stars in user_ratings.items()
    ]
    return make_ratings_df(spark, rows)


@pytest.fixture(scope="module")
def index(ratings):
    return NeighborIndex.build(ratings)


def test_default_rating_is_mean_of_business_means(ratings):
    assert collect_tuples(
        default_rating(ratings).select(round_to_six_places("default_rating"), "n_items")
    ) == [(3.472222, 9)]


def test_neighbors_exclude_items_at_threshold_and_include_items_without_common_raters(
    spark, index
):
    neighbors = index.neighbors(make_pairs_df(spark, [("u4", "A"), ("u4", "A")]))
    assert_same_rows(
        neighbors.select("rank", "neighbor_id"),
        [(1, "B"), (2, "F"), (3, "H"), (4, "G")],
    )


def test_supports_integer_ids(spark):
    rows = [(1, 1, 10, 4.0), (2, 1, 20, 2.0), (3, 2, 30, 4.0)]
    ratings = make_df(
        spark, rows, "seq bigint, user_id int, business_id bigint, stars double"
    )
    pairs = make_df(spark, [(1, 30)], "user_id int, business_id bigint")
    assert collect_tuples(NeighborIndex.build(ratings).predict(pairs)) == [
        (1, 30, 4.0, 1, "neighbors")
    ]


def test_rejects_negative_threshold(spark, index):
    with pytest.raises(ValueError, match="thresholds"):
        index.predict(make_pairs_df(spark, []), threshold=-0.1)
