"""Tests that content recommendations stay exact when broad categories are pruned, and scale with the user count."""

import random

import pytest

from starblend.operators import kind_search
from starblend.operators.content import content_top_n
from starblend.queries import inputs, recommendations_sql
from tests.support import (
    assert_matches_sql,
    capture_write_row_counts,
    collect_tuples,
    write_tables,
)


def recommend(spark, data_dir, block):
    return content_top_n(
        inputs.ratings(spark, data_dir),
        inputs.business_profiles(spark, data_dir),
        block=block,
    )


@pytest.mark.parametrize(("block", "seeds"), [(0, 1), (40, 4)])
def test_pruned_recommendations_match_brute_force(
    spark, tmp_path, monkeypatch, block, seeds
):
    """Low-cardinality categories and star values produce many ties, and clamping out-of-range stars adds more."""
    rng = random.Random(block)
    categories = "abcdefghijklmnop"
    weights = [1 / rank for rank in range(1, len(categories) + 1)]
    profiles = [
        {
            "seq": i,
            "business_id": f"b{i}",
            "city": "large" if i % 20 else "small",
            "categories": ",".join(
                rng.choices(categories, weights, k=rng.randint(0, 5))
            ),
            "is_open": int(i % 11 > 0),
        }
        for i in range(900)
    ]
    raters = [
        f"u{user}"
        for user in range(400)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 60]))
    ]
    stars = [0.0, 1.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 6.0, None]
    ratings = [
        (seq, user, f"b{rng.randrange(900)}", rng.choice(stars))
        for seq, user in enumerate(raters)
    ]
    data_dir = write_tables(
        tmp_path, {"business_profiles": profiles, "ratings": ratings}
    )
    monkeypatch.setattr(kind_search, "SEEDS_PER_PLACE", seeds)
    with capture_write_row_counts() as row_counts:
        assert_matches_sql(
            recommend(spark, data_dir, block),
            recommendations_sql.CONTENT_TOP_N,
            data_dir,
        )
    assert (
        0
        < sum(dict(row_counts)["opened-categories"])
        < sum(dict(row_counts)["marked-tastes"])
    )


def test_pruning_is_exact_on_edge_case_data(spark, awkward_dir, no_broadcasts):
    assert_matches_sql(
        recommend(spark, awkward_dir, block=1),
        recommendations_sql.CONTENT_TOP_N,
        awkward_dir,
    )


def test_citywide_category_does_not_generate_all_pairs(spark):
    """A full join would produce 400 million pairs. Each business shares its specialty with exactly one other."""
    size = 20_000
    base_columns = ("id AS seq", "format_string('%05d', id) AS business_id")
    categories = "format_string('food,own %d,specialty %d', id, id div 2) AS categories"
    profiles = spark.range(size).selectExpr(
        *base_columns, "'capital' AS city", "1 AS is_open", categories
    )
    ratings = spark.range(size).selectExpr(
        *base_columns, "string(id) AS user_id", "1d + id % 5 AS stars"
    )
    with capture_write_row_counts() as row_counts:
        actual = collect_tuples(
            content_top_n(ratings, profiles, n=3).select(
                "user_id", "rank", "business_id"
            )
        )
    top_items = {
        user: [user ^ 1, *((2, 3) if user < 2 else (0, 1))] for user in range(size)
    }
    expected = [
        (str(user), rank, f"{item:05d}")
        for user in top_items
        for rank, item in enumerate(top_items[user], 1)
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        sum(dict(row_counts)["opened-categories"]) == 0
        and max(sum(sizes) for _, sizes in row_counts) <= 15 * size
    )
