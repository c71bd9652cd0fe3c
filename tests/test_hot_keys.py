"""Tests that skew handling matches the standard code paths without generating all pairs for very large groups."""

import random
from collections import defaultdict
from itertools import combinations, combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, spark_partition_id, xxhash64

from starblend.operators import content, joins, kind_search
from starblend.operators.item_cf import NeighborIndex, item_cf_predict
from starblend.operators.overlaps import BLOCK_SIZE, Overlaps
from starblend.operators.ratings import ITEM, USER, paginate_baskets, baskets
from starblend.operators.user_cf import user_cf_predict
from starblend.plans.refresh import SimilarityStore
from starblend.queries import collaborative_sql, inputs
from starblend.sources.scratch import materialize
from starblend.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    make_ratings_df,
    session_setting,
    capture_write_row_counts,
    collect_tuples,
)

# Well below the length of the longer histories in the edge-case tables, so they count as oversized groups.
SMALL_BLOCK_SIZE = 9


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 999), st.integers(1, 4), st.booleans(), st.sampled_from([3, 7, 11])
)
def test_overlaps_match_brute_force(spark, seed, min_common, with_self, block_size):
    rng = random.Random(seed)
    vectors = defaultdict(dict)
    requested = {member: rng.random() < 0.6 for member in range(14)}
    for group, size in enumerate((14, 10, 8, 6, 5, 4, 3, 2, 1)):
        for member in rng.sample(range(14), size):
            vectors[member][group] = float(rng.randint(1, 5))
    expected = []
    for a, b in (combinations_with_replacement if with_self else combinations)(
        sorted(vectors), 2
    ):
        shared = vectors[a].keys() & vectors[b].keys()
        if len(shared) >= min_common and (requested[a] or requested[b]):
            expected.append(
                (
                    a,
                    b,
                    len(shared),
                    *(sum(vectors[side][group] for group in shared) for side in (a, b)),
                )
            )
    rows = [
        (member, group, value, requested[member])
        for member, vec in vectors.items()
        for group, value in vec.items()
    ]
    df = make_df(spark, rows, "member int, group int, value double, wanted boolean")
    sums = Overlaps(df, min_common, with_self=with_self, block=block_size).sums()
    assert_same_rows(sums.select("a", "b", "n_common", "sum_x", "sum_y"), expected)


def test_item_cf_scales_to_user_who_rates_and_requests_every_item(spark):
    """Joining this user's history to itself or to the requests would produce 3.6 billion rows."""
    n = 60_000
    ratings = spark.range(n).selectExpr(
        "id AS seq",
        "'everywhere' AS user_id",
        "string(id) AS business_id",
        "double(id % 5 + 1) AS stars",
    )
    counts = (
        item_cf_predict(ratings, ratings)
        .groupBy("stars", F.round("cf_prediction", 9), "n_neighbors")
        .count()
    )
    assert_same_rows(
        counts, [(float(stars), float(stars), n // 5, n // 5) for stars in range(1, 6)]
    )


def test_pagination_balances_partitions_for_ids_with_common_prefix(
    spark, no_coalescing
):
    ratings = spark.range(40_000).selectExpr(
        "'b' AS business_id", "'user_' || (100000 + id) AS user_id", "4d AS stars"
    )
    with capture_write_row_counts() as row_counts:
        pages = paginate_baskets(ratings, ITEM, USER).selectExpr(
            "page", "members[0]", "size(members)"
        )
    assert max(dict(row_counts)["ranges"]) < 1.5 * 40_000 / 8
    assert_same_rows(
        pages,
        [(page + 1, f"user_{100_000 + 1_000 * page}", 1_000) for page in range(40)],
    )


@pytest.mark.parametrize(
    ("key", "member", "paged"),
    [(ITEM, USER, "item_basket_pages"), (USER, ITEM, "user_basket_pages")],
)
def test_oversized_basket_raises_before_any_basket_is_built(spark, key, member, paged):
    ratings = spark.range(300).selectExpr(
        f"if(id < 200, 'hot', 'cold') {key}", f"'m' || id % 150 {member}", "4d stars"
    )
    with capture_write_row_counts() as row_counts, pytest.raises(
        ValueError, match=f"'hot' takes 2,400 bytes.*{paged}"
    ):
        baskets(ratings, key, member, max_bytes=2_399)
    assert not row_counts
    assert_same_rows(
        baskets(ratings, key, member, max_bytes=2_400).drop("members"),
        [("hot", 150), ("cold", 100)],
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_join_balances_partitions_for_high_fan_out_city(
    spark, no_coalescing, monkeypatch, broadcast_limit
):
    """The city has only 2% of the users, so its join key isn't frequent, but it produces most of the matches."""
    base_columns = "id AS seq", "string(id) AS business_id"
    profile_columns = (
        "if(id < 300, -1, id) AS city",
        "1 AS is_open",
        "'food,' || id AS categories",
    )
    profiles = spark.range(15_000).selectExpr(*base_columns, *profile_columns)
    ratings = spark.range(15_000).selectExpr(
        *base_columns, "string(id) AS user_id", "4d AS stars"
    )
    sizes = []

    def join_spy(*args, **kwargs):
        matches = joins.many_to_many(*args, **kwargs)
        sizes.extend(
            size
            for _, size in collect_tuples(matches.groupBy(spark_partition_id()).count())
        )
        return matches

    monkeypatch.setattr(kind_search, "many_to_many", join_spy)
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        assert (
            content.content_top_n(materialize(ratings, "ratings"), profiles).count()
            == 300 * 10
        )
    assert sum(sizes) == 300 * 301 + 14_700 * 2 and max(sizes) < 2 * sum(sizes) / 8


def test_hot_key_shard_count_is_capped_at_shuffle_partitions(spark, no_broadcasts):
    df = spark.range(0, 90_000, 1, 4).selectExpr("if(id % 3 = 0, 7, id) AS key")
    with session_setting(spark, "spark.sql.shuffle.partitions", "8000"):
        assert list(joins.find_hot_keys(df, ["key"]).values()) == [8000]


def test_outlier_in_long_history_does_not_affect_other_predictions(spark):
    stars = {
        "absurd": -1e15,
        "a": 3.1,
        "b": 3.4,
        "c": 4.5,
        "below an edge": 49.9,
        "above an edge": 50.1,
    }
    ratings = make_ratings_df(
        spark, [("u", *item_rating) for item_rating in stars.items()]
    )
    sweep_df, pairwise_df = (
        NeighborIndex.build(ratings, block=size).answer(ratings) for size in (2, 100)
    )
    assert_same_rows(sweep_df, pairwise_df)


@pytest.mark.parametrize("block", [20, BLOCK_SIZE])
def test_small_request_set_prefilters_large_index_with_semi_join(
    spark, sample_dir, block
):
    requests = spark.createDataFrame(
        inputs.requests(spark, sample_dir).orderBy("seq").limit(150).toArrow()
    )
    index = NeighborIndex.build(inputs.ratings(spark, sample_dir), block=block)
    with session_setting(
        spark,
        "spark.sql.autoBroadcastJoinThreshold",
        str(joins.estimated_bytes(requests)),
    ):
        assert all(
            joins.should_prefilter(df, requests)
            for df in (index.users, index.history, index.links.stored)
        )
        predictions = index.predict(requests)
        assert "LeftSemi" in get_physical_plan(predictions)
        assert_matches_sql(
            predictions,
            f"{collaborative_sql.ITEM_CF_PREDICT} ORDER BY seq LIMIT 150",
            sample_dir,
        )


def test_lookup_join_salts_hot_keys_and_preserves_all_rows(spark, no_broadcasts):
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id END key"
    )
    lookup_df = spark.range(0, 90_000, 7).selectExpr("id AS key", "-id AS value")
    assert len(joins.find_hot_keys(df, ["key"])) == 2
    joined = joins.lookup_join(df, lookup_df, ["key"])
    assert joined.exceptAll(
        df.join(lookup_df, "key", "left").select(joined.columns)
    ).isEmpty()
    assert joined.count() == 90_000


def test_many_to_many_join_salts_hot_keys_on_either_or_both_sides(spark, no_broadcasts):
    left = spark.range(9000).selectExpr(
        "id AS l", "if(id < 3000, -1, if(id < 6000, 1, id)) AS key"
    )
    right = spark.range(9000).selectExpr(
        "id AS r", "int(if(id < 3000, id, if(id < 6000, 7000, -1))) AS key"
    )
    assert (
        len(joins.find_hot_keys(left, ["key"]))
        == len(joins.find_hot_keys(right, ["key"]))
        == 2
    )

    def checksum_by_key(joined):
        return joined.groupBy("key").agg(count("*"), bit_xor(xxhash64("l", "r")))

    assert_same_rows(
        checksum_by_key(joins.many_to_many_join(left, right, ["key"])),
        checksum_by_key(left.join(right, "key")),
    )


def test_repeated_lookups_shuffle_only_lookup_tables(spark, no_broadcasts):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    with joins.RepeatedLookUp(df, ["key"]) as lookup:
        for factor in (2, 3):
            joined = lookup(
                spark.range(30_000).selectExpr("id AS key", f"id * {factor} AS value")
            )
            assert get_physical_plan(joined).count(
                "ENSURE_REQUIREMENTS"
            ) == 1 and "left_salt" in get_physical_plan(joined)
            assert collect_tuples(
                joined.groupBy(col("value") == col("key") * factor).count()
            ) == [(True, 30_000)]


def test_salting_balances_partitions(spark, no_broadcasts, no_coalescing):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    joined = joins.lookup_join(
        df,
        spark.range(90_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "inner",
    )
    partition_sizes = [
        size for _, size in collect_tuples(joined.groupBy(spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * 90_000 / 8
