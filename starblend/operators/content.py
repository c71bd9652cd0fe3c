"""Content-based filtering: match a user's category preferences against each business's categories.

A user's preference for a category is their mean rating of the businesses in it. A business's score is the
unweighted mean of the user's preferences for its categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    size,
    when,
)

from starblend.functions.numeric import clamp
from starblend.functions.text import parse_categories
from starblend.operators.joins import lookup_join, pack, unpack
from starblend.operators.kind_search import match_sort_order, find_candidate_kinds
from starblend.operators.ordering import balanced_running_totals, latest_by_key, top_k
from starblend.operators.overlaps import BLOCK_SIZE
from starblend.operators.ratings import ITEM, PAIR, USER, current_ratings
from starblend.session import side_by_side
from starblend.sources.scratch import materialize


def business_catalogue(business_profiles: DataFrame) -> DataFrame:
    """Return `city`, `is_open` and the parsed `categories` from each business's latest profile."""
    return latest_by_key(business_profiles, [ITEM]).select(
        ITEM, "city", "is_open", parse_categories(col("categories")).alias("categories")
    )


def _explode_categories(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, explode("categories").alias("category"))


def _compute_category_preferences(ratings: DataFrame, *user_cols: str) -> DataFrame:
    by_category = _explode_categories(ratings, USER, *user_cols, "stars").groupBy(
        USER, *user_cols, "category"
    )
    return by_category.agg(
        avg("stars").alias("preference"), count("*").alias("support")
    )


def _match_aggregates() -> list[Column]:
    return [
        clamp(avg("preference")).alias("score"),
        count("*").cast("int").alias("n_matched"),
    ]


def content_match_predict(
    ratings: DataFrame, business_profiles: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add `score` and `n_matched` to every row of `pairs`. The score is null where no category matches."""
    catalogue = materialize(
        business_catalogue(business_profiles).select(ITEM, "categories"), "catalogue"
    )
    preferences = _compute_category_preferences(
        lookup_join(current_ratings(ratings), catalogue, [ITEM], "inner", ratings)
    )
    requests = materialize(
        lookup_join(pairs.select(*PAIR).distinct(), catalogue, [ITEM], "inner", pairs),
        "requests",
    )
    matched = lookup_join(
        _explode_categories(requests, *PAIR), preferences, [USER, "category"], "inner"
    )
    return lookup_join(
        pairs, matched.groupBy(*PAIR).agg(*_match_aggregates()), PAIR
    ).fillna({"n_matched": 0})


def content_top_n(
    ratings: DataFrame,
    business_profiles: DataFrame,
    n: int = 10,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """Recommend the `n` open, unrated businesses in each user's main city that best match their preferences.

    Users are scored against business groups (`kind`): businesses with the same city and categories share a score and
    are ranked by id, so group size adds no scoring cost. Only the top groups are expanded, and only to the depth that
    can reach the top `n`. For a category with more than `block` groups in a city, the search stops once it can no
    longer improve a user's results; see `kind_search`.
    """
    catalogue = materialize(business_catalogue(business_profiles), "catalogue")
    (groups, members), (enriched_ratings, preferences) = side_by_side(
        ratings.sparkSession,
        [
            lambda: _build_business_groups(catalogue),
            lambda: _build_user_preferences(ratings, catalogue),
        ],
    )
    rated_groups = (
        lookup_join(
            enriched_ratings.select(*PAIR),
            members.select(ITEM, "kind", "size"),
            [ITEM],
            "inner",
        )
        .groupBy(USER, "kind")
        .agg(
            count("*").alias("n_rated"), (count("*") < F.max("size")).alias("has_more")
        )
    )
    rated_groups = materialize(rated_groups, "visited-kinds")
    scores = find_candidate_kinds(
        preferences, _explode_categories(groups, "city", "kind"), rated_groups, n, block
    )
    scores = scores.join(rated_groups, [USER, "kind"], "left").filter(
        coalesce("has_more", lit(True))
    )
    # A partly rated group may have few unrated members left, so rank it separately to avoid displacing other groups.
    has_ratings = col("n_rated").isNotNull()
    candidate_groups = scores.withColumn("apart", when(has_ratings, col("kind")))
    top_groups = top_k(candidate_groups, [USER, "apart"], match_sort_order("kind"), n)
    # Each higher-ranked group contributes at least one higher-ranked business.
    depth = (n + 1 - col("rank") + coalesce("n_rated", lit(0))).alias("depth")
    shortlist = materialize(
        top_groups.select(USER, "kind", "score", "n_matched", "n_rated", depth),
        "best-kinds",
    )
    maybe_rated, unrated = (
        _expand_top_members(shortlist.filter(condition), members, n)
        for condition in (has_ratings, ~has_ratings)
    )
    candidates = maybe_rated.join(
        enriched_ratings, list(PAIR), "left_anti"
    ).unionByName(unrated)
    return top_k(candidates, [USER], match_sort_order(ITEM), n).select(
        USER, "rank", ITEM, "city", "score", "n_matched"
    )


def _expand_top_members(
    shortlist: DataFrame, members: DataFrame, page_size: int
) -> DataFrame:
    """Expand each row to the first `depth` members of its group, joining one page of members at a time."""
    page = floor((col("place") - 1) / page_size)
    pages = pack(
        members.withColumn("page", page), ["kind", "city", "page"], ["place", ITEM]
    )
    requests = shortlist.withColumn(
        "page", explode(sequence(lit(0), floor((col("depth") - 1) / page_size)))
    )
    expanded = unpack(
        lookup_join(requests, pages, ["kind", "page"], "inner"), ["place", ITEM]
    )
    return expanded.filter(col("place") <= col("depth"))


def _build_business_groups(catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the groups of open businesses, keyed by lowest member id, and each member's in-group rank `place`."""
    group_keys = ["city", "categories"]
    eligible = catalogue.filter(
        (col("is_open") == 1) & col("city").isNotNull() & (size("categories") > 0)
    )
    groups = materialize(
        eligible.groupBy(*group_keys).agg(
            F.min(ITEM).alias("kind"), count("*").alias("size")
        ),
        "kinds",
    )
    members = lookup_join(eligible, groups, group_keys, "inner").select(
        ITEM, "kind", "city", "size"
    )
    ranked_members = balanced_running_totals(
        members, ["kind"], [ITEM], {"place": lit(1)}
    )
    return groups, materialize(ranked_members, "kind-members")


def _build_user_preferences(
    ratings: DataFrame, catalogue: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the current ratings joined to the catalogue, and each user's preferences with their main city."""
    enriched_ratings = materialize(
        lookup_join(current_ratings(ratings), catalogue, [ITEM], "inner", ratings),
        "rated",
    )
    with_main_city = lookup_join(
        enriched_ratings.drop("city"),
        _get_most_visited_city(enriched_ratings),
        [USER],
        "inner",
    )
    return enriched_ratings, materialize(
        _compute_category_preferences(with_main_city, "city", "n_visits"), "tastes"
    )


def main_cities(ratings: DataFrame) -> DataFrame:
    """Return each user's most-rated city, breaking ties by name. Expects current ratings with a `city` column."""
    return _get_most_visited_city(ratings).drop("n_visits")


def _get_most_visited_city(ratings: DataFrame) -> DataFrame:
    city_counts = (
        ratings.filter(col("city").isNotNull())
        .groupBy(USER, "city")
        .agg(count("*").alias("n_visits"))
    )
    return top_k(city_counts, [USER], [desc("n_visits"), "city"], 1).drop("rank")
