"""Evaluate recommendation lists against the businesses that users later liked."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, zeroifnull

from starblend.operators.content import business_catalogue, content_top_n, main_cities
from starblend.operators.id_codes import encode_ids
from starblend.operators.joins import lookup_join, union_tables
from starblend.operators.ratings import ITEM, PAIR, USER, rating_matrix, current_ratings
from starblend.operators.recommend import city_top_items, item_cf_top_n
from starblend.session import side_by_side
from starblend.sources.scratch import materialize

MIN_LIKED_STARS = 4


def compute_hit_rates(
    recommendations: Mapping[str, DataFrame], liked: DataFrame
) -> DataFrame:
    """Compute hit rate, recall and MRR per recommender, averaged over all users in `liked`, served or not."""
    liked_counts = liked.groupBy(USER).agg(count("*").alias("n_liked"))

    def compute_metrics(name: str, ranked: DataFrame) -> DataFrame:
        with_hits = ranked.select(*PAIR, "rank").join(
            liked.select(*PAIR, lit(1).alias("hit")), list(PAIR), "left"
        )
        user_hits = with_hits.groupBy(USER).agg(
            count("hit").alias("hits"), F.max(expr("hit / rank")).alias("best")
        )
        hits = zeroifnull("hits")
        return liked_counts.join(user_hits, USER, "left").select(
            lit(name).alias("recommender"),
            count("*").alias("n_users"),
            count("hits").alias("n_served"),
            zeroifnull(F.sum(hits)).alias("n_hits"),
            avg((hits > 0).cast("int")).alias("hit_rate"),
            avg(hits / col("n_liked")).alias("recall"),
            avg(zeroifnull("best")).alias("mrr"),
        )

    return union_tables(
        *(compute_metrics(name, ranked) for name, ranked in recommendations.items())
    )


def compare_recommenders(
    ratings: DataFrame, business_profiles: DataFrame, later_ratings: DataFrame
) -> DataFrame:
    """Run `compute_hit_rates` for the three recommenders on previously unrated businesses liked in `later_ratings`.

    The output contains no user or business ids, so all three run on integer codes, which are much cheaper to shuffle.
    """
    ratings, later_ratings = (
        df.select("seq", *PAIR, "stars") for df in (ratings, later_ratings)
    )
    business_profiles = business_profiles.select(
        "seq", ITEM, "city", "categories", "is_open"
    )
    ratings, business_profiles, later_ratings = encode_ids(
        [ratings, business_profiles, later_ratings], PAIR
    )
    matrix = rating_matrix(ratings)
    liked = (
        current_ratings(later_ratings)
        .filter(col("stars") >= MIN_LIKED_STARS)
        .join(matrix, list(PAIR), "left_anti")
    )
    liked = materialize(liked, "liked")

    def recommend_by_city() -> DataFrame:
        item_cities = materialize(
            business_catalogue(business_profiles).select(ITEM, "city"), "cities"
        )
        user_cities = materialize(
            main_cities(lookup_join(matrix, item_cities, [ITEM], "inner")),
            "main-cities",
        )
        return lookup_join(
            user_cities,
            materialize(city_top_items(ratings, business_profiles), "city-lists"),
            ["city"],
            "inner",
        )

    recommenders = {
        "item_cf": lambda: item_cf_top_n(matrix, business_profiles),
        # Content-based recommendations depend only on the user's own ratings, so other users can be filtered out.
        "content": lambda: content_top_n(
            ratings.join(liked, USER, "left_semi"), business_profiles
        ),
        "city": recommend_by_city,
    }
    return compute_hit_rates(
        dict(
            zip(recommenders, side_by_side(ratings.sparkSession, recommenders.values()))
        ),
        liked,
    )
