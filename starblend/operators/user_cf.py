"""User-based collaborative filtering: predict a rating from similar users' ratings of the business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from starblend.functions.numeric import clamp
from starblend.functions.similarity import NEIGHBOR_THRESHOLD
from starblend.operators.correlations import Correlations
from starblend.operators.joins import lookup_join
from starblend.operators.overlaps import BLOCK_SIZE
from starblend.operators.ratings import PAIR, USER, cold_start_fallback, rating_matrix


def user_cf_predict(
    ratings: DataFrame,
    pairs: DataFrame,
    threshold: float = NEIGHBOR_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `cf_prediction` and `n_neighbors` to every row of `pairs`.

    A pair's neighbors are the users who correlate with its user and have rated its business. Pairs with no
    neighbors use the cold-start fallback.
    """
    matrix = rating_matrix(ratings)
    votes = Correlations.of(
        matrix, USER, threshold=threshold, wanted=pairs, block=block_size
    ).votes(pairs, matrix)
    weighted_mean = when(col("n_neighbors") > 0, try_divide("weighted_stars", "weight"))
    scores = votes.select(*PAIR, weighted_mean.alias("vote"), "n_neighbors")
    return lookup_join(
        cold_start_fallback(ratings, pairs), scores, PAIR, skewed_like=pairs
    ).select(
        *pairs.columns,
        clamp(coalesce("vote", "fallback")).alias("cf_prediction"),
        coalesce("n_neighbors", lit(0)).alias("n_neighbors"),
    )
