"""Similarity and collaborative filtering queries that use only the ratings as training data."""

from pyspark.sql import DataFrame, SparkSession

from starblend.operators import (
    baseline,
    clusters,
    factorization,
    item_cf,
    similarity,
    user_cf,
)
from starblend.operators.item_cf import NeighborIndex
from starblend.operators.ratings import ITEM, USER
from starblend.queries import inputs


def co_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the co-rating statistics used to compute the similarity of each business pair."""
    return similarity.co_rating_stats(inputs.matrix(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between each requested business and every business the requesting users rated."""
    ratings = inputs.ratings(spark, data_dir)
    item_pairs = similarity.requested_item_pairs(
        ratings, inputs.requests(spark, data_dir)
    )
    return similarity.item_similarity(ratings, item_pairs)


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbor ratings used for each prediction, ranked by descending similarity."""
    requests = inputs.requests(spark, data_dir)
    return NeighborIndex.build(
        inputs.ratings(spark, data_dir), targets=requests
    ).neighbors(requests)


def item_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair using item-based collaborative filtering."""
    return item_cf.item_cf_predict(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )


def approx_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the item-based predictions, sampling long rating histories to bound the cost per request."""
    requests = inputs.requests(spark, data_dir)
    return NeighborIndex.build(
        inputs.ratings(spark, data_dir), targets=requests
    ).estimate(requests)


def similar_items_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar businesses for each business by Pearson correlation."""
    return similarity.most_similar(inputs.matrix(spark, data_dir), ITEM)


def similar_users_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar users for each user by Pearson correlation."""
    return similarity.most_similar(inputs.matrix(spark, data_dir), USER)


def user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair using user-based collaborative filtering."""
    return user_cf.user_cf_predict(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )


def approx_similar_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose rater sets have a Jaccard similarity of at least 0.2."""
    return similarity.similar_baskets(inputs.matrix(spark, data_dir))


def similar_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of businesses linked by high correlation over at least five common raters."""
    return clusters.similar_item_clusters(inputs.matrix(spark, data_dir))


def bias_baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair as the default rating plus the user and item biases."""
    return baseline.bias_baseline_predict(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )


def matrix_factorization_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair from biases and 10 latent factors, without a neighbor search."""
    return factorization.matrix_factorization_predict(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )
