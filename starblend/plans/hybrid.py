"""The hybrid predictor: gradient-boosted trees over features, blended with collaborative filtering."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from starblend.functions.numeric import clamp
from starblend.functions.similarity import NEIGHBOR_THRESHOLD
from starblend.operators.blend import hybrid_blend, largest_support
from starblend.operators.boosting import (
    BoostingSettings,
    RatingModel,
    train_rating_model,
)
from starblend.operators.evaluation import compare_predictors
from starblend.operators.features import FeatureTables
from starblend.operators.item_cf import item_cf_predict
from starblend.operators.joins import repartition_if_small
from starblend.operators.ordering import top_k
from starblend.operators.ratings import ITEM, PAIR, USER, default_stars, rating_matrix
from starblend.operators.recommend import supported_candidates
from starblend.session import side_by_side
from starblend.sources.scratch import materialize
from starblend.sources.tables import Feeds


@dataclass(frozen=True)
class HybridSettings:
    """Configuration for the hybrid predictor.

    `as_of` is the reference date for day counts. `extended` adds the sixteen rating statistics to the features.
    `max_neighbors` is the neighbor count at which collaborative filtering gets full weight (default: batch maximum).
    """

    as_of: date
    boosting: BoostingSettings = BoostingSettings()
    threshold: float = NEIGHBOR_THRESHOLD
    extended: bool = False
    max_neighbors: int | None = None


@dataclass(frozen=True)
class FeatureModel:
    """A rating model and its feature lookup tables."""

    tables: FeatureTables
    model: RatingModel

    @classmethod
    def train(
        cls, ratings: DataFrame, tables: FeatureTables, boosting: BoostingSettings
    ) -> "FeatureModel":
        """Train the model on all labelled ratings."""
        return cls(
            tables,
            train_rating_model(
                build_training_rows(ratings, tables), tables.names, boosting
            ),
        )

    @classmethod
    def from_feeds(
        cls, ratings: DataFrame, feeds: Feeds, settings: HybridSettings
    ) -> "FeatureModel":
        """Build the feature tables and train the model."""
        return cls.train(
            ratings,
            FeatureTables.build(feeds, settings.as_of, settings.extended),
            settings.boosting,
        )

    def stored_at(self, path: str) -> "FeatureModel":
        """Save the model to `path` and return a `FeatureModel` that uses the reloaded copy."""
        spark = self.tables.users.sparkSession
        self.model.save(spark, path)
        return FeatureModel(self.tables, RatingModel.load(spark, path))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the features and `model_prediction` to every row of `pairs`."""
        return self.model.predict(self.tables.attach(repartition_if_small(pairs)))

    def blend(
        self, cf_scored: DataFrame, max_neighbors: int | None = None
    ) -> DataFrame:
        """Add `alpha`, `model_prediction` and `prediction` to rows scored by collaborative filtering."""
        df = cf_scored.drop("source")
        divisor = largest_support(df) if max_neighbors is None else max_neighbors
        return hybrid_blend(self.predict(df).drop(*self.tables.names), divisor)


def build_training_rows(ratings: DataFrame, tables: FeatureTables) -> DataFrame:
    """Join the labelled ratings to their features and materialize the result for reuse across passes."""
    return materialize(
        tables.labelled(repartition_if_small(ratings, ["seq"])), "labelled"
    )


def hybrid_predict(
    ratings: DataFrame, feeds: Feeds, pairs: DataFrame, settings: HybridSettings
) -> DataFrame:
    """Add `cf_prediction`, `n_neighbors`, `alpha`, `model_prediction` and `prediction` to every row of `pairs`.

    Model training and collaborative filtering are independent and run concurrently. The result is materialized, so
    later reads don't rerun inference.
    """
    model, cf_scored = side_by_side(
        ratings.sparkSession,
        [
            lambda: FeatureModel.from_feeds(ratings, feeds, settings),
            lambda: materialize(
                item_cf_predict(ratings, pairs, settings.threshold), "cf-predictions"
            ),
        ],
    )
    return materialize(model.blend(cf_scored, settings.max_neighbors), "predictions")


def evaluate_hybrid(
    ratings: DataFrame, feeds: Feeds, pairs: DataFrame, settings: HybridSettings
) -> DataFrame:
    """Compute RMSE and error distribution on labelled pairs for the hybrid, its components and a constant baseline."""
    predictors = {
        "default": clamp(default_stars(ratings)),
        "cf": "cf_prediction",
        "model": "model_prediction",
        "hybrid": "prediction",
    }
    return compare_predictors(
        hybrid_predict(ratings, feeds, pairs, settings), predictors
    )


def hybrid_top_n(
    ratings: DataFrame, feeds: Feeds, settings: HybridSettings, n: int = 10
) -> DataFrame:
    """Return each user's top `n` businesses by hybrid score, among candidates supported by their own ratings."""
    candidates = supported_candidates(rating_matrix(ratings), feeds.business_profiles)
    scored = hybrid_predict(
        ratings, feeds, materialize(candidates.select(*PAIR), "candidates"), settings
    )
    candidate_counts = scored.groupBy(USER).agg(count("*").alias("n_candidates"))
    ranked = top_k(scored, [USER], [desc("prediction"), ITEM], n).join(
        candidate_counts, USER
    )
    return ranked.select(
        USER,
        "rank",
        ITEM,
        "n_candidates",
        "cf_prediction",
        "alpha",
        "model_prediction",
        "prediction",
    )
