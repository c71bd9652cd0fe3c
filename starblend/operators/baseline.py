"""Baseline model that predicts a rating as the default rating plus a user bias and an item bias."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starblend.functions.numeric import clamp
from starblend.operators.joins import RepeatedLookUp, lookup_join
from starblend.operators.ratings import ITEM, USER, default_stars, rating_matrix
from starblend.sources.scratch import IterationCheckpoint


@dataclass(frozen=True)
class BiasBaseline:
    """The default rating and the fitted `user_bias` and `item_bias` tables."""

    default: Column
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        matrix: DataFrame,
        default_rating: Column,
        iterations: int = 10,
        damping: float = 5.0,
    ) -> "BiasBaseline":
        """Fit item and user biases with alternating updates, starting from 0.

        Each bias is the mean residual with the other biases held fixed, regularized as if there were `damping` extra
        ratings with zero residual. Each bias checkpoint replaces the previous one, so lineage and storage stay bounded.
        """
        if iterations < 1:
            raise ValueError(f"at least one iteration is needed, got {iterations}")

        checkpoints = {
            key: IterationCheckpoint(matrix.sparkSession, "offsets")
            for key in (USER, ITEM)
        }

        def update_biases(
            df: DataFrame, key: str, bias_col: str, fixed_bias_col: str
        ) -> DataFrame:
            residual_sum = F.sum(col("stars") - default_rating - col(fixed_bias_col))
            return checkpoints[key].replace(
                df.groupBy(key).agg(
                    (residual_sum / (count("*") + damping)).alias(bias_col)
                )
            )

        with RepeatedLookUp(matrix, [USER]) as join_on_user, RepeatedLookUp(
            matrix, [ITEM]
        ) as join_on_item:
            user_biases = None
            for _ in range(iterations):
                with_user_bias = (
                    matrix.withColumn("user_bias", lit(0.0))
                    if user_biases is None
                    else join_on_user(user_biases)
                )
                item_biases = update_biases(
                    with_user_bias, ITEM, "item_bias", "user_bias"
                )
                user_biases = update_biases(
                    join_on_item(item_biases), USER, "user_bias", "item_bias"
                )
        return cls(default_rating, user_biases, item_biases)

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add `user_bias`, `item_bias` and the unclamped `baseline`. Ids without ratings get a bias of 0."""
        with_biases = lookup_join(
            lookup_join(pairs, self.users, [USER]),
            self.items,
            [ITEM],
            skewed_like=pairs,
        )
        filled = with_biases.fillna(0.0, ["user_bias", "item_bias"])
        return filled.withColumn(
            "baseline", self.default + col("user_bias") + col("item_bias")
        )


def bias_baseline_predict(
    ratings: DataFrame, pairs: DataFrame, iterations: int = 10
) -> DataFrame:
    """Add `user_bias`, `item_bias` and the clamped `prediction` to every row of `pairs`."""
    baseline = BiasBaseline.fit(
        rating_matrix(ratings), default_stars(ratings), iterations
    )
    return (
        baseline.attach(pairs)
        .withColumn("prediction", clamp("baseline"))
        .drop("baseline")
    )
