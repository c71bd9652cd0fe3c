"""Gradient-boosted regression trees on binned features; `tree_growth` distributes the training of each tree.

The initial prediction is the mean star rating. Each tree is fitted to the residuals of the ensemble so far and is
scaled by the learning rate.

Binning and partitioning depend only on the training data, so a given seed produces the same model on any cluster.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import ceil, inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    sort_array,
    when,
)

from starblend.functions.numeric import clamp_non_null, is_finite
from starblend.operators.forest import Forest
from starblend.operators.splits import LEAF, Splitter
from starblend.operators.tree_growth import Residuals, RowSampler
from starblend.sources import files
from starblend.sources.scratch import materialize

# Resolution of the log-scale histogram used to pick bin edges. Values that differ by under 0.4% may share a cell.
CELLS_PER_LOG_UNIT = 256
# Node ids fit in 32 bits up to this depth.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters for the rating model.

    `start` is `mean` to initialize with the label mean, or `tree` to give the first tree full weight. `tree` suits very
    small ensembles and is required when feature subsampling is off. Rows are sampled per tree and features per node.
    Each task packs `rows_per_task` rows into a block, and downstream tasks hold at most a few blocks.
    """

    n_trees: int = 300
    max_depth: int = 12
    learning_rate: float = 0.04
    min_leaf_rows: int = 100
    row_fraction: float = 0.7
    feature_fraction: float = 0.5
    seed: int = 901
    n_bins: int = 128
    start: str = "mean"
    rows_per_task: int = 75_000

    def __post_init__(self):
        if (
            min(self.n_trees, self.max_depth, self.min_leaf_rows, self.rows_per_task)
            < 1
            or self.n_bins < 2
        ):
            raise ValueError(f"counts must be positive, with at least two bins: {self}")
        if self.max_depth > MAX_TREE_DEPTH:
            raise ValueError(f"the depth must be at most {MAX_TREE_DEPTH}: {self}")
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_fraction, self.feature_fraction)
        ):
            raise ValueError(
                f"the learning rate and the fractions must lie in (0, 1]: {self}"
            )
        if self.start not in (
            ("mean", "tree") if self.feature_fraction < 1 else ("tree",)
        ):
            raise ValueError(
                f"the start must be 'tree', or 'mean' with a feature fraction below 1: {self}"
            )


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute quantile bin edges per feature. Exact counts make the result independent of partitioning."""
    value, n = col("value"), col("n")
    values = df.select(
        posexplode(array(*(col(name).cast("double") for name in features))).alias(
            "at", "value"
        )
    )
    cell = (signum(value) * F.ceil(log1p(F.abs(value)) * CELLS_PER_LOG_UNIT)).alias(
        "cell"
    )
    histogram = (
        values.filter(is_finite(value))
        .groupBy("at", cell)
        .agg(F.count("*").alias("n"), F.min(value).alias("cut"))
    )
    feature_window = Window.partitionBy("at")
    cumulative = F.sum(n).over(feature_window.orderBy("cell"))
    total = F.sum(n).over(feature_window)
    contains_quantile = floor(cumulative * n_bins / total) > floor(
        (cumulative - n) * n_bins / total
    )
    quantiles = histogram.select("at", when(contains_quantile, col("cut")).alias("cut"))
    bin_edges = dict(
        quantiles.groupBy("at").agg(sort_array(collect_list("cut"))).collect()
    )
    return {name: bin_edges.get(index, [0.0]) for index, name in enumerate(features)}


@dataclass(frozen=True)
class TrainingSummary:
    """Training data statistics stored with the model. `cut_points` is in feature order."""

    n_rows: int
    n_missing: dict[str, int]
    cut_points: dict[str, list[float]]

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], n_bins: int
    ) -> "TrainingSummary":
        """Compute the row count, null counts and bin edges over all labelled rows."""
        n_rows, *non_null_counts = df.agg(F.count("*"), *map(F.count, features)).first()
        n_missing = {
            name: n_rows - count for name, count in zip(features, non_null_counts)
        }
        return cls(n_rows, n_missing, _compute_bin_edges(df, features, n_bins))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `bins`, an array of each feature's 1-based quantile bin index, with 0 for missing values."""
        filled_cols = {
            f"{name}_filled": coalesce(col(name), lit(float("nan")))
            for name in self.cut_points
        }
        bucketizer = Bucketizer(
            splitsArray=[[-inf, *edges, inf] for edges in self.cut_points.values()],
            inputCols=list(filled_cols),
            outputCols=[f"{name}_bin" for name in self.cut_points],
            handleInvalid="keep",
        )
        bin_indices = (
            (col(f"{name}_bin") + 1) % (len(edges) + 2)
            for name, edges in self.cut_points.items()
        )
        bins = array(*bin_indices).cast("array<int>").alias("bins")
        return bucketizer.transform(df.withColumns(filled_cols)).select(
            *df.columns, bins
        )


@dataclass(frozen=True)
class RatingModel:
    """A fitted model that predicts ratings from feature columns."""

    settings: BoostingSettings
    summary: TrainingSummary
    forest: Forest

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in the order the trees index them."""
        return self.forest.features

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `model_prediction`, clamped to the star scale and never null."""
        score = self.forest.scores_after(df.sparkSession, [self.settings.n_trees])[0]
        return df.select(*df.columns, clamp_non_null(score).alias("model_prediction"))

    def predict_in_steps(self, df: DataFrame, step: int) -> DataFrame:
        """Return staged predictions: per input row and stage, the `model_prediction` of the first `n_trees` trees.

        Each tree is evaluated once per row, regardless of `step`.
        """
        tree_counts = [*range(step, self.settings.n_trees, step), self.settings.n_trees]
        scores = posexplode(
            self.forest.scores_after(df.sparkSession, tree_counts)
        ).alias("boost_step", "boost")
        return df.select(*df.columns, scores).select(
            *df.columns,
            lit(tree_counts)[col("boost_step")].alias("n_trees"),
            clamp_non_null("boost").alias("model_prediction"),
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        is_split = self.forest.feature != LEAF
        gains = np.bincount(
            self.forest.feature[is_split],
            self.forest.gain[is_split],
            len(self.features),
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, feature order and settings, overwriting any existing model."""
        self.forest.save(spark, path)
        metadata = {
            "settings": asdict(self.settings),
            "summary": asdict(self.summary),
            "start": self.forest.start,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{path}/model.json")
        # Models saved without a `start` setting gave their first tree full weight.
        settings = BoostingSettings(**{"start": "tree"} | metadata["settings"])
        return cls(
            settings, TrainingSummary(**metadata["summary"]), Forest.load(spark, path)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data, binned once and reusable across fits."""

    n_bins: int
    summary: TrainingSummary
    rows: DataFrame

    @classmethod
    def prepare(
        cls, df: DataFrame, features: Sequence[str], n_bins: int
    ) -> "TrainingSet":
        """Bin and materialize `df`, which needs a unique `seq`, the label `stars` and the (nullable) `features`."""
        summary = TrainingSummary.of(df, features, n_bins)
        if not summary.n_rows:
            raise ValueError("there is no rating to train on")
        return cls(
            n_bins,
            summary,
            materialize(summary.encode(df).select("seq", "bins", "stars"), "binned"),
        )

    def laid_out(self, rows_per_task: int) -> DataFrame:
        """Repartition to about `rows_per_task` rows per partition. Seeded row sampling depends on this layout."""
        # Similar rows follow the same branches, so sorting them together speeds up each pass.
        return self.rows.repartition(
            ceil(self.summary.n_rows / rows_per_task), "seq"
        ).sortWithinPartitions("bins", "seq")

    def fit(self, settings: BoostingSettings) -> RatingModel:
        """Fit gradient-boosted trees with squared error loss."""
        if settings.n_bins != self.n_bins:
            raise ValueError(
                f"the rows were put in {self.n_bins} bins, not {settings.n_bins}"
            )
        # One bin starts at each cut point, plus one below the first cut point and one for missing values.
        total_bins = self.n_bins + 2
        init_with_mean = settings.start == "mean"
        trees = []
        weights = [
            settings.learning_rate if init_with_mean or tree_idx else 1.0
            for tree_idx in range(settings.n_trees)
        ]
        seeds = (
            np.random.SeedSequence(settings.seed % 2**64)
            .generate_state(settings.n_trees, np.uint64)
            .tolist()
        )
        with Residuals(
            self.laid_out(settings.rows_per_task), total_bins, settings.rows_per_task
        ) as residuals:
            base_score = residuals.center() if init_with_mean else 0.0
            for weight, seed in zip(weights, seeds):
                splitter = Splitter(
                    total_bins,
                    settings.max_depth,
                    settings.min_leaf_rows,
                    settings.feature_fraction,
                    seed,
                )
                trees.append(
                    residuals.grow(splitter, RowSampler(settings.row_fraction, seed))
                )
                if len(trees) < settings.n_trees:
                    residuals.subtract(trees[-1], weight)
        return RatingModel(
            settings,
            self.summary,
            Forest.of(trees, weights, base_score, self.summary.cut_points),
        )


def train_rating_model(
    df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> RatingModel:
    """Train a model that predicts `stars` from the given feature columns."""
    return TrainingSet.prepare(df, features, settings.n_bins).fit(settings)
