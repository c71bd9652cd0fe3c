"""End-to-end jobs over raw files. Each overwrites its previous output and returns its result."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starblend.functions.similarity import NEIGHBOR_THRESHOLD
from starblend.operators.evaluation import compare_predictors, match_truth
from starblend.operators.item_cf import item_cf_predict
from starblend.plans.feature_store import FeatureStore
from starblend.plans.hybrid import HybridSettings, hybrid_predict
from starblend.session import side_by_side
from starblend.sources.delivery import Delivery
from starblend.sources.feeds import FEEDS, JSON_FEEDS, PAIRS, RATINGS, Feed
from starblend.sources.predictions import read_predictions, write_predictions
from starblend.sources.scratch import materialize, write_and_read


@dataclass(frozen=True)
class FileOptions:
    """Input and output options for a job.

    Rejected lines are written to `quarantine` (next to the output by default) and fail the job in `strict` mode.
    `feeds` overrides feed definitions by name, for inputs with different file or field names.
    """

    strict: bool = False
    quarantine: str | None = None
    single_file: bool = True
    feeds: Mapping[str, Feed] = field(default_factory=dict)

    def locate(self, input_dir: str, feeds: Sequence[Feed]) -> dict[Feed, str]:
        """Return each feed's file path under `input_dir`, applying any overrides."""
        resolved_feeds = (self.feeds.get(feed.name, feed) for feed in feeds)
        return {feed: f"{input_dir}/{feed.file_name}" for feed in resolved_feeds}

    def read(
        self, spark: SparkSession, paths: Mapping[Feed, str], output: str
    ) -> Delivery:
        """Read and validate the input files of a job that writes to `output`."""
        return Delivery.read(
            spark,
            paths,
            self.quarantine or f"{output.rstrip('/')}.quarantine",
            self.strict,
        )


def _requests(delivery: Delivery) -> DataFrame:
    """Return the pairs to score, dropping their labels to prevent label leakage."""
    return delivery.accepted(PAIRS.name).drop("stars")


def _load_ratings_and_requests(
    spark: SparkSession, delivery: Delivery
) -> list[DataFrame]:
    """Materialize both CSV feeds without their raw text, since scoring scans each several times."""
    tables = {"ratings": delivery.table(RATINGS.name), "requests": _requests(delivery)}
    return side_by_side(
        spark, (partial(materialize, df, name) for name, df in tables.items())
    )


def run_hybrid_job(
    spark: SparkSession,
    input_dir: str,
    pairs_path: str,
    output: str,
    settings: HybridSettings,
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Score a pairs file using the ratings and six JSON feeds in `input_dir`, and write blended predictions as CSV."""
    delivery = options.read(
        spark,
        {**options.locate(input_dir, (RATINGS, *JSON_FEEDS)), PAIRS: pairs_path},
        output,
    )
    ratings, requests = _load_ratings_and_requests(spark, delivery)
    predictions = hybrid_predict(ratings, delivery.feature_feeds(), requests, settings)
    write_predictions(
        predictions, output, order="line_no", single_file=options.single_file
    )
    return predictions


def run_cf_job(
    spark: SparkSession,
    ratings_path: str,
    pairs_path: str,
    output: str,
    threshold: float = NEIGHBOR_THRESHOLD,
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Score a pairs file using a ratings file, and write collaborative-filtering predictions as CSV."""
    delivery = options.read(spark, {RATINGS: ratings_path, PAIRS: pairs_path}, output)
    predictions = materialize(
        item_cf_predict(*_load_ratings_and_requests(spark, delivery), threshold),
        "predictions",
    )
    write_predictions(
        predictions, output, "cf_prediction", "line_no", options.single_file
    )
    return predictions


def run_feature_job(
    spark: SparkSession,
    input_dir: str,
    pairs_path: str,
    as_of: date,
    output: str,
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Build a feature store at `output` from the six JSON feeds, and write the pairs' features to `output/pairs`."""
    delivery = options.read(
        spark, {**options.locate(input_dir, JSON_FEEDS), PAIRS: pairs_path}, output
    )
    tables = FeatureStore(spark, output).write(delivery.feature_feeds(), as_of)
    return write_and_read(tables.attach(_requests(delivery)), f"{output}/pairs")


def validate_delivery(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str,
    options: FileOptions = FileOptions(),
) -> DataFrame:
    """Validate all eight files in `input_dir`, overwrite the quarantine with the rejected lines, and return them."""
    Delivery.read(
        spark,
        options.locate(input_dir, list(FEEDS.values())),
        quarantine_path,
        options.strict,
    )
    return spark.read.parquet(quarantine_path)


def evaluate_predictions_file(
    spark: SparkSession, predictions_path: str, truth_path: str
) -> DataFrame:
    """Return one row with the RMSE and error distribution of a predictions file against a file of labelled pairs."""
    predictions = read_predictions(spark, predictions_path).withColumnRenamed(
        "line_no", "seq"
    )
    ground_truth = Delivery.read(spark, {PAIRS: truth_path}).table(PAIRS.name)
    matched = match_truth(predictions, ground_truth).dropna(subset=["prediction"])
    return compare_predictors(matched, {"file": "prediction"}).drop("predictor")
