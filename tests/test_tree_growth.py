"""Tests for distributed tree training against a brute-force reference implementation."""

import json
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from starblend.operators.boosting import BoostingSettings, RatingModel, TrainingSet
from tests.support import collect_tuples

FEATURE_NAMES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def rows(spark):
    features = (
        "nullif(pmod(hash(id), 23), 3) x",
        "nullif(pmod(hash(id, 1), 7), 0) y",
        "pmod(hash(id, 2), 11) z",
    )
    stars = "2d + ifnull(x, 9) * z / 200 + if(ifnull(y, 5) < 3, 0.6, 0) + pmod(xxhash64(seq), 9973) / 9973 AS stars"
    return spark.range(4_000).selectExpr("id seq", *features).selectExpr("*", stars)


def reference_tree_predictions(features, residuals, depth, min_leaf_rows):
    """Return each row's leaf mean, using exhaustive search to minimize squared error at every split."""
    split_masks = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column in (features.T if depth else [])
        for threshold in np.unique(column)
        for missing_left in (False, True)
    ]
    predictions = np.full(len(residuals), residuals.mean())
    if valid_splits := [
        left for left in split_masks if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]:
        left = min(
            valid_splits,
            key=lambda split: sum(
                residuals[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for mask in (left, ~left):
            predictions[mask] = reference_tree_predictions(
                features[mask], residuals[mask], depth - 1, min_leaf_rows
            )
    return predictions


def collect_predictions(model, df):
    return [
        score
        for _, score in sorted(
            collect_tuples(model.predict(df).select("seq", "model_prediction"))
        )
    ]


@pytest.mark.parametrize(
    ("n_trees", "depth", "rows_per_task", "n_bins"),
    [(2, 10, 100, 300), (17, 2, 4_000, 128)],
)
def test_nodes_choose_best_split_regardless_of_partitioning(
    rows, n_trees, depth, rows_per_task, n_bins
):
    settings = BoostingSettings(
        n_trees,
        depth,
        0.3,
        4,
        1,
        1,
        n_bins=n_bins,
        start="tree",
        rows_per_task=rows_per_task,
    )
    data = np.array(sorted(collect_tuples(rows)), float)
    expected = np.zeros(len(data))
    for weight in [1.0] + [0.3] * (n_trees - 1):
        expected += weight * reference_tree_predictions(
            data[:, 1:-1], data[:, -1] - expected, depth, 4
        )
    model = TrainingSet.prepare(rows, FEATURE_NAMES, n_bins).fit(settings)
    assert collect_predictions(model, rows) == pytest.approx(
        expected.tolist(), abs=1e-8
    )


def test_deep_trees_do_not_require_one_job_per_level(spark, rows):
    context = spark.sparkContext
    training_set = TrainingSet.prepare(rows, FEATURE_NAMES, 128)
    context.addJobTag("deep-trees")
    try:
        training_set.fit(
            BoostingSettings(n_trees=4, min_leaf_rows=2, rows_per_task=1_000)
        )
    finally:
        context.removeJobTag("deep-trees")
    assert (
        0
        < len(context._jsc.sc().statusTracker().getJobIdsForTag("deep-trees"))
        <= 3 * 4
    )


def test_loading_mllib_ensemble_preserves_predictions(spark, tmp_path):
    df = spark.range(400).selectExpr(
        "id seq", "nullif(id % 4, 3) x", "2d + id % 4 % 3 stars"
    )
    vector_df = df.withColumn(
        "features", array_to_vector(expr("array(ifnull(x + 1d, 4), ifnull(x + 2d, 0))"))
    )
    ensemble = GBTRegressor(labelCol="stars", maxIter=3, maxDepth=1).fit(vector_df)
    ensemble.save(f"{tmp_path}/trees")
    summary = {
        "n_rows": 400,
        "n_missing": {"x": 100},
        "cut_points": {"x": [0.0, 1.0, 2.0]},
    }
    metadata = {
        "settings": asdict(BoostingSettings(3, 1, start="tree")),
        "summary": summary,
        "slots": [0, 1],
    }
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    model = RatingModel.load(spark, str(tmp_path))
    expected = [
        score
        for _, score in sorted(
            collect_tuples(ensemble.transform(vector_df).select("seq", "prediction"))
        )
    ]
    assert collect_predictions(model, df) == pytest.approx(
        expected
    ) and model.importances() == {"x": 1.0}
