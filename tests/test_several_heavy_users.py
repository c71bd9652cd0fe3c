"""Tests for collaborative filtering when three heavy users have rated every business.

All 1.8 billion business pairs have three common raters, but each light user needs only one similarity.
The heavy users rate even IDs 1, 3 and 5 and odd IDs 5, 3 and 1, so same-parity businesses are perfectly correlated.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from starblend.operators.item_cf import item_cf_predict
from starblend.operators.ratings import ITEM, USER
from starblend.plans.backfill import DailyBackfill
from tests.support import assert_same_rows, capture_write_row_counts

N = 60_000


@pytest.fixture(scope="module")
def ratings(spark):
    heavy_df = spark.range(3 * N).selectExpr(
        "id",
        "'heavy-' || id % 3",
        "string(id div 3)",
        "3d + 2 * (id % 3 - 1) * if(id div 3 % 2 = 0, 1, -1)",
    )
    light_df = spark.range(N).selectExpr("-1 - id", "string(id)", "string(id)", "4d")
    return (
        heavy_df.union(light_df)
        .toDF("seq", USER, ITEM, "stars")
        .selectExpr("*", "timestamp_ntz'2023-01-01' loaded_at")
    )


@pytest.fixture(scope="module")
def requests(spark):
    """Return one request per light user: a business similar to the rated one for even IDs, dissimilar for odd IDs."""
    target = f"string((id + 2 - id % 2) % {N}) AS business_id"
    loaded_at = "timestamp_ntz'2024-01-01' AS loaded_at"
    return spark.range(N).selectExpr(
        "id AS seq", "string(id) AS user_id", target, "4d AS stars", loaded_at
    )


@pytest.fixture(autouse=True)
def nothing_quadratic_is_stored():
    with capture_write_row_counts() as row_counts:
        yield
    assert max(sum(sizes) for _, sizes in row_counts) <= 4 * N


def assert_expected_scores(predictions):
    actual = predictions.groupBy(
        col("seq") % 2, F.round("cf_prediction", 9), "n_neighbors"
    ).count()
    assert_same_rows(actual, [(0, 4.0, 1, N // 2), (1, 3.25, 0, N // 2)])


def test_predictions(ratings, requests):
    assert_expected_scores(item_cf_predict(ratings, requests))


def test_prediction_for_heavy_user(spark, ratings, requests):
    pairs = requests.select(USER, ITEM).union(spark.sql("SELECT 'heavy-2', '0'"))
    prediction = item_cf_predict(ratings, pairs).filter("user_id = 'heavy-2'")
    assert_same_rows(prediction.select("cf_prediction", "n_neighbors"), [(5.0, N // 2)])


def test_backfill(ratings, requests, tmp_path):
    job = DailyBackfill(ratings, requests, str(tmp_path / "days"))
    job.run()
    assert_expected_scores(job.read())
