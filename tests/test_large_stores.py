"""Tests that small updates to a large stored table avoid a full scan or rewrite."""

import random

import pytest

from starblend.plans.refresh import merge_records
from starblend.sources.tables import SCHEMAS
from starblend.streaming.job import run_stream
from starblend.streaming.ratings import RatingMeans
from tests.support import make_ratings_df

RECORDS_SCHEMA = "key string, seq bigint"
N_KEYS = 50_000


def stream_and_get_default_mean(spark, job, landing_dir, rating_rows):
    make_ratings_df(spark, rating_rows).coalesce(1).write.mode("append").parquet(
        str(landing_dir)
    )
    run_stream(
        job.writer(
            spark.readStream.schema(SCHEMAS["ratings"]).parquet(str(landing_dir))
        )
    )
    return tuple(
        RatingMeans(spark, job.table.path).read().filter("side = 'default'").first()
    )[2:]


def test_default_mean_includes_outlier_and_recovers_without_precision_loss(
    spark, tmp_path
):
    job = RatingMeans(spark, f"{tmp_path}/means")
    landing_dir = tmp_path / "landing"
    assert stream_and_get_default_mean(
        spark, job, landing_dir, [("u", "absurd", 1e300), ("u", "plain", 4.0)]
    ) == (2, 5e299)
    assert stream_and_get_default_mean(
        spark, job, landing_dir, [("v", "plain", 5.0)]
    ) == (2, 5e299)
    assert stream_and_get_default_mean(
        spark, job, landing_dir, [("v", "absurd", -1e300)]
    ) == (2, 2.25)
