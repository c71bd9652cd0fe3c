"""Queries that run an initial table load and then apply an incremental update.

Each merges its increment twice to simulate a scheduler retry. Merges are idempotent, so the second is a no-op.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starblend.operators.audits import union_profiles
from starblend.operators.item_cf import NeighborIndex
from starblend.plans import refresh
from starblend.plans.backfill import DailyBackfill
from starblend.plans.erasure import ACTIVITY_TABLES, METRICS_TABLE, ActivityStore
from starblend.queries import inputs
from starblend.queries.inputs import INCREMENT_START
from starblend.session import side_by_side
from starblend.sources.scratch import materialize, new_scratch_path
from starblend.sources.stored import KeyedTable
from starblend.sources.tables import read_table, read_table_all_columns


def _split_base_and_increment(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_base = col("loaded_at") < lit(INCREMENT_START)
    return records.filter(is_base), records.filter(~is_base)


def _upsert(table: KeyedTable, earlier: DataFrame, increment: DataFrame) -> DataFrame:
    refresh.merge_records(table, earlier)
    outcomes = refresh.merge_records(table, increment)
    refresh.merge_records(table, increment)
    return refresh.with_outcomes(table, outcomes)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a month of ratings into the rating matrix and return it with each pair's merge outcome."""
    batches = map(
        refresh.rating_records,
        _split_base_and_increment(inputs.ratings(spark, data_dir)),
    )
    return _upsert(
        refresh.matrix_table(spark, new_scratch_path(spark, "matrix")), *batches
    )


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a month of user and business profile records and return each profile with its merge outcome."""
    upsert_inputs = zip(
        refresh.profile_tables(spark, new_scratch_path(spark, "profiles")),
        inputs.profiles(spark, data_dir),
    )
    upsert_tasks = (
        partial(_upsert, table, *_split_base_and_increment(records))
        for table, records in upsert_inputs
    )
    merged = union_profiles(*side_by_side(spark, upsert_tasks))
    return merged.select("side", "entity_id", "seq", "stars", "review_count", "outcome")


def similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute similarities for the business pairs affected by a month of ratings and return the updated table."""
    base, increment = _split_base_and_increment(inputs.ratings(spark, data_dir))
    store = refresh.SimilarityStore(spark, new_scratch_path(spark, "similarities"))
    for ratings in (base, increment, increment):
        store.merge(ratings)
    return store.read()


def prediction_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored predictions before and after a month of ratings and flag those that changed."""
    ratings = inputs.ratings(spark, data_dir)
    requests = inputs.requests(spark, data_dir)

    def predict(train_ratings: DataFrame) -> DataFrame:
        return materialize(
            NeighborIndex.build(train_ratings, targets=requests).answer(requests),
            "answers",
        )

    base, _ = _split_base_and_increment(ratings)
    old_predictions, new_predictions = side_by_side(
        spark, (partial(predict, df) for df in (base, ratings))
    )
    table = refresh.prediction_table(spark, new_scratch_path(spark, "predictions"))
    refresh.merge_predictions(table, old_predictions)
    previous_snapshot = table.read()
    refresh.merge_predictions(table, new_predictions)
    refresh.merge_predictions(table, new_predictions)
    return refresh.compare_predictions(previous_snapshot, table.read())


def user_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows for users without an account and return per-business metrics with deleted row counts."""
    store = ActivityStore(spark, new_scratch_path(spark, "activity"))
    store.create(
        {
            name: read_table_all_columns(spark, data_dir, name)
            for name in ACTIVITY_TABLES
        }
    )
    for _ in range(2):
        store.erase(
            store.users_without_account(read_table(spark, data_dir, "user_profiles"))
        )
    return store.read(METRICS_TABLE)


def daily_cf_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions as of the start of each request date, stopping halfway and then resuming."""
    output_path = new_scratch_path(spark, "backfill")

    def create_backfill() -> DailyBackfill:
        return DailyBackfill(
            inputs.ratings(spark, data_dir),
            read_table(spark, data_dir, "score_pairs"),
            output_path,
        )

    interrupted_backfill = create_backfill()
    days = interrupted_backfill.pending_days()
    interrupted_backfill.run(days[: len(days) // 2])
    resumed_backfill = create_backfill()
    resumed_backfill.run()
    return resumed_backfill.read()
