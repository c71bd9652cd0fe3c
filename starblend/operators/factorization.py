"""Matrix factorization: the bias baseline plus latent factors that MLlib's ALS fits to its residuals.

ALS solves each id in a single task, so ids with very many ratings are split into random shards. The ALS output is used
only for initialization. The final factors come from one more iteration that treats all ids alike: it solves the
regularized least-squares problem over all of an id's ratings, using a distributed aggregation.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from starblend.functions.numeric import clamp
from starblend.operators.baseline import BiasBaseline
from starblend.operators.joins import find_hot_keys, key_hash, lookup_join, union_tables
from starblend.operators.ratings import (
    ITEM,
    PAIR,
    USER,
    cold_start_fallback,
    default_stars,
    rating_matrix,
)
from starblend.session import shuffle_partitions, side_by_side
from starblend.sources.scratch import materialize

_MIN_RATINGS_PER_BLOCK = 25_000
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class FactorSettings:
    """Matrix factorization hyperparameters. `shard_size` limits the number of ratings passed to ALS under one id."""

    rank: int = 10
    regularization: float = 0.3
    iterations: int = 8
    bias_iterations: int = 3
    shard_size: int = 50_000
    seed: int = 901


def matrix_factorization_predict(
    ratings: DataFrame, pairs: DataFrame, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Add `source` and `prediction` using the latent factors, or the cold-start fallback if an id has no ratings."""
    spark = ratings.sparkSession
    matrix = rating_matrix(ratings)
    baseline, user_slots, item_slots = side_by_side(
        spark,
        [
            lambda: BiasBaseline.fit(
                matrix, default_stars(ratings), settings.bias_iterations
            ),
            lambda: _build_slot_index(matrix, USER, settings.shard_size),
            lambda: _build_slot_index(matrix, ITEM, settings.shard_size),
        ],
    )
    residuals = baseline.attach(matrix).select(
        *PAIR, (col("stars") - col("baseline")).alias("residual")
    )
    training = _assign_slots(
        _assign_slots(residuals, user_slots, USER, matrix), item_slots, ITEM, matrix
    )
    training = materialize(training, "residuals")
    scored = baseline.attach(cold_start_fallback(ratings, pairs))
    score = col("baseline")
    if n_ratings := training.count():
        n_blocks = min(
            ceil(n_ratings / _MIN_RATINGS_PER_BLOCK), shuffle_partitions(spark)
        )
        model = ALS(
            rank=settings.rank,
            regParam=settings.regularization,
            maxIter=settings.iterations,
            seed=settings.seed,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            userCol=f"{USER}_slot",
            itemCol=f"{ITEM}_slot",
            ratingCol="residual",
        ).fit(training)
        initial_factors = materialize(
            model.userFactors.toDF(f"{USER}_slot", f"{USER}_factors"), "factors"
        )
        with_initial_factors = lookup_join(
            training, initial_factors, [f"{USER}_slot"], "inner"
        )
        item_factors = solve_factors(
            with_initial_factors, ITEM, f"{USER}_factors", settings, training
        )
        user_factors = solve_factors(
            lookup_join(training, item_factors, [ITEM], "inner"),
            USER,
            f"{ITEM}_factors",
            settings,
            training,
        )
        scored = lookup_join(
            lookup_join(scored, user_factors, [USER], skewed_like=pairs),
            item_factors,
            [ITEM],
            skewed_like=pairs,
        )
        score += sum(
            col(f"{USER}_factors")[k] * col(f"{ITEM}_factors")[k]
            for k in range(settings.rank)
        )
    is_known = col("source") == "known"
    return scored.select(
        *pairs.columns,
        when(is_known, "factors").otherwise(col("source")).alias("source"),
        clamp(when(is_known, score).otherwise(col("fallback"))).alias("prediction"),
    )


def _build_slot_index(matrix: DataFrame, key: str, shard_size: int) -> DataFrame:
    """Assign each shard of each id a unique 32-bit `slot`, as ALS requires. Hash buckets are numbered in parallel."""
    n_buckets = shuffle_partitions(matrix.sparkSession) * _BUCKETS_PER_TASK
    shards = (
        matrix.groupBy(key)
        .agg(F.ceil(count("*") / shard_size).alias("shards"))
        .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
        .withColumn("lane", pmod(xxhash64(key, "shard"), lit(n_buckets)))
    )
    offset = row_number().over(Window.partitionBy("lane").orderBy(key, "shard")) - 1
    return materialize(
        shards.select(
            key, (offset * n_buckets + col("lane")).cast("int").alias("slot")
        ),
        "slots",
    )


def _assign_slots(
    df: DataFrame, slots: DataFrame, key: str, matrix: DataFrame
) -> DataFrame:
    """Add `<key>_slot` by hashing each row to a shard. Salting with `key` keeps user and item shards independent."""
    slots_by_id = slots.groupBy(key).agg(
        sort_array(collect_list("slot")).alias("choices")
    )
    slot = col("choices")[pmod(F.hash(lit(key), *PAIR), size("choices"))]
    return (
        lookup_join(df, slots_by_id, [key], "inner", matrix)
        .withColumn(f"{key}_slot", slot)
        .drop("choices")
    )


def solve_factors(
    df: DataFrame,
    key: str,
    fixed_factors_col: str,
    settings: FactorSettings,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Solve for each id's `<key>_factors` by ridge regression of `residual` on the factors in `fixed_factors_col`.

    The normal equations are aggregated into columns `m_<row>_<column>`, with the right-hand side last, and solved by
    Gauss-Jordan elimination. The ridge penalty scales with the row count, as in ALS, and keeps every pivot positive.

    The aggregates are several times wider than an input row, and on a cluster few rows of an id share a partition, so
    rows are repartitioned by key first. Only hot keys, detected in `skewed_like` or else `df`, are aggregated map-side.
    """
    rank = settings.rank
    terms = [*(f"double({fixed_factors_col}[{k}])" for k in range(rank)), "residual"]
    sums = [
        expr(f"sum({terms[i]} * {terms[j]}) AS m_{i}_{j}")
        for i in range(rank)
        for j in range(i, rank + 1)
    ]
    ridge = (count("*") * settings.regularization).alias("ridge")
    hot_keys = list(find_hot_keys(df if skewed_like is None else skewed_like, [key]))
    is_hot = key_hash([key]).isin(hot_keys)
    subsets = [df.filter(~is_hot).repartition(key)] + (
        [df.filter(is_hot)] if hot_keys else []
    )
    equations = union_tables(
        *(subset.groupBy(key).agg(ridge, *sums) for subset in subsets)
    )
    augmented_matrix_exprs = (
        f"m_{min(i, j)}_{max(i, j)} {'+ ridge' * (i == j)} AS m_{i}_{j}"
        for i in range(rank)
        for j in range(rank + 1)
    )
    equations = equations.selectExpr(key, *augmented_matrix_exprs)
    for pivot in range(rank):
        scaled_pivot_row = {
            j: f"m_{pivot}_{j} / m_{pivot}_{pivot}" for j in range(pivot + 1, rank + 1)
        }
        elimination_exprs = (
            f"{factor if i == pivot else f'm_{i}_{j} - m_{i}_{pivot} * {factor}'} AS m_{i}_{j}"
            for i in range(rank)
            for j, factor in scaled_pivot_row.items()
        )
        equations = equations.selectExpr(key, *elimination_exprs)
    solution = array(*(f"m_{i}_{rank}" for i in range(rank)))
    return materialize(
        equations.select(key, solution.alias(f"{key}_factors")), "factors"
    )
