"""Streaming jobs that update the rating matrix and mean ratings incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starblend.operators.joins import union_tables
from starblend.operators.ordering import latest_by_key
from starblend.operators.ratings import PAIR, explode_sides, filter_valid_stars
from starblend.plans.refresh import matrix_table, rating_records
from starblend.sources.stored import KeyedTable
from starblend.streaming.job import StreamingJob, write_stream_to_table

# Means up to this magnitude fit in the decimal sum for up to a hundred billion businesses.
EXTREME_MEAN_THRESHOLD = 1e9

_DECIMAL_TYPE = "decimal(38,18)"
_SUM_COLUMNS = ("n", "total", "n_extreme")


class RatingMatrix(StreamingJob):
    """Upsert the latest rating per user-business pair. The table keeps the highest `seq`, so the job is stateless."""

    inputs = ("ratings",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = matrix_table(spark, output_dir)

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return write_stream_to_table(
            rating_records(ratings), self.table, lambda df: latest_by_key(df, PAIR)
        )


class RatingMeans(StreamingJob):
    """Maintain the mean rating per user and business, plus the derived global fallback under side `default`.

    The default row stores the running sum of all business means, so a batch looks up only the means it replaces. The
    sum is a decimal, so subtracting a mean exactly reverses adding it and no rounding error accumulates across batches.
    Means whose magnitude exceeds `EXTREME_MEAN_THRESHOLD` are excluded from the running sum and re-aggregated in each
    batch, which requires a table scan as long as any exist.
    """

    inputs = ("ratings",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(spark, output_dir, ["side", "entity_id"])

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        means = (
            filter_valid_stars(ratings)
            .select(explode_sides(), "stars")
            .groupBy(*self.table.keys)
            .agg(count("*").alias("n"), avg("stars").alias("mean_rating"))
        )
        return write_stream_to_table(means, self.table, self._with_default)

    def read(self) -> DataFrame:
        return super().read().drop("total", "n_extreme")

    def _with_default(self, updates: DataFrame) -> DataFrame:
        business_means = updates.filter(col("side") == "business")
        keys = self.table.keys
        default_key = (
            updates.sparkSession.range(0, 1, 1, 1)
            .select(lit("default"), lit("all"))
            .toDF(*keys)
        )
        contributions = business_means.select(*_sum_contributions(1))
        if self.table.exists():
            lookup_keys = business_means.select(*keys).union(default_key)
            contributions = contributions.union(
                self.table.read_for(lookup_keys)
                .join(lookup_keys, keys, "left_semi")
                .select(*_stored_contributions())
            )
        n, total, n_extreme = (
            value or 0
            for value in contributions.agg(*map(F.sum, contributions.columns)).first()
        )
        extreme_sum = self._sum_of_extremes(business_means) if n_extreme else 0.0
        columns = {
            "n": lit(n).cast("bigint"),
            "mean_rating": lit((float(total) + extreme_sum) / n if n else None).cast(
                "double"
            ),
            "total": lit(str(total)).cast(_DECIMAL_TYPE),
            "n_extreme": lit(n_extreme).cast("bigint"),
        }
        return union_tables(updates, default_key.withColumns(columns))

    def _sum_of_extremes(self, business_means: DataFrame) -> float:
        if self.table.exists():
            stored_extremes = self.table.read().filter(
                (col("side") == "business") & _is_extreme()
            )
            business_means = union_tables(
                business_means,
                stored_extremes.join(business_means, "entity_id", "left_anti"),
            )
        return business_means.filter(_is_extreme()).agg(F.sum("mean_rating")).first()[0]


def _is_extreme() -> Column:
    return ~col("mean_rating").between(-EXTREME_MEAN_THRESHOLD, EXTREME_MEAN_THRESHOLD)


def _sum_contributions(sign: int) -> list[Column]:
    """Return a business mean's contribution to each of `_SUM_COLUMNS`. A `sign` of -1 retracts it."""
    total = when(~_is_extreme(), col("mean_rating") * sign).cast(_DECIMAL_TYPE)
    contributions = lit(sign).cast("bigint"), total, _is_extreme().cast("bigint") * sign
    return [
        contribution.alias(name)
        for contribution, name in zip(contributions, _SUM_COLUMNS)
    ]


def _stored_contributions() -> list[Column]:
    """Return contributions for stored rows: running sums for the default row, retractions for replaced businesses."""
    is_default = col("side") == "default"
    return [
        when(is_default, col(name)).otherwise(retraction).alias(name)
        for name, retraction in zip(_SUM_COLUMNS, _sum_contributions(-1))
    ]
