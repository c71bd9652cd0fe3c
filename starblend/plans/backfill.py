"""Backfill daily scoring: score each day's requests against the ratings as of the start of that day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, to_date, try_divide

from starblend.functions.reports import constant_table
from starblend.operators.overlaps import BLOCK_SIZE
from starblend.operators.ratings import PAIR
from starblend.operators.timeline import REQUEST_DATE, build_daily_index
from starblend.sources import files
from starblend.sources.scratch import materialize

_SCHEMA = (
    f"seq bigint, {REQUEST_DATE} date, user_id string, business_id string, cf_prediction double, n_neighbors bigint, "
    "source string, alpha double"
)


@dataclass(frozen=True)
class DailyBackfill:
    """Writes one partition per request date under `output`. A partition is complete once it has a success marker.

    Each pass over the ratings scores up to `days_per_pass` days, so an interrupted run loses at most one batch.
    """

    ratings: DataFrame
    pairs: DataFrame
    output: str
    days_per_pass: int = 32
    block: int = BLOCK_SIZE

    def pending_days(self) -> list[date]:
        """Return the dates that have requests but no completed partition, in ascending order."""
        request_dates = {
            row[0] for row in self._requests().select(REQUEST_DATE).distinct().collect()
        }
        return sorted(request_dates - set(self.finished_days()))

    def finished_days(self) -> list[date]:
        """Return the dates of the completed partitions."""
        names = files.list_completed_folders(self.pairs.sparkSession, self.output)
        return [
            date.fromisoformat(name.removeprefix(f"{REQUEST_DATE}="))
            for name in names
            if name.startswith(f"{REQUEST_DATE}=")
        ]

    def run(self, days: Sequence[date] | None = None) -> list[date]:
        """Score the pending days, or overwrite only the given days, and return the days that were scored."""
        days = self.pending_days() if days is None else sorted(set(days))
        for start in range(0, len(days), self.days_per_pass):
            self._score(days[start : start + self.days_per_pass])
        return days

    def read(self) -> DataFrame:
        """Read the predictions from all completed partitions."""
        spark = self.pairs.sparkSession
        empty_df = constant_table(spark, [], _SCHEMA)
        if not (paths := [self._folder(day) for day in self.finished_days()]):
            return empty_df
        return (
            spark.read.schema(_SCHEMA)
            .option("basePath", self.output)
            .parquet(*paths)
            .select(*empty_df.columns)
        )

    def _folder(self, day: date) -> str:
        return f"{self.output}/{REQUEST_DATE}={day.isoformat()}"

    def _requests(self) -> DataFrame:
        return self.pairs.select("seq", to_date("loaded_at").alias(REQUEST_DATE), *PAIR)

    def _score(self, days: list[date]) -> None:
        spark = self.pairs.sparkSession
        requests = self._requests().filter(col(REQUEST_DATE).isin(days))
        scored = materialize(
            build_daily_index(self.ratings, requests, days, self.block).predict(
                requests
            ),
            "daily-scores",
        )
        max_neighbors = scored.groupBy(REQUEST_DATE).agg(
            F.max("n_neighbors").alias("largest")
        )
        alpha = coalesce(try_divide("n_neighbors", "largest"), lit(0.0))
        # Safe to broadcast: at most `days_per_pass` rows.
        result = (
            scored.join(broadcast(max_neighbors), REQUEST_DATE)
            .withColumn("alpha", alpha)
            .drop("largest")
        )
        result.write.partitionBy(REQUEST_DATE).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.output)
        for path in map(self._folder, days):
            if files.exists(spark, path):
                files.write_success_marker(spark, path)
