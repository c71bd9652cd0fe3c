"""Ingest a stream of raw lines into one typed table per feed and a quarantine table, with audit counts of all lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starblend.operators.joins import union_tables
from starblend.session import side_by_side
from starblend.sources.feeds import (
    ACCEPTED,
    FEEDS,
    HEADER,
    REJECT_REASONS,
    UNKNOWN_FEED,
    Feed,
    is_rejected,
    mark_headers,
)
from starblend.sources.stored import AppendTable
from starblend.streaming.job import StreamingJob, for_each_batch

# A stream has no first line, so CSV headers are detected by matching their text.
CSV_HEADER = "user_id,business_id,stars"


def _parse(lines: DataFrame, feed: Feed) -> DataFrame:
    parsed = feed.parse(lines.filter(col("feed") == feed.name))
    return mark_headers(parsed, lit(CSV_HEADER)) if feed.has_header else parsed


class FeedIngest(StreamingJob):
    """Route lines to each feed's `accepted` table or to `quarantine`, and record counts by status in `table`."""

    inputs = ("feed_lines",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self.accepted = {
            name: AppendTable(spark, f"{output_dir}/{feed.table}")
            for name, feed in FEEDS.items()
        }
        self.quarantine = AppendTable(spark, f"{output_dir}/quarantine")
        self.table = AppendTable(spark, f"{output_dir}/ledger")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        unknown_feed_lines = lines.filter(~col("feed").isin(*FEEDS)).withColumn(
            "status", lit(UNKNOWN_FEED)
        )
        parsed = union_tables(
            unknown_feed_lines, *(_parse(lines, feed) for feed in FEEDS.values())
        )
        pruned = parsed.withColumn("raw_line", when(is_rejected(), col("raw_line")))
        return for_each_batch(pruned, self._folder, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Cache the batch so it is parsed once, and write its ten outputs. A retry skips completed writes."""
        accepted = batch_df.persist().filter(col("status") == ACCEPTED)
        outputs = {
            table: accepted.filter(col("feed") == name).select(
                "seq", *FEEDS[name].columns
            )
            for name, table in self.accepted.items()
        }
        outputs[self.quarantine] = batch_df.filter(is_rejected()).select(
            "feed", "seq", col("status").alias("reason"), "raw_line"
        )
        try:
            side_by_side(
                batch_df.sparkSession,
                (partial(table.write, df, batch_id) for table, df in outputs.items()),
            )
            self.table.write(
                batch_df.groupBy("feed", "status").agg(count("*").alias("n")), batch_id
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return each feed's line counts by status. A batch is counted only after all its outputs are written."""
        status_columns = {
            HEADER: "n_headers",
            **{status: f"n_{status}" for status in (ACCEPTED, *REJECT_REASONS)},
        }
        counts = (
            F.sum(when(col("status") == status, col("n")).otherwise(0)).alias(name)
            for status, name in status_columns.items()
        )
        return (
            self.table.read().groupBy("feed").agg(F.sum("n").alias("n_lines"), *counts)
        )
