"""Ingest a delivery of raw files, classifying each line as accepted, header or quarantined."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    translate,
    when,
)

from starblend.operators.joins import union_tables
from starblend.operators.ordering import number_rows
from starblend.session import side_by_side
from starblend.sources import files
from starblend.sources.feeds import (
    ACCEPTED,
    FEEDS,
    JSON_FEEDS,
    UNKNOWN_FEED,
    Feed,
    is_rejected,
    mark_headers,
)
from starblend.sources.lines import read_lines
from starblend.sources.scratch import materialize
from starblend.sources.tables import Feeds

BYTE_ORDER_MARK = "\ufeff"
QUARANTINE_MARKER = "_QUARANTINE"

# `monotonically_increasing_id` starts each partition's IDs at a multiple of this value.
_IDS_PER_TASK = 1 << 33


class RejectedLineError(ValueError):
    """Raised in strict mode when a line fails feed validation."""

    def __init__(self, feed: str, line_no: int, reason: str):
        super().__init__(f"line {line_no} of feed {feed} was rejected: {reason}")
        self.feed = feed
        self.line_no = line_no
        self.reason = reason


def _union_rejects(parsed_dfs: Sequence[DataFrame]) -> DataFrame:
    columns = ("feed", "line_no", col("status").alias("reason"), "raw_line")
    return union_tables(
        *(lines.filter(is_rejected()).select(*columns) for lines in parsed_dfs)
    )


def _read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    def parse(lines: DataFrame) -> DataFrame:
        # Don't store `raw_line` for accepted JSON records; it is mostly text that no job reads.
        return feed.parse(lines).withColumn(
            "raw_line", when(is_rejected() | feed.has_header, col("raw_line"))
        )

    lines = read_lines(spark, path, parse).withColumn("feed", lit(feed.name))
    if (
        feed.has_header
        and (header_row := lines.filter(col("line_no") == 1).select("raw_line").first())
        is not None
    ):
        return mark_headers(lines, lit(header_row.raw_line))
    return lines


@dataclass(frozen=True)
class Delivery:
    """Parsed, numbered lines from multiple feeds, keyed by feed name."""

    lines: Mapping[str, DataFrame]

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        paths: Mapping[Feed, str],
        quarantine: str | None = None,
        strict: bool = False,
    ) -> "Delivery":
        """Read each feed from its path.

        If `quarantine` is set, overwrite the table at that path with the rejected lines. In `strict` mode,
        also raise `RejectedLineError` for the first rejected line.
        """
        parsed_dfs = side_by_side(
            spark,
            (partial(_read_feed, spark, feed, path) for feed, path in paths.items()),
        )
        delivery = cls({feed.name: lines for feed, lines in zip(paths, parsed_dfs)})
        if quarantine:
            files.check_safe_to_overwrite(spark, quarantine, QUARANTINE_MARKER)
            delivery.rejected().write.mode("overwrite").parquet(quarantine)
            files.write_text(spark, f"{quarantine}/{QUARANTINE_MARKER}", "")
        if strict and (
            first_reject := delivery.rejected().orderBy("feed", "line_no").first()
        ):
            raise RejectedLineError(
                first_reject.feed, first_reject.line_no, first_reject.reason
            )
        return delivery

    def accepted(self, name: str) -> DataFrame:
        """Return `line_no` and the typed columns of a feed's accepted lines."""
        return (
            self.lines[name]
            .filter(col("status") == ACCEPTED)
            .select("line_no", *FEEDS[name].columns)
        )

    def table(self, name: str) -> DataFrame:
        """Return a feed's accepted lines as a typed table, with `line_no` renamed to `seq`."""
        return self.accepted(name).withColumnRenamed("line_no", "seq")

    def feature_feeds(self) -> Feeds:
        """Return the six JSON feeds as input tables for feature engineering."""
        return Feeds(**{feed.table: self.table(feed.name) for feed in JSON_FEEDS})

    def rejected(self) -> DataFrame:
        """Return `feed`, `line_no`, `reason` and `raw_line` for every rejected line."""
        return _union_rejects(list(self.lines.values()))


def rejected_lines(feed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines from a delivery table of `seq`, `feed` and `raw_line`, including unknown feeds."""
    lines = materialize(
        number_rows(feed_lines, "seq", "line_no", by=["feed"]), "numbered-lines"
    )
    unknown_feed_df = lines.filter(~col("feed").isin(*FEEDS)).withColumn(
        "status", lit(UNKNOWN_FEED)
    )

    def parse(feed: Feed) -> DataFrame:
        feed_df = lines.filter(col("feed") == feed.name)
        if not feed.has_header:
            return feed.parse(feed_df)
        return mark_headers(
            feed.parse(feed_df),
            feed_df.filter(col("line_no") == 1).select("raw_line").scalar(),
        )

    return _union_rejects([unknown_feed_df, *map(parse, FEEDS.values())])


def unpack_delivery(
    feed_lines: DataFrame, output_dir: str, feeds: Sequence[Feed]
) -> None:
    """Export a delivery table to a new `output_dir`, with one subdirectory of ordered part files per feed.

    Embedded line breaks are written as a bare CR, so the line is not split and still fails validation.
    Readers strip a byte-order mark (BOM) from each part file, so a first line starting with U+FEFF gets an extra one.
    """
    line = translate("raw_line", "\n", "\r")
    is_first_in_partition = col("position") % _IDS_PER_TASK == 0
    prefix = when(
        is_first_in_partition & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    suffix = when(line.endswith("\r"), "\r").otherwise("")

    def write_feed(feed: Feed) -> None:
        sorted_df = feed_lines.filter(col("feed") == feed.name).orderBy("seq")
        indexed_df = sorted_df.withColumn("position", monotonically_increasing_id())
        indexed_df.select(concat(prefix, line, suffix)).write.text(
            f"{output_dir}/{feed.file_name}"
        )

    side_by_side(feed_lines.sparkSession, (partial(write_feed, feed) for feed in feeds))
