"""Point-in-time collaborative filtering as of the start of several days, from a single pass over the ratings.

Rebuilding the index for every day would repeat nearly all of the work, since few ratings arrive per day. Instead,
each rating has a validity interval, business pairs are generated once, and each link stores a short change log of
its similarity by date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_date,
)

from starblend.functions.similarity import co_rating_similarity, co_rating_terms
from starblend.operators.classes import Classes
from starblend.operators.item_cf import NeighborIndex
from starblend.operators.joins import lookup_join, union_tables
from starblend.operators.links import MIN_COMMON_RATERS, Links
from starblend.operators.overlaps import (
    BLOCK_SIZE,
    Overlaps,
    mark_wanted,
    to_memberships,
)
from starblend.operators.ratings import ITEM, PAIR, USER, filter_valid_stars
from starblend.session import side_by_side
from starblend.sources.scratch import materialize

REQUEST_DATE = "request_date"


class DailyLinks(Links):
    """Links whose similarity is evaluated as of the request date."""

    def __init__(self, overlaps: Overlaps, last_day: date):
        super().__init__(overlaps)
        self._last_day = last_day

    @property
    def similarity(self) -> Column:
        return array_max(
            F.filter("changes", lambda change: change["since"] <= col(REQUEST_DATE))
        )["similarity"]

    @staticmethod
    def _presence(value: Column) -> Column:
        return array_min(value["since"])

    def _every_link(self, pairs: Overlaps | Classes) -> DataFrame:
        return union_tables(*map(self._summarize, pairs.shared_parts()))

    def _summarize(self, shared: DataFrame) -> DataFrame:
        return _link_changes(shared, self._last_day)


def build_daily_index(
    ratings: DataFrame,
    requests: DataFrame,
    days: Sequence[date],
    block: int = BLOCK_SIZE,
) -> NeighborIndex:
    """Build an index that serves each request from ratings loaded before its `request_date`, which must be in `days`."""
    first_day, last_day = min(days), max(days)
    increments = materialize(
        _daily_rating_increments(ratings, first_day, last_day), "arrivals"
    )
    item_codes = mark_wanted(increments.select(ITEM).distinct(), ITEM, requests)
    item_codes = materialize(
        item_codes.withColumn("code", monotonically_increasing_id()), "codes"
    )
    request_users = requests.select(REQUEST_DATE, USER).distinct()
    intervals, items, users = side_by_side(
        ratings.sparkSession,
        [
            lambda: materialize(
                lookup_join(
                    _build_validity_intervals(increments, last_day),
                    item_codes,
                    [ITEM],
                    "inner",
                    increments,
                ),
                "spans",
            ),
            lambda: materialize(
                _daily_items(increments, item_codes, days), "daily-items"
            ),
            lambda: materialize(_daily_users(increments, request_users), "daily-users"),
        ],
    )
    overlaps = Overlaps(
        to_memberships(intervals, "code", USER, "spans"),
        MIN_COMMON_RATERS,
        with_self=True,
        block=block,
    )
    as_of_ratings = (
        lookup_join(intervals, request_users, [USER], "inner")
        .select(REQUEST_DATE, *PAIR, inline("spans"))
        .filter(
            (col("since") <= col(REQUEST_DATE)) & (col(REQUEST_DATE) < col("until"))
        )
        .select(REQUEST_DATE, USER, col(ITEM).alias("neighbor_id"), "stars")
    )
    defaults = dict(items.groupBy(REQUEST_DATE).agg(avg("target_mean")).collect())
    default_by_day = map_from_arrays(
        lit(list(days)), lit([defaults.get(day) for day in days])
    )
    neighbors = items.toDF(REQUEST_DATE, "neighbor_id", "other", "other_mean")
    return NeighborIndex(
        users=users,
        items=items,
        history=materialize(
            as_of_ratings.join(neighbors, [REQUEST_DATE, "neighbor_id"]),
            "daily-history",
        ),
        links=DailyLinks(overlaps, last_day),
        default=default_by_day[col(REQUEST_DATE)].cast("double"),
        longest_history=users.agg(F.max("n_ratings")).first()[0] or 0,
        short_history=block,
        scope=(REQUEST_DATE,),
    )


def _daily_rating_increments(
    ratings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate ratings by pair and effective date `since`, the day after loading. Earlier dates clamp to `first_day`."""
    effective_date = greatest(date_add(to_date("loaded_at"), 1), lit(first_day))
    return (
        filter_valid_stars(ratings)
        .filter(to_date("loaded_at") < lit(last_day))
        .groupBy(*PAIR, effective_date.alias("since"))
        .agg(
            F.max("seq").alias("seq"),
            max_by("stars", "seq").alias("stars"),
            count("*").alias("n"),
            F.sum("stars").alias("total"),
        )
    )


def _build_validity_intervals(increments: DataFrame, last_day: date) -> DataFrame:
    """Collect each pair's ratings as `[since, until)` validity intervals, ignoring late-arriving older ratings."""
    date_window = Window.partitionBy(*PAIR).orderBy("since")
    versions = increments.withColumn("best", F.max("seq").over(date_window)).filter(
        col("seq") == col("best")
    )
    until = coalesce(lead("since").over(date_window), lit(last_day + timedelta(days=1)))
    return (
        versions.withColumn("until", until)
        .groupBy(*PAIR)
        .agg(sort_array(collect_list(struct("since", "until", "stars"))).alias("spans"))
    )


def _daily_totals(increments: DataFrame, key: str) -> DataFrame:
    return increments.groupBy(key, "since").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _daily_items(
    increments: DataFrame, item_codes: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each rated business's mean rating as of each day."""
    date_window = Window.partitionBy(ITEM).orderBy("since")
    means = _daily_totals(increments, ITEM).select(
        ITEM,
        "since",
        coalesce(
            lead("since").over(date_window), lit(max(days) + timedelta(days=1))
        ).alias("until"),
        (F.sum("total").over(date_window) / F.sum("n").over(date_window)).alias(
            "target_mean"
        ),
    )
    valid_days = F.filter(
        lit(list(days)), lambda day: (col("since") <= day) & (day < col("until"))
    )
    return means.join(item_codes, ITEM).select(
        explode(valid_days).alias(REQUEST_DATE),
        ITEM,
        col("code").alias("target"),
        "target_mean",
    )


def _daily_users(increments: DataFrame, request_users: DataFrame) -> DataFrame:
    """Compute each user's mean rating and rating count as of each of their request dates."""
    totals = request_users.join(_daily_totals(increments, USER), USER).filter(
        col("since") <= col(REQUEST_DATE)
    )
    return totals.groupBy(REQUEST_DATE, USER).agg(
        (F.sum("total") / F.sum("n")).alias("user_mean"), F.sum("n").alias("n_ratings")
    )


def _link_changes(shared: DataFrame, last_day: date) -> DataFrame:
    """Build each linked pair's `changes` log: its `similarity` as of each date `since` on which its co-ratings changed.

    A co-rating is added to the running sums once both validity intervals have started, and subtracted when either ends.
    """
    since = greatest("x.since", "y.since")
    until = least("x.until", "y.until")
    events = (
        struct(day.alias("since"), lit(sign).alias("sign"))
        for day, sign in ((since, 1), (until, -1))
    )
    terms = {"n_common": lit(1), **co_rating_terms(col("x.stars"), col("y.stars"))}
    deltas = (
        shared.withColumn("x", explode("x"))
        .withColumn("y", explode("y"))
        .filter(since < until)
        .select("*", inline(array(*events)))
        .filter(col("since") <= lit(last_day))
        .groupBy("a", "b", "since")
        .agg(*(F.sum(col("sign") * term).alias(name) for name, term in terms.items()))
    )
    date_window = Window.partitionBy("a", "b").orderBy("since")
    return (
        deltas.withColumns({name: F.sum(name).over(date_window) for name in terms})
        .filter(col("n_common") >= MIN_COMMON_RATERS)
        .groupBy("a", "b")
        .agg(
            collect_list(
                struct("since", co_rating_similarity().alias("similarity"))
            ).alias("changes")
        )
    )
