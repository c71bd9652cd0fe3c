"""Build the user and business feature tables and join them to user-business pairs.

An id that is missing from a feed gets null features, never 0, to distinguish missing data from a true zero count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_distinct, datediff, lit

from starblend.functions.numeric import finite_or_null
from starblend.operators.checkins import checkin_features
from starblend.operators.joins import lookup_join, prefilter_by_keys, union_tables
from starblend.operators.ordering import latest_by_key
from starblend.operators.rating_stats import (
    STATISTICS,
    item_rating_stats,
    user_rating_stats,
)
from starblend.operators.ratings import ITEM, PAIR, USER, filter_valid_stars
from starblend.session import side_by_side
from starblend.sources.scratch import materialize
from starblend.sources.tables import Feeds

_USER_PROFILE_FEATURES = ("user_avg_stars", "user_review_count", "account_days")
_ITEM_PROFILE_FEATURES = ("item_stars", "item_review_count", "is_open")
_REACTION_FEATURES = ("useful_avg", "funny_avg", "cool_avg")
_PHOTO_FEATURES = ("photo_count",)
_CHECKIN_FEATURES = ("total_checkins", "avg_checkins_per_day", "peak_day", "peak_hour")
_USER_TIP_FEATURES = ("tip_recency_days", "tipped_items")
_ITEM_TIP_FEATURES = ("tip_volume", "tip_users")
_ITEM_STAT_FEATURES = tuple(f"item_{name}" for name in STATISTICS)
_USER_STAT_FEATURES = tuple(f"user_{name}" for name in STATISTICS)
_ACTIVITY_FEATURES = (
    _PHOTO_FEATURES + _CHECKIN_FEATURES + _USER_TIP_FEATURES + _ITEM_TIP_FEATURES
)

# Feature names in model input order.
FEATURES = (
    _USER_PROFILE_FEATURES
    + _ITEM_PROFILE_FEATURES
    + _REACTION_FEATURES
    + _ACTIVITY_FEATURES
)
EXTENDED_FEATURES = (
    _USER_PROFILE_FEATURES
    + _ITEM_PROFILE_FEATURES
    + _ITEM_STAT_FEATURES
    + _REACTION_FEATURES
    + _USER_STAT_FEATURES
    + _ACTIVITY_FEATURES
)
ITEM_FEATURES = (
    _ITEM_PROFILE_FEATURES
    + _REACTION_FEATURES
    + _PHOTO_FEATURES
    + _CHECKIN_FEATURES
    + _ITEM_TIP_FEATURES
)
FEATURES_BY_FEED = {
    "user_profiles": _USER_PROFILE_FEATURES,
    "business_profiles": _ITEM_PROFILE_FEATURES,
    "reviews": _REACTION_FEATURES,
    "photos": _PHOTO_FEATURES,
    "checkins": _CHECKIN_FEATURES,
    "tips": _USER_TIP_FEATURES + _ITEM_TIP_FEATURES,
}
VOTE_COLUMNS = ("useful", "funny", "cool")


def user_profile_features(user_profiles: DataFrame, as_of: date) -> DataFrame:
    """Return the average stars, review count and account age from each user's latest profile."""
    return latest_by_key(user_profiles, [USER]).select(
        USER,
        finite_or_null("average_stars").alias("user_avg_stars"),
        col("review_count").alias("user_review_count"),
        datediff(lit(as_of), "member_since").alias("account_days"),
    )


def item_profile_columns() -> list[Column | str]:
    """Return the feature columns to select from a business profile."""
    return [
        finite_or_null("stars").alias("item_stars"),
        col("review_count").alias("item_review_count"),
        "is_open",
    ]


def item_profile_features(business_profiles: DataFrame) -> DataFrame:
    """Return the stars, review count and open flag from each business's latest profile."""
    return latest_by_key(business_profiles, [ITEM]).select(
        ITEM, *item_profile_columns()
    )


def item_reaction_means(reviews: DataFrame) -> DataFrame:
    """Compute the review count and the mean of each vote type per business."""
    return reviews.groupBy(ITEM).agg(
        count("*").alias("n_reviews"),
        *(avg(vote).alias(f"{vote}_avg") for vote in VOTE_COLUMNS),
    )


def item_photo_counts(photos: DataFrame) -> DataFrame:
    """Count distinct photos per business."""
    return photos.groupBy(ITEM).agg(count_distinct("photo_id").alias("photo_count"))


def user_tip_features(tips: DataFrame, as_of: date) -> DataFrame:
    """Compute the days since the latest tip and the number of distinct businesses tipped per user."""
    return (
        tips.filter(col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            datediff(lit(as_of), F.max("tip_date")).alias("tip_recency_days"),
            count_distinct(ITEM).alias("tipped_items"),
        )
    )


def item_tip_features(tips: DataFrame) -> DataFrame:
    """Count tips and distinct tip authors per business."""
    return tips.groupBy(ITEM).agg(
        count("*").alias("tip_volume"), count_distinct(USER).alias("tip_users")
    )


def _outer_join(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames that are unique on `key`, using a single shuffle instead of one per join."""
    unioned = union_tables(*dfs).drop("n_reviews")
    return unioned.groupBy(key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != key)
    )


def user_features(feeds: Feeds, as_of: date, extended: bool = False) -> DataFrame:
    """Build the features for every user present in any feed; `extended` adds the rating statistics."""
    feature_dfs = [
        user_profile_features(feeds.user_profiles, as_of),
        user_tip_features(feeds.tips, as_of),
    ]
    if extended:
        feature_dfs.append(user_rating_stats(feeds.reviews))
    return _outer_join(feature_dfs, USER)


def item_features(feeds: Feeds, extended: bool = False) -> DataFrame:
    """Build the features for every business present in any feed; `extended` adds the rating statistics."""
    feature_dfs = [
        item_profile_features(feeds.business_profiles),
        item_reaction_means(feeds.reviews),
        item_photo_counts(feeds.photos),
        checkin_features(feeds.checkins),
        item_tip_features(feeds.tips),
    ]
    if extended:
        feature_dfs.append(item_rating_stats(feeds.reviews))
    return _outer_join(feature_dfs, ITEM)


@dataclass(frozen=True)
class FeatureTables:
    """Precomputed user and business feature tables, so pairs need two joins instead of one per feed."""

    users: DataFrame
    items: DataFrame

    @classmethod
    def build(
        cls, feeds: Feeds, as_of: date, extended: bool = False
    ) -> "FeatureTables":
        """Compute and materialize both tables, with day counts relative to `as_of`."""
        users, items = side_by_side(
            feeds.tips.sparkSession,
            [
                lambda: materialize(
                    user_features(feeds, as_of, extended), "user-features"
                ),
                lambda: materialize(item_features(feeds, extended), "item-features"),
            ],
        )
        return cls(users, items)

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the available features, in model input order."""
        return tuple(
            name
            for name in EXTENDED_FEATURES
            if name in self.users.columns + self.items.columns
        )

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Left join all features to `pairs` without dropping or duplicating rows."""
        users = prefilter_by_keys(self.users, pairs, [USER])
        items = prefilter_by_keys(self.items, pairs, [ITEM])
        joined = lookup_join(
            lookup_join(pairs, users, [USER]), items, [ITEM], skewed_like=pairs
        )
        return joined.select(*pairs.columns, *self.names)

    def labelled(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings with valid stars, joined to their features, for training or evaluation."""
        return self.attach(filter_valid_stars(ratings).select("seq", *PAIR, "stars"))


def count_missing(feature_names: Sequence[str]) -> Column:
    """Count the nulls among the given features in each row."""
    return sum((col(name).isNull().cast("int") for name in feature_names), lit(0))


def feature_vectors(ratings: DataFrame, tables: FeatureTables) -> DataFrame:
    """Build the training matrix: a `label` and a feature array per rating, with nulls for missing features."""
    return tables.labelled(ratings).select(
        "seq",
        col("stars").alias("label"),
        array(*(col(name).cast("double") for name in tables.names)).alias("features"),
        count_missing(tables.names).alias("n_missing"),
    )
