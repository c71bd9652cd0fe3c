"""The rating matrix and its per-user and per-business aggregates.

`ratings` has the columns `seq`, `user_id`, `business_id` and `stars`. Rows without finite stars are always ignored.
Means include all remaining rows; everything else uses only the latest rating for each user and business.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    floor,
    inline,
    lit,
    max_by,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from starblend.functions.numeric import is_finite
from starblend.operators.joins import lookup_join
from starblend.operators.ordering import balanced_running_totals, with_range_id
from starblend.sources.scratch import materialize

USER = "user_id"
ITEM = "business_id"
PAIR = (USER, ITEM)
# Labels for the two id columns in reports that cover both users and businesses.
SIDES = {"user": USER, "business": ITEM}
# A Spark row is limited to just under 2 GB.
MAX_BASKET_BYTES = 2_000_000_000


def filter_valid_stars(df: DataFrame) -> DataFrame:
    """Return the rows where `stars` is a finite number."""
    return df.filter(is_finite("stars"))


def explode_sides() -> Column:
    """Return a generator of `side` and `entity_id` that emits a user row and a business row in a single scan."""
    return inline(
        array(
            *(
                struct(lit(side).alias("side"), col(key).alias("entity_id"))
                for side, key in SIDES.items()
            )
        )
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-business pair, with its `seq` and version count."""
    return (
        filter_valid_stars(ratings)
        .groupBy(*PAIR)
        .agg(
            F.max("seq").alias("seq"),
            max_by("stars", "seq").alias("stars"),
            count("*").alias("n_versions"),
        )
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the sparse rating matrix: `user_id`, `business_id` and `stars`, one row per pair."""
    return latest_ratings(ratings).select(*PAIR, "stars")


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Materialize the current ratings for operators that take a `matrix` and scan it several times."""
    return materialize(current_ratings(ratings), "matrix")


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per user or business, including superseded ratings."""
    return (
        filter_valid_stars(ratings)
        .groupBy(key)
        .agg(count("*").alias("n_ratings"), avg("stars").alias("mean_rating"))
    )


def mean_of_means(item_means: DataFrame) -> DataFrame:
    """Aggregate business means into a single row of `default_rating` and `n_items`."""
    return item_means.agg(
        avg("mean_rating").alias("default_rating"), count("*").alias("n_items")
    )


def default_rating(ratings: DataFrame) -> DataFrame:
    """Compute the global fallback as the mean of the business means, so that heavily rated businesses can't dominate."""
    return mean_of_means(mean_ratings(ratings, ITEM))


def default_stars(ratings: DataFrame) -> Column:
    """Return the default rating as a literal column, which is null if there are no ratings."""
    return lit(default_rating(ratings).first().default_rating).cast("double")


def _find_oversized_baskets(
    members: DataFrame, key: str, member_col: str, max_bytes: int
) -> DataFrame:
    """Return the keys whose member array would exceed `max_bytes`.

    Each element is padded to a multiple of 8 bytes and takes another 8 for its offset and length.
    """
    element_bytes = ceil(octet_length(col(member_col).cast("string")) / 8) * 8 + 8
    return (
        members.groupBy(key)
        .agg(F.sum(element_bytes).alias("n_bytes"))
        .filter(col("n_bytes") > max_bytes)
    )


def _check_baskets_fit(
    members: DataFrame, key: str, member_col: str, max_bytes: int
) -> None:
    """Raise ValueError if any basket would exceed `max_bytes`.

    The first pass includes duplicates to avoid shuffling members. They are deduplicated only if it exceeds the limit.
    """
    if _find_oversized_baskets(members, key, member_col, max_bytes).isEmpty():
        return
    if (
        largest := _find_oversized_baskets(
            members.distinct(), key, member_col, max_bytes
        )
        .orderBy(desc("n_bytes"), key)
        .first()
    ):
        paginated_name = "item_basket_pages" if key == ITEM else "user_basket_pages"
        raise ValueError(
            f"the basket of {key} {largest[key]!r} takes {largest.n_bytes:,} bytes, but a row holds {max_bytes:,}; "
            f"{paginated_name} lists baskets of any size"
        )


def baskets(
    ratings: DataFrame, key: str, member_col: str, max_bytes: int = MAX_BASKET_BYTES
) -> DataFrame:
    """Collect the sorted, distinct `members` and their count, `size`, for each `key`.

    Members are deduplicated and sorted in ranges of roughly equal size, so the task that emits a basket only
    concatenates sorted slices. Each basket is still a single value and is never truncated. If one would exceed
    `max_bytes`, this raises ValueError before building any; `paginate_baskets` has no such limit.
    """
    members = filter_valid_stars(ratings).select(key, member_col)
    _check_baskets_fit(members, key, member_col, max_bytes)
    with_ranges = with_range_id(members, [key, member_col])
    slices = with_ranges.groupBy(key, "range").agg(
        sort_array(collect_set(member_col)).alias("slice")
    )
    merged = slices.groupBy(key).agg(
        flatten(sort_array(collect_list("slice"))).alias("members")
    )
    return merged.withColumn("size", size("members").cast("bigint"))


def paginate_baskets(
    ratings: DataFrame, key: str, member_col: str, page_size: int = 1000
) -> DataFrame:
    """Split each basket into numbered pages of at most `page_size` members. Supports baskets of any size."""
    members = filter_valid_stars(ratings).select(key, member_col).distinct()
    numbered = balanced_running_totals(members, [key], [member_col], {"place": lit(1)})
    page = floor((col("place") - 1) / page_size) + 1
    return numbered.groupBy(key, page.alias("page")).agg(
        sort_array(collect_list(member_col)).alias("members")
    )


def fallback_columns(
    user_mean: Column, item_mean: Column, default: Column
) -> dict[str, Column]:
    """Build a pair's `fallback` and `source` columns from its user and business means (null if unrated)."""
    is_cold_item = user_mean.isNotNull() & item_mean.isNull()
    return {
        "fallback": when(is_cold_item, user_mean).otherwise(default),
        "source": when(user_mean.isNull(), "cold_user")
        .when(is_cold_item, "cold_item")
        .otherwise("known"),
    }


def cold_start_fallback(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `fallback` and `source`. The fallback is the user's mean if only the business is unrated, else the default."""
    user_means = mean_ratings(ratings, USER).select(
        USER, col("mean_rating").alias("user_mean")
    )
    item_means = mean_ratings(ratings, ITEM).select(
        ITEM, col("mean_rating").alias("item_mean")
    )
    item_means = materialize(item_means, "item-means")
    with_means = lookup_join(
        lookup_join(pairs, user_means, [USER]), item_means, [ITEM], skewed_like=pairs
    )
    columns = fallback_columns(
        col("user_mean"), col("item_mean"), item_means.agg(avg("item_mean")).scalar()
    )
    return with_means.withColumns(columns).drop("user_mean", "item_mean")
