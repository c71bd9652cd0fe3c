"""Data quality checks for model inputs and features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    get,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    when,
    xxhash64,
)

from starblend.functions.numeric import finite_or_null
from starblend.functions.reports import constant_table, explode_report_rows
from starblend.operators.joins import union_tables
from starblend.operators.ordering import latest_by_key
from starblend.operators.ratings import (
    ITEM,
    PAIR,
    USER,
    explode_sides,
    filter_valid_stars,
)
from starblend.session import shuffle_partitions

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

_DECIMALS = 9


def _aggregate_per_feature(
    datasets: Mapping[str, DataFrame],
    features: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate `value` and `stars` per dataset and feature. An empty dataset produces rows with null aggregates."""
    values = posexplode(array(*(col(name).cast("double") for name in features))).alias(
        "place", "value"
    )
    unpivoted = union_tables(
        *(
            df.select(lit(name).alias("dataset"), "stars", values)
            for name, df in datasets.items()
        )
    )
    key_rows = (
        (dataset, *feature) for dataset in datasets for feature in enumerate(features)
    )
    report_keys = constant_table(
        unpivoted.sparkSession, key_rows, "dataset string, place int, feature string"
    )
    return report_keys.join(
        unpivoted.groupBy("dataset", "place").agg(*agg_exprs),
        ["dataset", "place"],
        "left",
    ).drop("place")


def feature_coverage(
    datasets: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Report each feature's completeness, range and mean per dataset. Differences between datasets suggest drift."""
    agg_exprs = [
        count("*").alias("n_rows"),
        count_if(col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
    ]
    return _aggregate_per_feature(datasets, features, agg_exprs).fillna(
        0, ["n_rows", "n_missing"]
    )


def feature_label_correlation(
    datasets: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Correlate each feature with `stars`. A strong correlation only in the training set indicates label leakage."""
    value = col("value")
    label = when(value.isNotNull(), col("stars"))
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    pearson = try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))
    agg_exprs = [
        count(value).alias("n"),
        when(has_variance, F.round(pearson, _DECIMALS)).alias("correlation"),
    ]
    return _aggregate_per_feature(datasets, features, agg_exprs).fillna(0, ["n"])


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each feature's percentiles using mergeable sketches, with a rank error of at most `n / accuracy`.

    The number of sketches to merge scales with cluster size rather than input size.
    """
    probabilities = [percent / 100 for percent in percentiles]
    feature_aggs = (
        {
            "feature": name,
            "n": count(name),
            "at": percentile_approx(col(name).cast("double"), probabilities, accuracy),
        }
        for name in features
    )
    return (
        df.coalesce(shuffle_partitions(df.sparkSession))
        .select(explode_report_rows(feature_aggs))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select("feature", "pct", "n", get("at", "place").alias("quantile_value"))
    )


def estimate_item_audience(
    ratings: DataFrame, tips: DataFrame, log2_entries: int = 13
) -> DataFrame:
    """Estimate distinct raters, tippers and total users per business, with a single shuffle of bounded-size sketches.

    A theta sketch keeps the `2 ** log2_entries` lowest hashes. It is exact below that cardinality, has about 1% error
    above it, and is unaffected by row order or duplicates.
    """
    # Hash the ids because sketches ignore empty strings.
    user_hash = xxhash64(USER)
    interactions = (
        filter_valid_stars(ratings)
        .select(ITEM, user_hash.alias("rater"))
        .unionByName(
            tips.dropna(subset=[USER]).select(ITEM, user_hash.alias("tipper")),
            allowMissingColumns=True,
        )
    )
    sketches = interactions.groupBy(ITEM).agg(
        theta_sketch_agg("rater", log2_entries).alias("raters"),
        theta_sketch_agg("tipper", log2_entries).alias("tippers"),
    )
    return sketches.select(
        ITEM,
        theta_sketch_estimate("raters").alias("n_raters"),
        theta_sketch_estimate("tippers").alias("n_tippers"),
        theta_sketch_estimate(theta_union("raters", "tippers", log2_entries)).alias(
            "n_people"
        ),
    )


def count_orphan_ids(
    tables: Mapping[str, DataFrame],
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> DataFrame:
    """Count rows and ids with no matching profile, per table and id column. These rows will have missing features."""
    foreign_keys = [
        (name, key)
        for name, table in tables.items()
        for key in PAIR
        if key in table.columns
    ]

    def select_ids(table: DataFrame, key: str) -> DataFrame:
        return table.select(lit(key).alias("id_column"), col(key).alias("id"))

    referenced_ids = union_tables(
        *(
            select_ids(tables[name], key).withColumn("table_name", lit(name))
            for name, key in foreign_keys
        )
    )
    profile_ids = (
        select_ids(user_profiles, USER)
        .unionByName(select_ids(business_profiles, ITEM))
        .distinct()
    )
    is_null = col("id").isNull()
    is_orphan = ~is_null & col("profiled").isNull()
    counts = (
        referenced_ids.groupBy("table_name", "id_column", "id")
        .agg(count("*").alias("n"))
        .join(
            profile_ids.withColumn("profiled", lit(True)), ["id_column", "id"], "left"
        )
        .groupBy("table_name", "id_column")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(is_null, col("n"))).alias("n_null"),
            F.sum(when(is_orphan, col("n"))).alias("n_orphan_rows"),
            count_if(is_orphan).alias("n_orphan_ids"),
        )
    )
    report_keys = constant_table(
        referenced_ids.sparkSession, foreign_keys, "table_name string, id_column string"
    )
    return report_keys.join(counts, report_keys.columns, "left").fillna(0)


def union_profiles(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union user and business profiles into a common schema with `side`, `entity_id` and `stars` (average rating)."""
    return union_tables(
        users.withColumnsRenamed(
            {USER: "entity_id", "average_stars": "stars"}
        ).withColumn("side", lit("user")),
        businesses.withColumnRenamed(ITEM, "entity_id").withColumn(
            "side", lit("business")
        ),
    )


def compare_profile_averages(
    ratings: DataFrame, user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Compare the profile average used by the model with the training mean used by collaborative filtering."""
    profiles = union_profiles(
        latest_by_key(user_profiles, [USER]), latest_by_key(business_profiles, [ITEM])
    )
    profile_averages = profiles.select(
        "side", "entity_id", finite_or_null("stars").alias("supplied_stars")
    )
    rating_stats = (
        filter_valid_stars(ratings)
        .select(explode_sides(), "stars")
        .groupBy("side", "entity_id")
        .agg(count("*").alias("n_ratings"), avg("stars").alias("mean_rating"))
    )
    gap = F.round(col("supplied_stars") - col("mean_rating"), _DECIMALS)
    return (
        profile_averages.join(rating_stats, ["side", "entity_id"], "full")
        .fillna({"n_ratings": 0})
        .withColumn("gap", gap)
    )
