"""Incrementally refresh stored tables. Each merge writes only the changed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starblend.functions.numeric import round_for_comparison
from starblend.functions.similarity import co_rating_similarity, co_rating_terms
from starblend.operators.correlations import decode, encode
from starblend.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    union_tables,
    should_prefilter,
)
from starblend.operators.ordering import latest_by_key
from starblend.operators.overlaps import (
    BLOCK_SIZE,
    Overlaps,
    mark_wanted,
    to_memberships,
)
from starblend.operators.ratings import ITEM, PAIR, SIDES, USER, filter_valid_stars
from starblend.sources.scratch import materialize
from starblend.sources.stored import KeyedTable

# A prediction is flagged as `moved` if it changed by more than this many stars.
PREDICTION_CHANGE_THRESHOLD = 0.01


def _write_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert materialized changes. Skip the write if the table exists and there are no changes."""
    if not table.exists() or not changes.isEmpty():
        table.write(changes)


def _classify_changes(table: KeyedTable, increment: DataFrame) -> DataFrame:
    """Return the increment's latest record per key, with an `outcome` of `inserted`, `updated` or `stale`."""
    latest = latest_by_key(increment, table.keys, table.order)
    if not table.exists():
        return materialize(latest.withColumn("outcome", lit("inserted")), "increment")
    existing = table.read_for(increment).select(
        *table.keys, col(table.order).alias("stored_order")
    )
    outcome = (
        when(col("stored_order").isNull(), "inserted")
        .when(col(table.order) > col("stored_order"), "updated")
        .otherwise("stale")
    )
    joined = latest.join(existing, table.keys, "left")
    return materialize(
        joined.select(*increment.columns, outcome.alias("outcome")), "increment"
    )


def _drop_stale_records(classified: DataFrame) -> DataFrame:
    return classified.filter(col("outcome") != "stale").drop("outcome")


def merge_records(table: KeyedTable, increment: DataFrame) -> DataFrame:
    """Upsert versioned records into a table with an `order` column, and return each key's `outcome`.

    A record replaces the entire stored row, but only if it is newer. Late-arriving older records are `stale`.
    """
    classified = _classify_changes(table, increment)
    _write_changes(table, _drop_stale_records(classified))
    return classified.select(*table.keys, "outcome")


def with_outcomes(table: KeyedTable, outcomes: DataFrame) -> DataFrame:
    """Join a merge's outcomes to the full table. Keys absent from the increment are marked `kept`."""
    return table.read().join(outcomes, table.keys, "left").fillna({"outcome": "kept"})


def rating_records(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings in the schema of the stored rating matrix."""
    return filter_valid_stars(ratings).select(*PAIR, "seq", "stars")


def matrix_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rating matrix table, which keeps the record with the highest `seq` per pair."""
    return KeyedTable(spark, path, PAIR, order="seq")


def profile_tables(spark: SparkSession, base_dir: str) -> list[KeyedTable]:
    """Return the user and business profile tables, which keep the record with the highest `seq` per id."""
    return [
        KeyedTable(spark, f"{base_dir}/{side}_profiles", [key], order="seq")
        for side, key in SIDES.items()
    ]


class SimilarityStore:
    """Stores the similarities of businesses with two or more common raters, along with the underlying ratings.

    `n_common_before` is a pair's common rater count before the last merge that updated it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, block: int = BLOCK_SIZE):
        self._matrix = matrix_table(spark, f"{base_dir}/ratings")
        self._pairs = KeyedTable(
            spark, f"{base_dir}/similarities", ["item_a", "item_b"]
        )
        self._block = block

    def read(self) -> DataFrame:
        """Read the item pairs (`item_a < item_b`) with their `n_common_before`, `n_common` and `similarity`."""
        return self._pairs.read()

    def merge(self, ratings: DataFrame) -> None:
        """Upsert new ratings and update the affected similarities. The first merge builds the table.

        Similarities are written before the ratings, so a merge that fails between the writes can safely be retried.
        """
        changes = _drop_stale_records(
            _classify_changes(self._matrix, rating_records(ratings))
        )
        if not self._matrix.exists():
            codes, memberships = encode(changes, changes.select(ITEM).distinct(), ITEM)
            self._pairs.write(
                self._rows(
                    Overlaps(memberships, 2, block=self._block).sums(), lit(0), codes
                )
            )
        elif changes.isEmpty():
            return
        else:
            self._pairs.write(self._touched_pairs(changes))
        self._matrix.write(changes)

    def _touched_pairs(self, changes: DataFrame) -> DataFrame:
        """Recompute the pairs affected by a changed rating. Only pairs with a changed business are generated."""
        matrix = self._matrix.read()
        if should_prefilter(matrix, changes):
            raters = (
                prefilter_by_keys(matrix, changes, [ITEM])
                .select(USER)
                .union(changes.select(USER))
            )
            matrix = prefilter_by_keys(
                matrix, materialize(raters.distinct(), "raters"), [USER]
            )
        versions = union_tables(
            matrix.select(*PAIR, col("stars").alias("stored_stars")),
            changes.select(*PAIR, "stars"),
        )
        businesses = mark_wanted(versions.select(ITEM).distinct(), ITEM, changes)
        codes = materialize(
            businesses.withColumn("code", monotonically_increasing_id()), "codes"
        )
        stars = F.max("stars")
        stored_stars = F.max("stored_stars")
        rating = struct(
            coalesce(stars, stored_stars).alias("stars"),
            stars.isNotNull().alias("changed"),
            stored_stars.isNull().alias("new"),
        )
        merged = (
            lookup_join(versions, codes, [ITEM], "inner")
            .groupBy(USER, "code", "wanted")
            .agg(rating.alias("rating"))
        )
        memberships = materialize(
            to_memberships(merged, "code", USER, "rating"), "merged-matrix"
        )
        x, y = col("x"), col("y")
        terms = {
            **co_rating_terms(x["stars"], y["stars"]),
            "n_changed": (x["changed"] | y["changed"]).cast("int"),
            "n_new": (x["new"] | y["new"]).cast("int"),
        }
        sums = Overlaps(memberships, 2, block=self._block).sums(terms)
        return self._rows(sums.filter(col("n_changed") > 0), col("n_new"), codes)

    @staticmethod
    def _rows(sums: DataFrame, n_new: Column, codes: DataFrame) -> DataFrame:
        """Build similarity rows from the sums of encoded pairs. All metrics are symmetric, so ids can be reordered."""
        n_before = (col("n_common") - n_new).alias("n_common_before")
        similarity = co_rating_similarity()
        decoded = decode(
            sums.select("a", "b", n_before, "n_common", similarity.alias("similarity")),
            codes,
            {ITEM: "id"},
        )
        key_cols = least("id_a", "id_b").alias("item_a"), greatest(
            "id_a", "id_b"
        ).alias("item_b")
        return decoded.select(*key_cols, "n_common_before", "n_common", "similarity")


def merge_increment(
    base_dir: str,
    ratings: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> None:
    """Merge new records into the rating matrix, the similarities and both profile tables under `base_dir`."""
    spark = ratings.sparkSession
    SimilarityStore(spark, base_dir).merge(ratings)
    for table, records in zip(
        profile_tables(spark, base_dir), (user_profiles, business_profiles)
    ):
        merge_records(table, records)


def prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of collaborative-filtering predictions, keyed by pair."""
    return KeyedTable(spark, path, PAIR)


def merge_predictions(table: KeyedTable, predictions: DataFrame) -> None:
    """Upsert `cf_prediction` and `n_neighbors` for distinct pairs that are new or changed by any amount."""
    incoming = predictions.select(*PAIR, "cf_prediction", "n_neighbors")
    if table.exists():
        _write_changes(
            table, materialize(incoming.subtract(table.read()), "changed-predictions")
        )
    else:
        table.write(incoming)


def compare_predictions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two snapshots of the predictions table and flag new or significantly changed predictions as `moved`."""
    old = col("old_prediction")
    new = col("cf_prediction")
    previous = before.withColumnsRenamed(
        {"cf_prediction": "old_prediction", "n_neighbors": "old_neighbors"}
    )
    has_changed = coalesce(
        round_for_comparison(F.abs(new - old)) > PREDICTION_CHANGE_THRESHOLD,
        old.isNull() != new.isNull(),
    )
    return previous.join(after, list(PAIR), "right").withColumn("moved", has_changed)
