"""Find candidate business kinds for a user's top content matches without scoring every kind in their city.

A category with at most `block` kinds in a city is joined to all users who have a preference for it. A *broad* category,
such as restaurants, would pair most users with most kinds, so it is searched with a threshold algorithm (after Fagin,
Lotem and Naor, PODS 2001):

1. Score its first few kinds (the seeds), along with all kinds that match the user's other categories. The n-th best
   unvisited kind sets the user's *cutoff*.
2. Any unscored kind matches only broad categories, and its score is a mean of their preferences. That bounds its rank,
   so a category is fully expanded only for users whose cutoff such a kind could beat.

The result is exact, including ties.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    rank,
    sequence,
    struct,
    when,
)

from starblend.functions.numeric import clamp, round_for_comparison
from starblend.operators.joins import (
    PARTITION_ID,
    lookup_join,
    many_to_many,
    union_tables,
)
from starblend.operators.ordering import (
    balanced_running_totals,
    rank_within_groups,
    top_k,
)
from starblend.operators.ratings import USER
from starblend.sources.scratch import materialize

# Seed kinds scored per recommendation in each broad category. More seeds give higher cutoffs.
SEEDS_PER_PLACE = 4

_CATEGORY_LIST_KEYS = ["city", "category"]
_MATCH_KEYS = [USER, "kind"]
# A mean may exceed its upper bound because of rounding error.
_SCORE_TOLERANCE = 1e-9


def match_sort_order(tiebreaker_col: str) -> list[Column]:
    """Return the sort expressions for ranking content matches."""
    return [
        round_for_comparison("score").desc(),
        desc("n_matched"),
        col(tiebreaker_col),
    ]


def find_candidate_kinds(
    preferences: DataFrame, listed: DataFrame, visited: DataFrame, n: int, block: int
) -> DataFrame:
    """Return a superset of the kinds that contain each user's top `n` unrated businesses.

    The result has `user_id`, `kind`, `score` and `n_matched`. All three inputs are scans. `preferences` has each user's
    `city`, their `n_visits` to its businesses and, per `category`, their `preference` and its `support` (the number of
    rated businesses). `listed` has one row per `city`, `category` and `kind`. `visited` has one row per user and kind
    in which they rated a business.
    """
    broad_categories = (
        listed.groupBy(*_CATEGORY_LIST_KEYS)
        .agg(count("*").alias("n_kinds"))
        .filter(col("n_kinds") > block)
    )
    if broad_categories.isEmpty():
        return _select_top_kinds(preferences, listed, n)
    broad_categories = materialize(broad_categories, "broad-categories")
    broad_kinds = lookup_join(
        listed,
        broad_categories.select(*_CATEGORY_LIST_KEYS),
        _CATEGORY_LIST_KEYS,
        "inner",
    )
    numbered_kinds = materialize(
        balanced_running_totals(
            broad_kinds, _CATEGORY_LIST_KEYS, ["kind"], {"place": lit(1)}
        ),
        "broad-kinds",
    )
    flagged_prefs = materialize(
        lookup_join(preferences, broad_categories, _CATEGORY_LIST_KEYS), "marked-tastes"
    )
    broad_prefs = flagged_prefs.filter("n_kinds IS NOT NULL")
    narrow_prefs = flagged_prefs.filter("n_kinds IS NULL")

    def score_with_broad_matches(candidates: DataFrame) -> DataFrame:
        candidates = materialize(candidates, "found-kinds")
        candidate_categories = lookup_join(
            candidates.select(*_MATCH_KEYS),
            numbered_kinds.select("kind", "category"),
            ["kind"],
            "inner",
        )
        return _score_matches(
            union_tables(
                candidates,
                _to_score_terms(
                    candidate_categories.join(broad_prefs, [USER, "category"])
                ),
            )
        )

    num_seeds = least(col("support") + SEEDS_PER_PLACE * n, "n_kinds")
    seed_positions = broad_prefs.select(
        USER, *_CATEGORY_LIST_KEYS, explode(sequence(lit(1), num_seeds)).alias("place")
    )
    seeds = materialize(
        lookup_join(
            seed_positions, numbered_kinds, [*_CATEGORY_LIST_KEYS, "place"], "inner"
        ).select(*_MATCH_KEYS, "category"),
        "seeds",
    )
    narrow_terms = _to_score_terms(
        many_to_many(narrow_prefs, listed, _CATEGORY_LIST_KEYS, together=USER)
    )
    scored = materialize(
        score_with_broad_matches(
            _sum_terms(union_tables(narrow_terms, seeds.select(*_MATCH_KEYS)))
        ),
        "seen-kinds",
    )
    unvisited = scored.join(visited, _MATCH_KEYS, "left_anti")
    cutoffs = top_k(unvisited, [USER], match_sort_order("kind"), n).filter(
        col("rank") == n
    )
    categories_to_expand = materialize(
        _prune_broad_categories(broad_prefs, seeds, cutoffs), "opened-categories"
    )
    expanded = (
        many_to_many(
            categories_to_expand, numbered_kinds, _CATEGORY_LIST_KEYS, together=USER
        )
        .select(*_MATCH_KEYS)
        .distinct()
    )
    return scored.unionByName(
        score_with_broad_matches(expanded.join(scored, _MATCH_KEYS, "left_anti"))
    )


def _select_top_kinds(preferences: DataFrame, listed: DataFrame, n: int) -> DataFrame:
    """Score and rank each user's matches within their join partition, so that only the top ones are shuffled.

    Each visit excludes a business from at most one kind. So `n` of the top `n + n_visits` kinds still have their first
    business, which ranks above every business of a later kind.
    """
    matches = many_to_many(
        preferences, listed, _CATEGORY_LIST_KEYS, together=USER, within=["city"]
    )
    user_keys = [USER, PARTITION_ID, "n_visits"]
    agg_exprs = clamp(avg("preference")).alias("score"), count("*").cast("int").alias(
        "n_matched"
    )
    ranked = rank_within_groups(
        matches.groupBy(*user_keys, "kind").agg(*agg_exprs),
        user_keys,
        match_sort_order("kind"),
    )
    return ranked.filter(col("rank") <= n + col("n_visits")).select(
        *_MATCH_KEYS, "score", "n_matched"
    )


def _to_score_terms(matches: DataFrame) -> DataFrame:
    return matches.select(
        *_MATCH_KEYS, col("preference").alias("total"), lit(1).alias("n_matched")
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy(*_MATCH_KEYS).agg(
        F.sum("total").alias("total"), F.sum("n_matched").cast("int").alias("n_matched")
    )


def _score_matches(terms: DataFrame) -> DataFrame:
    return _sum_terms(terms).select(
        *_MATCH_KEYS, clamp(col("total") / col("n_matched")).alias("score"), "n_matched"
    )


def _prune_broad_categories(
    broad_prefs: DataFrame, seeds: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Keep the broad categories where an unscored kind could beat the user's cutoff, or all if there is no cutoff.

    A user's categories are sorted by ascending preference, and each bounds the kinds that match no later category. Such
    a kind either matches only categories of equal preference, or also a less preferred one, which lowers its score.
    Ties put the broadest category first, where it has the fewest others to combine with.
    """
    preference = col("preference")
    preference_window = Window.partitionBy(USER).orderBy(
        preference, desc("n_kinds"), "category"
    )
    row_number = F.row_number().over(preference_window)
    prev_preference = lag(preference).over(preference_window)
    ranked_prefs = broad_prefs.withColumns(
        {
            "n_up_to": row_number,
            "n_equal": row_number
            - rank().over(Window.partitionBy(USER).orderBy(preference))
            + 1,
            "step_from": when(prev_preference != preference, prev_preference),
        }
    ).withColumn(
        "next_lower",
        F.max("step_from").over(
            preference_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    def beats_cutoff(score: Column, match_count_col: str) -> Column:
        upper_bound = struct(
            round_for_comparison(clamp(score + _SCORE_TOLERANCE)).alias("score"),
            col(match_count_col).alias("n_matched"),
        )
        cutoff = struct(round_for_comparison("score").alias("score"), "n_matched")
        return (upper_bound > cutoff) | (
            (upper_bound == cutoff) & (col("last_seed") < col("kind"))
        )

    mixed_score_bound = (preference * col("n_equal") + col("next_lower")) / (
        col("n_equal") + 1
    )
    last_seeds = seeds.groupBy(USER, "category").agg(F.max("kind").alias("last_seed"))
    with_cutoffs = ranked_prefs.join(last_seeds, [USER, "category"]).join(
        cutoffs, USER, "left"
    )
    should_expand = (
        col("kind").isNull()
        | beats_cutoff(preference, "n_equal")
        | beats_cutoff(mixed_score_bound, "n_up_to")
    )
    return with_cutoffs.filter(should_expand).select(USER, *_CATEGORY_LIST_KEYS)
