"""DuckDB reference SQL for the queries in `audits`."""

from starblend.queries.features_sql import (
    EXTENDED_FEATURE_COLUMNS,
    EXTENDED_FEATURE_JOINS,
    FEATURE_COLUMNS,
    FEATURE_JOINS,
    ITEM_PROFILE_FEATURES,
    USER_PROFILE_FEATURES,
)
from starblend.queries.ratings_sql import RATING_VIEWS

# Each dataset has a placeholder row, excluded from the aggregates, so that an empty dataset still appears in reports.
_DATASETS = """(
    SELECT 'train' AS dataset, user_id, business_id, stars, isfinite(stars) AS counts FROM ratings
    UNION ALL SELECT 'score', user_id, business_id, stars, true FROM score_pairs
    UNION ALL SELECT unnest(['train', 'score']), NULL, NULL, NULL, false)"""

FEATURE_VALUES = f"""
SELECT * FROM (
    SELECT dataset, counts, COLUMNS(* EXCLUDE (dataset, counts))::DOUBLE
    FROM (SELECT dataset, counts, {FEATURE_COLUMNS} FROM {_DATASETS} {FEATURE_JOINS}))
UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS}))"""

FEATURE_COVERAGE_REPORT = f"""
SELECT dataset, feature, count(*) FILTER (counts) AS n_rows, count(*) FILTER (counts AND value IS NULL) AS n_missing,
       min(value) FILTER (counts) AS min_value, max(value) FILTER (counts) AS max_value,
       avg(value) FILTER (counts) AS mean_value
FROM ({FEATURE_VALUES}) GROUP BY ALL"""

FEATURE_LABEL_CORRELATION = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT dataset, COLUMNS(* EXCLUDE (dataset))::DOUBLE
        FROM (SELECT dataset, stars, {EXTENDED_FEATURE_COLUMNS} FROM {_DATASETS} {EXTENDED_FEATURE_JOINS}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN ({EXTENDED_FEATURE_COLUMNS}))),
correlated AS (
    SELECT dataset, feature, count(*) AS n,
           CASE WHEN min(value) < max(value) AND min(stars) < max(stars) THEN round(corr(value, stars), 9)
                END AS correlation
    FROM cells WHERE isfinite(stars) AND value IS NOT NULL GROUP BY ALL)
SELECT dataset, feature, coalesce(n, 0) AS n, correlation
FROM (SELECT DISTINCT dataset, feature FROM cells) LEFT JOIN correlated USING (dataset, feature)"""

EXACT_ITEM_AUDIENCE = """
SELECT business_id, count(DISTINCT user_id) FILTER (rated) AS n_raters,
       count(DISTINCT user_id) FILTER (NOT rated) AS n_tippers, count(DISTINCT user_id) AS n_people
FROM (SELECT business_id, user_id, true AS rated FROM ratings WHERE isfinite(stars)
      UNION ALL SELECT business_id, user_id, false FROM tips WHERE user_id IS NOT NULL)
GROUP BY ALL"""

ORPHAN_ID_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{side}_id' AS id_column, count(*) AS n_rows, count(*) FILTER (id IS NULL) AS n_null,
       count(id) FILTER (orphan) AS n_orphan_rows, count(DISTINCT id) FILTER (orphan) AS n_orphan_ids
FROM (SELECT {side}_id AS id, {side}_id NOT IN (SELECT {side}_id FROM {side}_profiles) AS orphan FROM {table})"""
    for side, tables in (
        ("user", ("ratings", "score_pairs", "reviews", "tips")),
        (
            "business",
            ("ratings", "score_pairs", "reviews", "tips", "photos", "checkins"),
        ),
    )
    for table in tables
)

PROFILE_AVERAGE_AUDIT = f"""
WITH {RATING_VIEWS}
SELECT side, entity_id, supplied_stars, coalesce(n_ratings, 0) AS n_ratings, mean_rating,
       round(supplied_stars - mean_rating, 9) AS gap
FROM (
    SELECT 'user' AS side, user_id AS entity_id, user_avg_stars AS supplied_stars, n_ratings, mean_rating
    FROM ({USER_PROFILE_FEATURES}) FULL JOIN user_means USING (user_id)
    UNION ALL
    SELECT 'business', business_id, item_stars, n_ratings, mean_rating
    FROM ({ITEM_PROFILE_FEATURES}) FULL JOIN item_means USING (business_id))"""
