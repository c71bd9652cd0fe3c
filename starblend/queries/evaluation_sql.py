"""DuckDB SQL equivalents of the queries in `evaluation`."""

from starblend.queries.collaborative_sql import (
    ITEM_CF_PREDICT,
    ITEM_CF_PREDICT_AT_THRESHOLD,
)
from starblend.queries.features_sql import ITEM_PROFILE_FEATURES, USER_PROFILE_FEATURES

CLIP_PREDICTIONS = f"""
SELECT seq, user_id, business_id, coalesce(user_avg_stars, 3.75) + coalesce(item_stars, 3.75) - 3.75 AS raw_score,
       greatest(1, least(5, raw_score)) AS model_prediction
FROM score_pairs
LEFT JOIN ({USER_PROFILE_FEATURES}) USING (user_id) LEFT JOIN ({ITEM_PROFILE_FEATURES}) USING (business_id)"""

HYBRID_BLEND = f"""
SELECT *,
       CASE WHEN alpha = 0 THEN model_prediction
            ELSE (1 - alpha) * model_prediction + alpha * cf_prediction END AS prediction
FROM (
    SELECT seq, user_id, business_id, cf_prediction, n_neighbors,
           coalesce(n_neighbors / nullif(max(n_neighbors) OVER (), 0), 0) AS alpha, model_prediction
    FROM ({ITEM_CF_PREDICT}) JOIN ({CLIP_PREDICTIONS}) USING (seq, user_id, business_id))"""

_TRUTH = "(SELECT seq, stars FROM score_pairs WHERE isfinite(stars))"

_ERRORS = f"""
SELECT *, cf_prediction - stars AS error FROM ({ITEM_CF_PREDICT}) JOIN {_TRUTH} USING (seq)
WHERE cf_prediction IS NOT NULL"""

PREDICTION_RMSE = (
    f"SELECT sqrt(avg(error * error)) AS rmse, count(*) AS n FROM ({_ERRORS})"
)

ERROR_HISTOGRAM = f"""
SELECT bucket::INT AS bucket, count(error) AS n
FROM range(5) buckets (bucket) LEFT JOIN ({_ERRORS}) ON least(floor(round(abs(error), 6)), 4) = bucket
GROUP BY ALL"""

CF_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
SELECT {percent} AS threshold_pct, count(*) AS n, count(*) FILTER (n_neighbors > 0) AS n_covered,
       coalesce(sum(n_neighbors), 0)::BIGINT AS total_neighbors, sqrt(avg(pow(cf_prediction - stars, 2))) AS rmse
FROM ({ITEM_CF_PREDICT_AT_THRESHOLD.format(threshold=percent / 100)}) JOIN {_TRUTH} USING (seq)"""
    for percent in (50, 60, 70, 80, 90, 95)
)

CF_ERROR_BY_SUPPORT = f"""
SELECT source, list_max([edge FOR edge IN [0, 1, 2, 5, 10, 20, 50] IF edge <= n_neighbors]) AS min_neighbors,
       count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM ({_ERRORS}) GROUP BY 1, 2"""

RANKING_QUALITY = f"""
WITH held_out AS (
    SELECT user_id, business_id, cf_prediction, greatest(stars, 0) AS gain
    FROM ({ITEM_CF_PREDICT}) JOIN {_TRUTH} USING (seq)
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY seq DESC) = 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(cf_prediction, 6) DESC, business_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal_place
    FROM held_out)
SELECT user_id, count(*) AS n_items, sum(gain / log2(place + 1)) FILTER (place <= 5) AS dcg,
       dcg / nullif(sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 5), 0) AS ndcg
FROM placed GROUP BY user_id HAVING n_items >= 2"""
