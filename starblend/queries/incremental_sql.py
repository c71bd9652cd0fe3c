"""DuckDB SQL equivalents of the queries in `incremental`, each implemented as a full recompute."""

from starblend.queries.collaborative_sql import (
    CO_RATING_SIMILARITY,
    CO_RATINGS,
    ITEM_CF_PREDICT,
)
from starblend.queries.ratings_sql import RATING_VIEWS

_BEFORE_INCREMENT = "loaded_at < TIMESTAMP '2024-01-01'"

_OUTCOME = f"""
CASE WHEN NOT bool_or({_BEFORE_INCREMENT}) THEN 'inserted' WHEN bool_and({_BEFORE_INCREMENT}) THEN 'kept'
     WHEN first({_BEFORE_INCREMENT} ORDER BY seq DESC) THEN 'stale' ELSE 'updated' END"""

RATINGS_UPSERT = f"""
SELECT user_id, business_id, max(seq) AS seq, first(stars ORDER BY seq DESC) AS stars, {_OUTCOME} AS outcome
FROM ratings WHERE isfinite(stars) GROUP BY user_id, business_id"""

PROFILE_UPSERT = f"""
SELECT side, entity_id, max(seq) AS seq, first(stars ORDER BY seq DESC) AS stars,
       first(review_count ORDER BY seq DESC) AS review_count, {_OUTCOME} AS outcome
FROM (
    SELECT 'business' AS side, business_id AS entity_id, seq, stars, review_count, loaded_at FROM business_profiles
    UNION ALL SELECT 'user', user_id, seq, average_stars, review_count, loaded_at FROM user_profiles)
GROUP BY side, entity_id"""

SIMILARITY_REFRESH = f"""
WITH {RATING_VIEWS},
earlier AS (SELECT DISTINCT user_id, business_id FROM rated WHERE {_BEFORE_INCREMENT})
SELECT x.business_id AS item_a, y.business_id AS item_b,
       count(*) FILTER (old_x.user_id IS NOT NULL AND old_y.user_id IS NOT NULL) AS n_common_before,
       count(*) AS n_common, {CO_RATING_SIMILARITY} AS similarity
FROM {CO_RATINGS}
LEFT JOIN earlier old_x ON old_x.user_id = x.user_id AND old_x.business_id = x.business_id
LEFT JOIN earlier old_y ON old_y.user_id = y.user_id AND old_y.business_id = y.business_id
GROUP BY 1, 2 HAVING n_common >= 2"""

PREDICTION_TABLE_REFRESH = f"""
WITH earlier AS (SELECT * FROM ratings WHERE {_BEFORE_INCREMENT}),
stored AS (
    WITH ratings AS (SELECT * FROM earlier)
    SELECT seq, cf_prediction AS old_prediction, n_neighbors AS old_neighbors FROM ({ITEM_CF_PREDICT}))
SELECT DISTINCT ON (user_id, business_id)
       user_id, business_id, old_prediction, old_neighbors, cf_prediction, n_neighbors,
       coalesce(round(abs(cf_prediction - old_prediction), 6) > 0.01,
                (cf_prediction IS NULL) <> (old_prediction IS NULL)) AS moved
FROM stored JOIN ({ITEM_CF_PREDICT}) USING (seq)"""

DAILY_CF_BACKFILL = f"""
WITH requests AS (SELECT seq, loaded_at::DATE AS request_date, user_id, business_id FROM score_pairs),
known AS (
    SELECT * FROM (SELECT DISTINCT request_date FROM requests) JOIN ratings ON loaded_at < request_date
    WHERE isfinite(stars)),
standing AS (
    SELECT request_date, user_id, business_id, first(stars ORDER BY seq DESC) AS stars FROM known GROUP BY ALL),
item_means AS (SELECT request_date, business_id, avg(stars) AS item_mean FROM known GROUP BY ALL),
user_means AS (SELECT request_date, user_id, avg(stars) AS user_mean FROM known GROUP BY ALL),
overall AS (SELECT request_date, avg(item_mean) AS default_rating FROM item_means GROUP BY ALL),
common AS (
    SELECT request_date, x.business_id, y.business_id AS other_id, {CO_RATING_SIMILARITY} AS by_raters
    FROM (SELECT * FROM standing SEMI JOIN requests USING (request_date, business_id)) x
    JOIN standing y USING (request_date, user_id) GROUP BY 1, 2, 3),
history AS (
    SELECT request_date, user_id, business_id AS other_id, stars, item_mean AS other_mean
    FROM standing JOIN item_means USING (request_date, business_id)),
compared AS (
    SELECT seq, stars, coalesce(by_raters, round(1 - abs(item_mean - other_mean) / 5, 9)) AS similarity
    FROM requests JOIN item_means USING (request_date, business_id) JOIN history USING (request_date, user_id)
    LEFT JOIN common USING (request_date, business_id, other_id)),
votes AS (
    SELECT seq, sum(similarity * stars) / sum(similarity) AS vote, count(*) AS n
    FROM compared WHERE similarity > 0.9 GROUP BY ALL),
scored AS (
    SELECT requests.*, coalesce(vote, CASE WHEN item_mean IS NULL THEN user_mean END, default_rating) AS score,
           coalesce(n, 0) AS n_neighbors,
           CASE WHEN user_mean IS NULL THEN 'cold_user' WHEN item_mean IS NULL THEN 'cold_item'
                WHEN n IS NULL THEN 'no_neighbors' ELSE 'neighbors' END AS source
    FROM requests LEFT JOIN votes USING (seq) LEFT JOIN overall USING (request_date)
    LEFT JOIN user_means USING (request_date, user_id) LEFT JOIN item_means USING (request_date, business_id))
SELECT seq, request_date, user_id, business_id,
       CASE WHEN score IS NOT NULL THEN greatest(1, least(5, score)) END AS cf_prediction, n_neighbors, source,
       coalesce(n_neighbors / nullif(max(n_neighbors) OVER (PARTITION BY request_date), 0), 0) AS alpha
FROM scored"""

_IS_RETAINED = "(user_id IS NULL OR user_id IN (SELECT user_id FROM user_profiles))"

METRICS_AFTER_ERASURE = f"""
WITH activity AS (
    SELECT user_id, business_id FROM ratings UNION ALL SELECT user_id, business_id FROM score_pairs
    UNION ALL SELECT user_id, business_id FROM reviews UNION ALL SELECT user_id, business_id FROM tips)
SELECT *
FROM (SELECT business_id, count(*) FILTER (NOT kept) AS n_erased, count(*) FILTER (kept) AS n_kept
      FROM (SELECT business_id, {_IS_RETAINED} AS kept FROM activity) GROUP BY ALL)
LEFT JOIN (SELECT business_id, avg(stars) AS mean_rating FROM ratings WHERE {_IS_RETAINED} AND isfinite(stars) GROUP BY ALL)
    USING (business_id)
LEFT JOIN (SELECT business_id, avg(useful) AS useful_avg, avg(funny) AS funny_avg, avg(cool) AS cool_avg
           FROM reviews WHERE {_IS_RETAINED} GROUP BY ALL) USING (business_id)
LEFT JOIN (SELECT business_id, count(*) AS tip_volume, count(DISTINCT user_id) AS tip_users
           FROM tips WHERE {_IS_RETAINED} GROUP BY ALL) USING (business_id)"""
