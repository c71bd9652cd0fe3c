"""DuckDB SQL for the expected output of the jobs in `streams` after all input has been processed."""

from starblend.queries.collaborative_sql import ITEM_CF_PREDICT
from starblend.queries.ratings_sql import RATING_VIEWS

RATING_MATRIX = f"WITH {RATING_VIEWS} SELECT * FROM standing"

RATING_MEANS = f"""
WITH {RATING_VIEWS}
SELECT 'user' AS side, user_id AS entity_id, n_ratings AS n, mean_rating FROM user_means
UNION ALL SELECT 'business', business_id, n_ratings, mean_rating FROM item_means
UNION ALL SELECT 'default', 'all', n_items, default_rating FROM overall"""

USER_TIPS = """
SELECT user_id, max(tip_date) AS last_tip_date, (DATE '2024-02-01' - last_tip_date)::INT AS tip_recency_days,
       count(DISTINCT business_id) AS tipped_items
FROM tips WHERE user_id IS NOT NULL GROUP BY user_id"""

MONTHLY_TIP_VOLUME = """
SELECT business_id, date_trunc('month', tip_date)::DATE AS tip_month, count(*) AS tip_volume,
       count(DISTINCT user_id) AS tip_users, count(*) FILTER (loaded_at::DATE - tip_date > 7) AS n_late
FROM tips WHERE tip_date IS NOT NULL GROUP BY ALL"""

DAILY_ERRORS = f"""
SELECT loaded_at::DATE AS request_date, count(*) AS n_requests, count(*) FILTER (source LIKE 'cold%') AS n_cold,
       count(cf_prediction) FILTER (isfinite(stars)) AS n_labelled,
       sqrt(avg(pow(cf_prediction - stars, 2)) FILTER (isfinite(stars))) AS rmse
FROM score_pairs JOIN ({ITEM_CF_PREDICT}) USING (seq) GROUP BY ALL"""
