"""DuckDB SQL equivalents of the queries in `ratings`."""

# Common table expressions (CTEs) shared by most other queries.
RATING_VIEWS = """
rated AS (SELECT * FROM ratings WHERE isfinite(stars)),
standing AS (
    SELECT user_id, business_id, seq, stars FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY seq DESC) = 1),
item_means AS (SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_rating FROM rated GROUP BY ALL),
user_means AS (SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_rating FROM rated GROUP BY ALL),
overall AS (SELECT avg(mean_rating) AS default_rating, count(*) AS n_items FROM item_means)"""

LATEST_RATINGS = f"""
WITH {RATING_VIEWS}
SELECT * FROM standing
JOIN (SELECT user_id, business_id, count(*) AS n_versions FROM rated GROUP BY ALL) USING (user_id, business_id)"""

ITEM_BASKETS = f"""
WITH {RATING_VIEWS}
SELECT business_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS n_users FROM standing GROUP BY ALL"""

ITEM_BASKET_PAGES = f"""
WITH {RATING_VIEWS},
placed AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY user_id) AS place FROM standing)
SELECT business_id, (place + 999) // 1000 AS page, list(user_id ORDER BY user_id) AS user_ids
FROM placed GROUP BY ALL"""

USER_BASKET_PAGES = f"""
WITH {RATING_VIEWS},
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY business_id) AS place FROM standing)
SELECT user_id, (place + 999) // 1000 AS page, list(business_id ORDER BY business_id) AS business_ids
FROM placed GROUP BY ALL"""

USER_BASKETS = f"""
WITH {RATING_VIEWS}
SELECT user_id, list(business_id ORDER BY business_id) AS business_ids, count(*) AS n_items
FROM standing GROUP BY ALL"""

ITEM_MEAN_RATING = f"WITH {RATING_VIEWS} SELECT * FROM item_means"

USER_MEAN_RATING = f"WITH {RATING_VIEWS} SELECT * FROM user_means"

DEFAULT_RATING = f"WITH {RATING_VIEWS} SELECT * FROM overall"

COLD_START_FALLBACK = f"""
WITH {RATING_VIEWS}
SELECT seq, user_id, business_id,
       CASE WHEN u.n_ratings IS NOT NULL AND i.n_ratings IS NULL THEN u.mean_rating
            ELSE (SELECT default_rating FROM overall) END AS fallback,
       CASE WHEN u.n_ratings IS NULL THEN 'cold_user' WHEN i.n_ratings IS NULL THEN 'cold_item'
            ELSE 'known' END AS source
FROM score_pairs LEFT JOIN user_means u USING (user_id) LEFT JOIN item_means i USING (business_id)"""

RATING_MODE = """
WITH sides AS (
    SELECT 'user' AS side, user_id AS entity_id, stars, seq FROM reviews
    UNION ALL SELECT 'business', business_id, stars, seq FROM reviews),
counted AS (
    SELECT side, entity_id, stars, count(*) AS n, min(seq) AS first_seq
    FROM sides WHERE isfinite(stars) AND entity_id IS NOT NULL GROUP BY ALL)
SELECT side, entity_id, first(stars ORDER BY n DESC, first_seq) AS mode_stars, max(n) AS mode_count,
       sum(n)::BIGINT AS n_reviews
FROM counted GROUP BY ALL"""

_RATING_STATS = """
WITH centered AS (
    SELECT {key}, stars, stars - avg(stars) OVER (PARTITION BY {key}) AS d
    FROM reviews WHERE isfinite(stars) AND {key} IS NOT NULL),
moments AS (
    SELECT {key}, count(*) AS n, min(stars) AS low, max(stars) AS high, avg(stars) AS mean, median(stars) AS middle,
           avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
    FROM centered GROUP BY ALL)
SELECT {key}, n AS n_reviews, low AS {prefix}_min, high AS {prefix}_max, sqrt(m2) AS {prefix}_std,
       middle AS {prefix}_median,
       CASE WHEN low < high THEN round(m3 / pow(m2, 1.5), 9) END AS {prefix}_skew,
       CASE WHEN low < high THEN round(m4 / (m2 * m2) - 3, 9) END AS {prefix}_kurtosis,
       sqrt(m2) / nullif(mean, 0) AS {prefix}_consistency, mode_stars AS {prefix}_mode
FROM moments JOIN ({modes}) ON side = '{side}' AND entity_id = {key}"""

ITEM_RATING_STATS = _RATING_STATS.format(
    key="business_id", prefix="item", side="business", modes=RATING_MODE
)

USER_RATING_STATS = _RATING_STATS.format(
    key="user_id", prefix="user", side="user", modes=RATING_MODE
)
