"""DuckDB SQL equivalents of the queries in `recommendations`."""

from starblend.queries.collaborative_sql import SIMILAR_ITEMS_TOP_K
from starblend.queries.features_sql import LATEST_BUSINESS_PROFILES
from starblend.queries.ratings_sql import RATING_VIEWS

_PROFILE_VIEWS = f"{RATING_VIEWS}, profiles AS ({LATEST_BUSINESS_PROFILES})"

SUPPORTED_CANDIDATES = f"""
WITH {_PROFILE_VIEWS},
supported AS (
    SELECT user_id, neighbor_id, greatest(1, least(5, sum(similarity * stars) / sum(similarity))) AS score,
           count(*) AS n_support
    FROM standing JOIN ({SIMILAR_ITEMS_TOP_K}) USING (business_id) GROUP BY ALL)
SELECT * FROM (SELECT user_id, neighbor_id AS business_id, score, n_support FROM supported)
ANTI JOIN standing USING (user_id, business_id)
WHERE business_id IN (SELECT business_id FROM profiles WHERE is_open = 1)"""

ITEM_CF_TOP_N = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, n_support DESC, business_id)::INT AS rank,
       business_id, score, n_support
FROM ({SUPPORTED_CANDIDATES}) QUALIFY rank <= 10"""

_PREFERENCE_VIEWS = f"""{_PROFILE_VIEWS},
tagged AS (
    SELECT DISTINCT business_id, lower(trim(name, ' ')) AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS name FROM profiles) WHERE category <> ''),
preferences AS (
    SELECT user_id, category, avg(stars) AS preference FROM standing JOIN tagged USING (business_id) GROUP BY ALL)"""

CONTENT_MATCH_PREDICT = f"""
WITH {_PREFERENCE_VIEWS}
SELECT seq, user_id, business_id,
       CASE WHEN count(preference) > 0 THEN greatest(1, least(5, avg(preference))) END AS score,
       count(preference)::INT AS n_matched
FROM score_pairs LEFT JOIN tagged USING (business_id) LEFT JOIN preferences USING (user_id, category)
GROUP BY ALL"""

_HOME_VIEWS = """
visits AS (
    SELECT user_id, city, count(*) AS n FROM standing JOIN profiles USING (business_id)
    WHERE city IS NOT NULL GROUP BY ALL),
homes AS (SELECT user_id, first(city ORDER BY n DESC, city) AS city FROM visits GROUP BY ALL)"""

CONTENT_TOP_N = f"""
WITH {_PREFERENCE_VIEWS}, {_HOME_VIEWS},
unrated AS (
    SELECT user_id, business_id, city FROM homes JOIN profiles USING (city)
    ANTI JOIN standing USING (user_id, business_id) WHERE is_open = 1),
scored AS (
    SELECT user_id, business_id, city, greatest(1, least(5, avg(preference))) AS score, count(*)::INT AS n_matched
    FROM unrated JOIN tagged USING (business_id) JOIN preferences USING (user_id, category) GROUP BY ALL)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, n_matched DESC, business_id)::INT AS rank,
       business_id, city, score, n_matched
FROM scored QUALIFY rank <= 10"""

CITY_TOP_ITEMS = f"""
WITH {_PROFILE_VIEWS},
scored AS (
    SELECT business_id, (sum(stars) + 5 * (SELECT default_rating FROM overall)) / (count(*) + 5) AS score,
           count(*) AS n_ratings
    FROM rated GROUP BY business_id)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY round(score, 6) DESC, n_ratings DESC, business_id)::INT AS rank,
       business_id, score, n_ratings
FROM scored JOIN profiles USING (business_id) WHERE is_open = 1 AND city IS NOT NULL QUALIFY rank <= 10"""

RECOMMENDATION_EXPOSURE = f"""
WITH {_PROFILE_VIEWS}
SELECT p.business_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, avg(rank) AS mean_rank,
       (SELECT count(*) FROM standing WHERE standing.business_id = p.business_id) AS n_raters
FROM profiles p LEFT JOIN ({ITEM_CF_TOP_N}) USING (business_id) WHERE is_open = 1 GROUP BY p.business_id"""

RECOMMENDATION_HIT_RATE = f"""
WITH {_PROFILE_VIEWS}, {_HOME_VIEWS},
liked AS (
    SELECT user_id, business_id FROM score_pairs ANTI JOIN standing USING (user_id, business_id)
    WHERE isfinite(stars) GROUP BY user_id, business_id HAVING arg_max(stars, seq) >= 4),
lists AS (
    SELECT 'item_cf' AS recommender, user_id, business_id, rank FROM ({ITEM_CF_TOP_N})
    UNION ALL SELECT 'content', user_id, business_id, rank FROM ({CONTENT_TOP_N})
    UNION ALL SELECT 'city', user_id, business_id, rank FROM homes JOIN ({CITY_TOP_ITEMS}) USING (city)),
served AS (
    SELECT recommender, user_id, count(hit) AS hits, min(rank) FILTER (hit) AS best_rank
    FROM lists LEFT JOIN (SELECT *, true AS hit FROM liked) USING (user_id, business_id) GROUP BY ALL)
SELECT recommender, count(n_liked) AS n_users, count(hits) AS n_served, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       count(best_rank) / nullif(n_users, 0) AS hit_rate,
       coalesce(sum(hits / n_liked), 0) / nullif(n_users, 0) AS recall,
       coalesce(sum(1 / best_rank), 0) / nullif(n_users, 0) AS mrr
FROM (SELECT unnest(['item_cf', 'content', 'city']) AS recommender)
LEFT JOIN (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL) ON true
LEFT JOIN served USING (recommender, user_id) GROUP BY recommender"""
