"""DuckDB SQL equivalents of the queries in `collaborative`."""

from starblend.queries.ratings_sql import COLD_START_FALLBACK, RATING_VIEWS

PEARSON = """
round(CASE WHEN min(x.stars) < max(x.stars) AND min(y.stars) < max(y.stars) THEN corr(x.stars, y.stars)
           ELSE 0 END, 9)"""

CO_RATING_SIMILARITY = f"""
CASE WHEN count(*) > 2 THEN {PEARSON} WHEN count(*) = 2 THEN round(1 - avg(abs(x.stars - y.stars)) / 5, 9) END"""

CO_RATINGS = "standing x JOIN standing y ON x.user_id = y.user_id AND x.business_id < y.business_id"

CO_RATING_STATS = f"""
WITH {RATING_VIEWS}
SELECT x.business_id AS item_a, y.business_id AS item_b, count(*) AS n_common, sum(x.stars) AS sum_x,
       sum(y.stars) AS sum_y, sum(x.stars * x.stars) AS sum_xx, sum(y.stars * y.stars) AS sum_yy,
       sum(x.stars * y.stars) AS sum_xy, sum(abs(x.stars - y.stars)) AS sum_abs_diff
FROM {CO_RATINGS} GROUP BY ALL"""

_CANDIDATE_VIEWS = f"""{RATING_VIEWS},
candidates AS (
    SELECT user_id, p.business_id, s.business_id AS other_id, s.stars
    FROM (SELECT DISTINCT user_id, business_id FROM score_pairs) p JOIN standing s USING (user_id)),
common AS (
    SELECT x.business_id, y.business_id AS other_id, count(*) AS n_common, {CO_RATING_SIMILARITY} AS by_raters
    FROM standing x JOIN standing y USING (user_id) GROUP BY 1, 2),
similarities AS (
    SELECT w.business_id, w.other_id, coalesce(n_common, 0) AS n_common,
           coalesce(by_raters, round(1 - abs(a.mean_rating - b.mean_rating) / 5, 9), 0) AS similarity
    FROM (SELECT DISTINCT business_id, other_id FROM candidates) w
    LEFT JOIN common USING (business_id, other_id)
    LEFT JOIN item_means a ON a.business_id = w.business_id
    LEFT JOIN item_means b ON b.business_id = w.other_id),
compared AS (SELECT * FROM candidates JOIN similarities USING (business_id, other_id))"""

ITEM_SIMILARITY = f"WITH {_CANDIDATE_VIEWS} SELECT * FROM similarities"

ITEM_NEIGHBORS = f"""
WITH {_CANDIDATE_VIEWS}
SELECT user_id, business_id, other_id AS neighbor_id, similarity, stars,
       row_number() OVER (PARTITION BY user_id, business_id ORDER BY similarity DESC, other_id)::INT AS rank
FROM compared WHERE similarity > 0.9"""

# SQL template: set the neighbor similarity threshold with `.format(threshold=...)`.
ITEM_CF_PREDICT_AT_THRESHOLD = f"""
WITH {_CANDIDATE_VIEWS},
votes AS (
    SELECT user_id, business_id, sum(similarity * stars) / sum(similarity) AS vote, count(*) AS n
    FROM compared WHERE similarity > {{threshold}} GROUP BY ALL)
SELECT seq, user_id, business_id,
       CASE WHEN fallback IS NOT NULL THEN greatest(1, least(5, coalesce(vote, fallback))) END AS cf_prediction,
       coalesce(n, 0) AS n_neighbors,
       CASE WHEN n > 0 THEN 'neighbors' WHEN source = 'known' THEN 'no_neighbors' ELSE source END AS source
FROM ({COLD_START_FALLBACK}) LEFT JOIN votes USING (user_id, business_id)"""

ITEM_CF_PREDICT = ITEM_CF_PREDICT_AT_THRESHOLD.format(threshold=0.9)

_CORRELATED = f"""
SELECT x.{{key}}, y.{{key}} AS neighbor_id, {PEARSON} AS similarity, count(*) AS n_common
FROM standing x JOIN standing y ON x.{{via}} = y.{{via}} AND x.{{key}} <> y.{{key}}
GROUP BY 1, 2 HAVING n_common >= {{min_common}} AND similarity > 0.9"""

_CORRELATED_ITEMS = _CORRELATED.format(key="business_id", via="user_id", min_common=3)
_CORRELATED_USERS = _CORRELATED.format(key="user_id", via="business_id", min_common=3)
_CLUSTER_LINKS = _CORRELATED.format(key="business_id", via="user_id", min_common=5)

SIMILAR_ITEMS_TOP_K = f"""
WITH {RATING_VIEWS}
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_common DESC, neighbor_id)::INT AS rank,
       neighbor_id, similarity, n_common
FROM ({_CORRELATED_ITEMS}) QUALIFY rank <= 10"""

SIMILAR_USERS_TOP_K = f"""
WITH {RATING_VIEWS}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, n_common DESC, neighbor_id)::INT AS rank,
       neighbor_id, similarity, n_common
FROM ({_CORRELATED_USERS}) QUALIFY rank <= 10"""

USER_CF_PREDICT = f"""
WITH {RATING_VIEWS},
votes AS (
    SELECT peer.user_id, business_id, sum(similarity * stars) / sum(similarity) AS vote, count(*) AS n
    FROM ({_CORRELATED_USERS}) peer JOIN standing ON standing.user_id = neighbor_id GROUP BY ALL)
SELECT seq, user_id, business_id,
       CASE WHEN fallback IS NOT NULL THEN greatest(1, least(5, coalesce(vote, fallback))) END AS cf_prediction,
       coalesce(n, 0) AS n_neighbors
FROM ({COLD_START_FALLBACK}) LEFT JOIN votes USING (user_id, business_id)"""

SIMILAR_BASKETS = f"""
WITH {RATING_VIEWS},
sizes AS (SELECT business_id, count(*) AS size FROM standing GROUP BY ALL)
SELECT item_a, item_b, n_common, n_common / (a.size + b.size - n_common) AS jaccard
FROM ({CO_RATING_STATS}) JOIN sizes a ON a.business_id = item_a JOIN sizes b ON b.business_id = item_b
WHERE n_common >= 3 AND jaccard >= 0.2"""

SIMILAR_ITEM_CLUSTERS = f"""
WITH RECURSIVE {RATING_VIEWS},
links AS MATERIALIZED ({_CLUSTER_LINKS}),
reach (business_id, other_id) AS (
    SELECT business_id, business_id FROM item_means
    UNION
    SELECT reach.business_id, neighbor_id FROM reach JOIN links ON links.business_id = other_id)
SELECT business_id, min(other_id) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.business_id = reach.business_id) AS n_links
FROM reach GROUP BY business_id"""

_BIAS_STEPS = ",".join(
    f"""
items_{step} AS MATERIALIZED (
    SELECT business_id, sum(excess - user_bias) / (count(*) + 5) AS item_bias
    FROM centered JOIN users_{step - 1} USING (user_id) GROUP BY ALL),
users_{step} AS MATERIALIZED (
    SELECT user_id, sum(excess - item_bias) / (count(*) + 5) AS user_bias
    FROM centered JOIN items_{step} USING (business_id) GROUP BY ALL)"""
    for step in range(1, 11)
)

BIAS_BASELINE_PREDICT = f"""
WITH {RATING_VIEWS},
centered AS (SELECT user_id, business_id, stars - (SELECT default_rating FROM overall) AS excess FROM standing),
users_0 AS (SELECT user_id, 0 AS user_bias FROM user_means),
{_BIAS_STEPS},
offsets AS (
    SELECT seq, user_id, business_id, coalesce(user_bias, 0) AS user_bias, coalesce(item_bias, 0) AS item_bias,
           (SELECT default_rating FROM overall) AS base
    FROM score_pairs LEFT JOIN users_10 USING (user_id) LEFT JOIN items_10 USING (business_id))
SELECT * EXCLUDE (base),
       CASE WHEN base IS NOT NULL THEN greatest(1, least(5, base + user_bias + item_bias)) END AS prediction
FROM offsets"""
