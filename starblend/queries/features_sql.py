"""DuckDB SQL equivalents of the queries in `features`."""

from starblend.queries.ratings_sql import ITEM_RATING_STATS, USER_RATING_STATS

LATEST_USER_PROFILES = """
SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1"""

LATEST_BUSINESS_PROFILES = """
SELECT * FROM business_profiles QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1"""

USER_PROFILE_FEATURES = f"""
SELECT user_id, CASE WHEN isfinite(average_stars) THEN average_stars END AS user_avg_stars,
       review_count AS user_review_count, (DATE '2024-02-01' - member_since)::INT AS account_days
FROM ({LATEST_USER_PROFILES})"""

ITEM_PROFILE_FEATURES = f"""
SELECT business_id, CASE WHEN isfinite(stars) THEN stars END AS item_stars, review_count AS item_review_count, is_open
FROM ({LATEST_BUSINESS_PROFILES})"""

ITEM_REACTION_MEANS = """
SELECT business_id, count(*) AS n_reviews, avg(useful) AS useful_avg, avg(funny) AS funny_avg, avg(cool) AS cool_avg
FROM reviews GROUP BY ALL"""

ITEM_PHOTO_COUNTS = "SELECT business_id, count(DISTINCT photo_id) AS photo_count FROM photos GROUP BY ALL"

CHECKIN_HISTOGRAMS = """
WITH newest AS (SELECT * FROM checkins QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1),
entries AS (SELECT business_id, unnest(slots) AS entry, generate_subscripts(slots, 1) AS place FROM newest),
usable AS (
    SELECT business_id, place, entry.n AS n, string_split(entry.slot, '-') AS parts
    FROM entries WHERE entry.n IS NOT NULL AND len(string_split(entry.slot, '-')) = 2),
buckets AS (
    SELECT business_id, place, n, 'day' AS axis,
           coalesce(list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], parts[1]), 0) AS bucket
    FROM usable
    UNION ALL
    SELECT business_id, place, n, 'hour', CASE WHEN parts[2] SIMILAR TO '[0-9]{1,9}' THEN parts[2]::INT ELSE 0 END
    FROM usable)
SELECT business_id, axis, bucket, sum(n)::BIGINT AS n, min(place)::INT AS first_pos FROM buckets GROUP BY ALL"""

CHECKIN_FEATURES = f"""
SELECT business_id,
       coalesce(sum(n) FILTER (axis = 'day' AND bucket > 0), 0)::BIGINT AS total_checkins,
       coalesce(avg(n) FILTER (axis = 'day' AND bucket > 0), 0) AS avg_checkins_per_day,
       first(bucket ORDER BY n DESC, first_pos) FILTER (axis = 'day' AND bucket > 0) AS peak_day,
       first(bucket ORDER BY n DESC, first_pos) FILTER (axis = 'hour') AS peak_hour
FROM (SELECT DISTINCT business_id FROM checkins) LEFT JOIN ({CHECKIN_HISTOGRAMS}) USING (business_id)
GROUP BY ALL"""

USER_TIP_FEATURES = """
SELECT user_id, (DATE '2024-02-01' - max(tip_date))::INT AS tip_recency_days,
       count(DISTINCT business_id) AS tipped_items
FROM tips WHERE user_id IS NOT NULL GROUP BY ALL"""

ITEM_TIP_FEATURES = """
SELECT business_id, count(*) AS tip_volume, count(DISTINCT user_id) AS tip_users FROM tips GROUP BY ALL"""

USER_FEATURE_TABLE = f"""
SELECT user_id, DATE '2024-02-01' AS as_of, * EXCLUDE (user_id)
FROM ({USER_PROFILE_FEATURES}) FULL JOIN ({USER_TIP_FEATURES}) USING (user_id)"""

ITEM_FEATURE_TABLE = f"""
SELECT * EXCLUDE (n_reviews) FROM ({ITEM_PROFILE_FEATURES})
FULL JOIN ({ITEM_REACTION_MEANS}) USING (business_id)
FULL JOIN ({ITEM_PHOTO_COUNTS}) USING (business_id)
FULL JOIN ({CHECKIN_FEATURES}) USING (business_id)
FULL JOIN ({ITEM_TIP_FEATURES}) USING (business_id)"""

FEATURE_COLUMNS = """
user_avg_stars, user_review_count, account_days, item_stars, item_review_count, is_open,
useful_avg, funny_avg, cool_avg, photo_count, total_checkins, avg_checkins_per_day, peak_day, peak_hour,
tip_recency_days, tipped_items, tip_volume, tip_users"""

EXTENDED_FEATURE_COLUMNS = """
user_avg_stars, user_review_count, account_days, item_stars, item_review_count, is_open,
item_min, item_max, item_std, item_median, item_skew, item_kurtosis, item_consistency, item_mode,
useful_avg, funny_avg, cool_avg,
user_min, user_max, user_std, user_median, user_skew, user_kurtosis, user_consistency, user_mode,
photo_count, total_checkins, avg_checkins_per_day, peak_day, peak_hour,
tip_recency_days, tipped_items, tip_volume, tip_users"""

FEATURE_JOINS = f"""
LEFT JOIN ({USER_FEATURE_TABLE}) USING (user_id) LEFT JOIN ({ITEM_FEATURE_TABLE}) USING (business_id)"""

EXTENDED_FEATURE_JOINS = f"""{FEATURE_JOINS}
LEFT JOIN ({USER_RATING_STATS}) USING (user_id) LEFT JOIN ({ITEM_RATING_STATS}) USING (business_id)"""

PAIR_FEATURES = f"SELECT seq, user_id, business_id, {FEATURE_COLUMNS} FROM score_pairs {FEATURE_JOINS}"

PAIR_FEATURES_EXTENDED = f"""
SELECT seq, user_id, business_id, {EXTENDED_FEATURE_COLUMNS} FROM score_pairs {EXTENDED_FEATURE_JOINS}"""

FEATURE_VECTORS = f"""
SELECT seq, stars AS label, [{FEATURE_COLUMNS}]::DOUBLE[] AS features, (18 - list_count(features))::INT AS n_missing
FROM ratings {FEATURE_JOINS} WHERE isfinite(stars)"""
