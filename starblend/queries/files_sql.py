"""DuckDB SQL equivalents of the CSV queries in `files`. DuckDB's JSON parser isn't strict enough for the others."""

from starblend.queries.collaborative_sql import ITEM_CF_PREDICT

_CSV_ROWS = r"""
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY seq) AS line_no, raw_line, first(raw_line) OVER (ORDER BY seq) AS header,
           string_split(raw_line, ',') AS fields
    FROM feed_lines WHERE feed = '{feed}')
SELECT line_no, fields[1] AS user_id, fields[2] AS business_id, try_cast(trim(fields[3], ' ') AS DOUBLE) AS stars
FROM numbered
WHERE raw_line <> header AND len(fields) = 3 AND NOT regexp_matches(raw_line, '[\r\n]')
  AND fields[3] SIMILAR TO ' *(-?[0-9]+(\.[0-9]+)?)? *'"""

READ_RATINGS = _CSV_ROWS.format(feed="ratings")

READ_PAIRS = f"""
SELECT line_no, row_number() OVER (ORDER BY line_no) AS pair_no, user_id, business_id, stars
FROM ({_CSV_ROWS.format(feed="pairs")})"""

WRITTEN_PREDICTIONS = rf"""
SELECT row_number() OVER (ORDER BY seq) + 1 AS line_no, user_id, business_id, cf_prediction AS prediction,
       'user_id, business_id, prediction' AS header
FROM ({ITEM_CF_PREDICT}) WHERE NOT regexp_matches(user_id || business_id, '[,\r\n]')"""

CF_RATING_JOB = f"""
WITH ratings AS (SELECT line_no AS seq, * FROM ({READ_RATINGS})),
score_pairs AS (SELECT line_no AS seq, * FROM ({READ_PAIRS}))
SELECT seq AS line_no, * EXCLUDE (seq) FROM ({ITEM_CF_PREDICT})"""

PREDICTIONS_FILE_ACCURACY = f"""
WITH errors AS (
    SELECT cf_prediction - stars AS error, floor(round(abs(error), 6)) AS size
    FROM ({CF_RATING_JOB}) JOIN ({READ_PAIRS}) USING (line_no) WHERE isfinite(error))
SELECT count(*) AS n, sqrt(avg(error * error)) AS rmse, count(*) FILTER (size = 0) AS err_0,
       count(*) FILTER (size = 1) AS err_1, count(*) FILTER (size = 2) AS err_2, count(*) FILTER (size = 3) AS err_3,
       count(*) FILTER (size >= 4) AS err_4
FROM errors"""
