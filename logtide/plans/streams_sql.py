"""DuckDB statements of the streaming jobs' final results, used to test the Spark jobs.

They state each result over the whole input at once. That is what a stream
that has caught up reports when every record is on time, which holds when the
input arrives in one micro-batch.
"""

from logtide.plans.reports_sql import LANDED

# Every decodable record of the output topic, repeats included, with its arrival.
LANDED_ALL = LANDED.replace("SELECT DISTINCT value FROM located_records",
                            "SELECT value FROM located_records")

WINDOWED_COUNTS_STREAM = LANDED_ALL + """
SELECT date_trunc('minute', datetime) AS window_start,
       date_trunc('minute', datetime) + INTERVAL 1 MINUTE AS window_end, count(*) AS requests
FROM landed GROUP BY ALL
"""

SLIDING_ERROR_RATE_STREAM = LANDED_ALL + """
, spread AS (
  SELECT date_trunc('minute', datetime) - to_minutes(k) AS window_start, status
  FROM landed, range(0, 5) AS t(k))
SELECT window_start, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS server_errors,
       count(*) FILTER (WHERE status >= 500) / count(*) AS error_share
FROM spread GROUP BY window_start
"""

HOT_CLIENT_ALERT_STREAM = LANDED_ALL + """
SELECT time_bucket(INTERVAL 10 MINUTE, datetime) AS window_start, host, count(*) AS requests
FROM landed GROUP BY ALL HAVING count(*) > 100
"""

STREAM_HOURLY_ROLLUP_UPSERT = LANDED_ALL + """
SELECT date_trunc('hour', datetime) AS hour, countryCode, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM landed GROUP BY ALL
"""

SESSION_WINDOWS_STREAM = LANDED_ALL + """
, marked AS (
  SELECT host, datetime,
         CASE WHEN lag(datetime) OVER (PARTITION BY host ORDER BY datetime) IS NULL
                OR datetime - lag(datetime) OVER (PARTITION BY host ORDER BY datetime)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM landed),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY host ORDER BY datetime
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked)
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS requests
FROM numbered GROUP BY host, session_no
"""

STREAM_DEDUPE_REDELIVERED = """
SELECT topic, "partition", "offset", decode(value) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS copy
      FROM located_records WHERE value IS NOT NULL)
WHERE copy = 1
"""

_LOG_TIME = "strftime(datetime, '%d/%b/%Y:%H:%M:%S')"

RENDER_LOG_LINES = LANDED + f"""
SELECT coalesce(host, '-') || ' - ' || coalesce(user_id, '-') || ' [' || coalesce({_LOG_TIME}, '-')
       || ' +0000] "' || concat_ws(' ', req_method, req_url, req_protocol) || '" '
       || coalesce(CAST(status AS VARCHAR), '-') || ' ' || coalesce(CAST(bytes AS VARCHAR), '-')
       || ' "' || coalesce(referrer, '') || '" "' || coalesce(user_agent, '') || '"' AS line
FROM landed
"""

RENDER_CUSTOM_PATTERN = LANDED + f"""
SELECT 'web ' || coalesce(host, '-') || ' [' || coalesce({_LOG_TIME}, '-') || ' +0000] "'
       || coalesce(req_method, '-') || ' ' || coalesce(req_url, '-') || ' ' || coalesce(req_protocol, '-')
       || '" ' || coalesce(CAST(status AS VARCHAR), '-') || ' ' || coalesce(CAST(bytes AS VARCHAR), '-')
       || ' "' || coalesce(referrer, '-') || '" "' || coalesce(user_agent, '-') || '" {{web}}' AS line
FROM landed
"""

# Profiles after merging every arrival day: distinct values once, last day holding the host.
UPSERT_CLIENT_PROFILES = LANDED.replace(
    "SELECT DISTINCT value FROM located_records WHERE value IS NOT NULL",
    """SELECT value, max(CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS arrived """
    "FROM located_records WHERE value IS NOT NULL GROUP BY value").replace(
    "SELECT try(decode(value)) AS s FROM _values", "SELECT try(decode(value)) AS s, arrived FROM _values").replace(
    "_objects AS (SELECT s FROM _text", "_objects AS (SELECT s, arrived FROM _text").replace(
    "    json_extract_string(s, '$.host') AS host,", "    arrived, json_extract_string(s, '$.host') AS host,") + """
SELECT host, min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS requests,
       max(arrived) AS last_batch
FROM landed GROUP BY host
"""

# Every decodable record with its coordinates; 200s kept when their keyed draw is below 0.01.
SAMPLE_RECORDS_BY_STATUS = LANDED.replace(
    "SELECT DISTINCT value FROM located_records WHERE value IS NOT NULL",
    'SELECT topic, "partition", "offset", value FROM located_records WHERE value IS NOT NULL').replace(
    "SELECT try(decode(value)) AS s FROM _values",
    'SELECT topic, "partition", "offset", try(decode(value)) AS s FROM _values').replace(
    "_objects AS (SELECT s FROM _text", '_objects AS (SELECT topic, "partition", "offset", s FROM _text').replace(
    "    json_extract_string(s, '$.host') AS host,",
    '    topic, "partition", "offset", s AS text, json_extract_string(s, \'$.host\') AS host,') + """
SELECT topic, "partition", "offset", status, text AS value
FROM landed
WHERE status IS DISTINCT FROM 200
   OR CAST(('0x' || substr(md5('0:sample:' || topic || ':' || "partition" || ':' || "offset"), 1, 8)) AS BIGINT)
      / 4294967296.0 < 0.01
"""
