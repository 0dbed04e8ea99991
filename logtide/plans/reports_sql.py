"""DuckDB statements of the traffic reports' results, used to test the Spark jobs.

``LANDED`` restates which located records land and how their fields are typed;
each report is that common table expression plus its aggregation.
"""

from logtide.operators.clients import ROBOT_AGENTS

LANDED = r"""
WITH _values AS (SELECT DISTINCT value FROM located_records WHERE value IS NOT NULL),
_text AS (SELECT try(decode(value)) AS s FROM _values),
_objects AS (SELECT s FROM _text WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'),
landed AS (
  SELECT
    json_extract_string(s, '$.host') AS host,
    json_extract_string(s, '$.user_id') AS user_id,
    strptime(left(json_extract_string(s, '$.datetime'), 23), '%Y-%m-%dT%H:%M:%S.%g') AS datetime,
    json_extract_string(s, '$.req_method') AS req_method,
    json_extract_string(s, '$.req_url') AS req_url,
    json_extract_string(s, '$.req_protocol') AS req_protocol,
    CASE WHEN json_type(s, '$.status') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(s, '$.status') AS INTEGER) END AS status,
    CASE WHEN json_type(s, '$.bytes') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(s, '$.bytes') AS BIGINT) END AS bytes,
    json_extract_string(s, '$.referrer') AS referrer,
    json_extract_string(s, '$.user_agent') AS user_agent,
    json_extract_string(s, '$.countryCode') AS countryCode,
    json_extract_string(s, '$.countryName') AS countryName,
    json_extract_string(s, '$.region') AS region,
    json_extract_string(s, '$.city') AS city,
    CASE WHEN json_type(s, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(s, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(s, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(s, '$.longitude') AS DOUBLE) END AS longitude,
    json_extract_string(s, '$.postalCode') AS postalCode,
    json_extract_string(s, '$.continent') AS continent,
    json_extract_string(s, '$.regionCode') AS regionCode,
    json_extract_string(s, '$.continentCode') AS continentCode,
    json_extract_string(s, '$.timezone') AS timezone
  FROM _objects
  WHERE regexp_matches(json_extract_string(s, '$.datetime'),
                       '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')
)
"""

TRAFFIC_BY_COUNTRY_HOURLY = LANDED + """
SELECT date_trunc('hour', datetime) AS hour, countryCode, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(DISTINCT host) AS distinct_hosts
FROM landed GROUP BY ALL
"""

STATUS_BY_CONTINENT_DAILY = LANDED + """
SELECT day, continentCode, status, requests,
       sum(CASE WHEN status >= 500 THEN requests ELSE 0 END) OVER w / sum(requests) OVER w AS error_share
FROM (SELECT CAST(datetime AS DATE) AS day, continentCode, status, count(*) AS requests
      FROM landed GROUP BY ALL)
WINDOW w AS (PARTITION BY day, continentCode)
"""

TOP_URLS = LANDED + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, req_url) AS INTEGER) AS rank,
       req_url, requests, distinct_hosts
FROM (SELECT req_url, count(*) AS requests, count(DISTINCT host) AS distinct_hosts
      FROM landed WHERE req_url IS NOT NULL GROUP BY req_url)
ORDER BY rank LIMIT 100
"""

TOP_CLIENT_HOSTS = LANDED + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank,
       host, requests, bytes, error_requests, distinct_urls
FROM (SELECT host, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
             count(*) FILTER (WHERE status >= 400) AS error_requests,
             count(DISTINCT req_url) AS distinct_urls
      FROM landed GROUP BY host)
ORDER BY rank LIMIT 100
"""

REFERRER_DOMAINS = LANDED + r"""
SELECT domain, count(*) AS requests, count(DISTINCT host) AS distinct_hosts
FROM (SELECT host, referrer, lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) AS domain FROM landed)
WHERE contains(referrer, '://') AND domain <> ''
GROUP BY domain
"""

METHOD_STATUS_MATRIX = LANDED + """
SELECT req_method, status, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM landed GROUP BY ALL
"""

USER_AGENT_TOP = LANDED + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_agent) AS INTEGER) AS rank,
       user_agent, requests, distinct_hosts
FROM (SELECT user_agent, count(*) AS requests, count(DISTINCT host) AS distinct_hosts
      FROM landed WHERE user_agent IS NOT NULL GROUP BY user_agent)
ORDER BY rank LIMIT 50
"""

UNIQUE_CLIENTS_DAILY = LANDED + """
SELECT CAST(datetime AS DATE) AS day, count(*) AS requests, count(DISTINCT host) AS distinct_hosts,
       count(DISTINCT countryCode) AS distinct_countries
FROM landed GROUP BY ALL
"""

NEW_VS_RETURNING_CLIENTS = LANDED + """
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_clients,
       count(*) FILTER (WHERE day > first_day) AS returning_clients
FROM (SELECT DISTINCT host, CAST(datetime AS DATE) AS day,
             min(CAST(datetime AS DATE)) OVER (PARTITION BY host) AS first_day FROM landed)
GROUP BY day
"""

CLIENT_FIRST_LAST_SEEN = LANDED + """
SELECT host, min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS requests,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(DISTINCT CAST(datetime AS DATE)) AS active_days,
       count(*) FILTER (WHERE status >= 400) AS error_requests
FROM landed GROUP BY host
"""

SESSIONIZE_CLIENTS = LANDED + """
, marked AS (
  SELECT *, CASE WHEN lag(datetime) OVER (PARTITION BY host ORDER BY datetime) IS NULL
                   OR datetime - lag(datetime) OVER (PARTITION BY host ORDER BY datetime)
                      > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM landed),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY host ORDER BY datetime
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM marked)
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS requests,
       count(DISTINCT req_url) AS distinct_urls, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY host, session_no
"""

SESSION_STATS = SESSIONIZE_CLIENTS.replace("SELECT host, min(datetime) AS session_start", """
, sessions AS (SELECT host, min(datetime) AS session_start""", 1) + """)
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions, avg(requests) AS avg_requests,
       avg(epoch(session_end) - epoch(session_start)) AS avg_duration_seconds,
       count(*) FILTER (WHERE requests = 1) AS single_request_sessions
FROM sessions GROUP BY ALL
"""

VISITOR_FLOW = SESSIONIZE_CLIENTS[:SESSIONIZE_CLIENTS.index("SELECT host, min(datetime)")].replace(
    "  FROM landed)", "  FROM landed WHERE host IS NOT NULL AND req_url IS NOT NULL)") + """
, steps AS (
  SELECT host, page, lag(page) OVER visit AS previous, lead(page) OVER visit AS following
  FROM (SELECT host, session_no, datetime, regexp_extract(req_url, '^[^?#]*') AS page FROM numbered)
  WINDOW visit AS (PARTITION BY host, session_no ORDER BY datetime, page))
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT host) AS hosts
FROM (SELECT host, previous AS from_page, page AS to_page FROM steps
      UNION ALL SELECT host, page, NULL FROM steps WHERE following IS NULL)
GROUP BY ALL
"""

GEO_GRID_HEATMAP = LANDED + """
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS requests, count(DISTINCT host) AS distinct_hosts
FROM landed
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
GROUP BY ALL
"""

SCANNER_SUSPECTS = LANDED + """
SELECT host, requests, client_errors, client_errors / requests AS error_share, distinct_urls
FROM (SELECT host, count(*) AS requests,
             count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
             count(DISTINCT req_url) AS distinct_urls
      FROM landed GROUP BY host)
WHERE requests >= 20 AND client_errors / requests >= 0.5
"""

REQUEST_RATE_SPIKES = LANDED + """
, per_minute AS (SELECT date_trunc('minute', datetime) AS minute, count(*) AS requests
                 FROM landed GROUP BY ALL),
stats AS (
  SELECT sum(requests) / n AS mean,
         sqrt(greatest(sum(requests * requests) / n - pow(sum(requests) / n, 2), 0)) AS sd
  FROM (SELECT *, (epoch(max(minute) OVER ()) - epoch(min(minute) OVER ())) / 60 + 1 AS n
        FROM per_minute)
  GROUP BY n)
SELECT minute, requests, (requests - mean) / sd AS zscore
FROM per_minute, stats WHERE sd > 0 AND requests > mean + 3 * sd
"""

BYTES_PERCENTILES_EXACT = LANDED + """
, ranked AS (
  SELECT countryCode, bytes, count(*) OVER (PARTITION BY countryCode) AS n,
         row_number() OVER (PARTITION BY countryCode ORDER BY bytes) AS pos
  FROM landed WHERE bytes IS NOT NULL)
SELECT countryCode, any_value(n) AS requests,
       min(bytes) FILTER (WHERE pos >= 0.5 * n) AS p50,
       min(bytes) FILTER (WHERE pos >= 0.9 * n) AS p90,
       min(bytes) FILTER (WHERE pos >= 0.99 * n) AS p99
FROM ranked GROUP BY countryCode
"""

BYTES_ROLLUP_COUNTRY_REGION_CITY = LANDED + """
SELECT CAST(bit_count(CAST(grouping(countryCode, region, city) AS INTEGER)) AS INTEGER) AS level,
       countryCode, region, city, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM landed GROUP BY ROLLUP (countryCode, region, city)
"""

LATE_ARRIVAL_REPORT = r"""
WITH _text AS (SELECT timestamp, try(decode(value)) AS s FROM located_records WHERE value IS NOT NULL),
_objects AS (SELECT timestamp, s FROM _text
             WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
               AND regexp_matches(json_extract_string(s, '$.datetime'),
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$')),
delays AS (
  SELECT strptime(left(json_extract_string(s, '$.datetime'), 23), '%Y-%m-%dT%H:%M:%S.%g') AS dt,
         epoch_us(timestamp) - epoch_us(strptime(left(json_extract_string(s, '$.datetime'), 23),
                                                  '%Y-%m-%dT%H:%M:%S.%g')) AS delay_us
  FROM _objects)
SELECT CAST(dt AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM delays GROUP BY ALL
"""

ROBOT_TRAFFIC_DAILY = LANDED + r"""
SELECT day, requests, robot_requests, robot_hosts, robot_requests / requests AS robot_share
FROM (SELECT CAST(datetime AS DATE) AS day, count(*) AS requests,
             count(*) FILTER (WHERE coalesce(regexp_matches(user_agent, '{robots}'), false)) AS robot_requests,
             count(DISTINCT host) FILTER (WHERE coalesce(regexp_matches(user_agent, '{robots}'), false))
               AS robot_hosts
      FROM landed GROUP BY ALL)
""".replace("{robots}", ROBOT_AGENTS.replace("'", "''"))

BROKEN_LINKS = LANDED + r"""
SELECT CAST(row_number() OVER (ORDER BY not_found DESC, req_url) AS INTEGER) AS rank,
       req_url, not_found, distinct_hosts, referring_domains
FROM (SELECT req_url, count(*) AS not_found, count(DISTINCT host) AS distinct_hosts,
             count(DISTINCT CASE WHEN contains(referrer, '://')
                                  AND lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) <> ''
                                 THEN lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) END)
               AS referring_domains
      FROM landed WHERE status = 404 AND req_url IS NOT NULL GROUP BY req_url)
ORDER BY rank LIMIT 100
"""

LAND_LOCATED_RECORDS = LANDED.replace(
    "SELECT DISTINCT value FROM located_records", "SELECT value FROM located_records") + """
SELECT *, CAST(datetime AS DATE) AS event_date FROM landed
"""
