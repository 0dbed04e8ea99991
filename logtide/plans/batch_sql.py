"""DuckDB statements of label and synthetic-column jobs' results, used to test the Spark jobs."""

LABEL_LATEST_PER_HOST = r"""
WITH norm AS (
  SELECT host, lower(trim(label, ' ' || chr(9) || chr(13) || chr(10))) AS label,
         labelled_at AT TIME ZONE 'UTC' AS labelled_at, source
  FROM client_labels),
latest AS (SELECT host, max(labelled_at) AS labelled_at FROM norm GROUP BY host)
SELECT l.host,
       CASE WHEN count(DISTINCT n.label) = 1 THEN min(n.label) END AS label,
       l.labelled_at,
       (SELECT count(*) FROM (SELECT DISTINCT label, labelled_at, source FROM norm m WHERE m.host = l.host))
         AS labellings
FROM latest l JOIN norm n ON n.host = l.host AND n.labelled_at = l.labelled_at
GROUP BY l.host, l.labelled_at
"""

# Keyed draw: first 8 hex digits of md5('seed:field:topic:partition:offset') over 2^32.
ASSIGN_WEIGHTED = """
WITH ids AS (SELECT DISTINCT topic, "partition", "offset" FROM http_log_records),
drawn AS (
  SELECT *, CAST(('0x' || substr(md5('0:method:' || topic || ':' || "partition" || ':' || "offset"), 1, 8))
                 AS BIGINT) / 4294967296.0 AS draw
  FROM ids)
SELECT topic, "partition", "offset",
       CASE WHEN draw <= 0.8 THEN 'GET' WHEN draw <= 0.9 THEN 'POST'
            WHEN draw <= 0.95 THEN 'DELETE' ELSE 'PUT' END AS method
FROM drawn
"""

ASSIGN_EVENT_TIMES = """
SELECT topic, "partition", "offset",
       TIMESTAMP '2026-03-02 00:00:00'
         + to_seconds(5 * row_number() OVER (ORDER BY topic, "partition", "offset")) AS event_time
FROM (SELECT DISTINCT topic, "partition", "offset" FROM http_log_records)
"""
