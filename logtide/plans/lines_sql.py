"""DuckDB statements of the raw-input jobs' results, used to test the Spark jobs."""

TOPIC_PARTITION_SUMMARY = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AT TIME ZONE 'UTC' AS first_timestamp,
       max("timestamp") AT TIME ZONE 'UTC' AS last_timestamp
FROM http_log_records GROUP BY topic, "partition"
"""

DUPLICATE_VALUE_REPORT = """
SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT value) AS distinct_values,
       count(*) - count(*) FILTER (WHERE value IS NULL) - count(DISTINCT value) AS repeated
FROM http_log_records GROUP BY topic
"""

READ_TOPIC = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM http_log_records WHERE topic = 'access_raw'
"""

PUBLISH_LINES = """
SELECT CAST(NULL AS BLOB) AS key, encode(value || chr(10)) AS value FROM log_file_lines
"""

STRIP_VHOST_PREFIX = r"""
WITH tokens AS (
  SELECT file_path, value,
         regexp_extract(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                        '^[^ \t\n\x0B\f\r]+', 0) AS token
  FROM log_file_lines
  WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''),
split AS (
  SELECT *, regexp_matches(token, '^[^:]+:\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
              AND list_bool_and(list_transform(string_split(split_part(token, ':', 2), '.'),
                                               lambda o: TRY_CAST(o AS INTEGER) <= 255)) AS prefixed
  FROM tokens)
SELECT file_path, value,
       CASE WHEN prefixed THEN split_part(token, ':', 1) END AS vhost,
       CASE WHEN prefixed THEN split_part(token, ':', 2) ELSE token END AS host
FROM split
"""
