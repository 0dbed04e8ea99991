"""A DuckDB statement of the parsed log-file lines, used to test the Spark jobs."""

ACCESS_LOG_REGEX = (
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+)\s?(\S+)?\s?(\S+)?" '
    r'(\d{3}|-) (\d+|-)\s?"?([^"]*)"?\s?"?([^"]*)?"?$'
)

# Log-file lines with their parsed fields; ``accepted`` marks lines the grammar
# and the strict date both accept.
PARSED_LINES = r"""
WITH _trimmed AS (
  SELECT file_path, value,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM log_file_lines WHERE {files}),
_groups AS (
  SELECT *, regexp_matches(line, '{re}') AS matched,
         regexp_extract(line, '{re}',
           ['host', 'ident', 'usr', 'at', 'method', 'url', 'protocol', 'status', 'size',
            'referrer', 'agent']) AS g
  FROM _trimmed),
parsed AS (
  SELECT file_path, value, line, matched,
    g.host AS host, g.usr AS user_id,
    try_strptime(regexp_replace(g.at, '\s', ' '), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS datetime,
    g.method AS req_method, nullif(g.url, '') AS req_url, nullif(g.protocol, '') AS req_protocol,
    CASE WHEN g.status <> '-' THEN TRY_CAST(g.status AS INTEGER) END AS status,
    CASE WHEN g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS bytes,
    g.referrer AS referrer, g.agent AS user_agent
  FROM _groups),
accepted AS (SELECT * FROM parsed WHERE line <> '' AND matched AND datetime IS NOT NULL)
""".replace("{re}", ACCESS_LOG_REGEX.replace("'", "''"))

ALL_FILES = "TRUE"
# Files directly in a server folder whose names end in .log.
LOG_FILES = r"regexp_matches(file_path, '^file:///srv/weblogs/[^/]+/[^/]*\.log$')"
# access.log, access.log.N and access-YYYYMMDD.log.gz directly in a server folder.
ARCHIVE_FILES = (r"regexp_matches(file_path, "
                 r"'^file:///srv/weblogs/[^/]+/(access\.log|access\.log\.\d+|access-\d{8}\.log\.gz)$')")
ACCESS_LOG_FILES = r"regexp_matches(file_path, '^file:///srv/weblogs/[^/]+/access\.log$')"


def parsed_lines(files: str = ALL_FILES) -> str:
    """The parsed-lines statement over the log-file lines chosen by the SQL condition ``files``."""
    return PARSED_LINES.replace("{files}", files)

PARSE_ACCESS_LOG = parsed_lines() + """
SELECT host, user_id, datetime, req_method, req_url, req_protocol, status, bytes, referrer, user_agent
FROM accepted
"""

SERVER_LOG_COMPLETENESS = parsed_lines(ARCHIVE_FILES) + """
, counted AS (
  SELECT regexp_extract(file_path, '([^/]+)/[^/]*$', 1) AS server, date_trunc('hour', datetime) AS hour, count(*) AS lines
  FROM accepted GROUP BY ALL),
servers AS (SELECT server, sum(lines) AS own, (SELECT sum(lines) FROM counted) - sum(lines) AS others FROM counted GROUP BY server),
hours AS (SELECT hour, sum(lines) AS lines FROM counted GROUP BY hour)
SELECT s.server, h.hour, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines, CAST(h.lines - coalesce(c.lines, 0) AS BIGINT) AS other_lines,
       (h.lines - coalesce(c.lines, 0)) * (s.own / nullif(s.others, 0)) AS expected_lines
FROM servers s CROSS JOIN hours h LEFT JOIN counted c ON c.server = s.server AND c.hour = h.hour
"""

READ_LOG_FILES = f"SELECT file_path, value FROM log_file_lines WHERE {LOG_FILES}"

WRITE_LOG_FILES = "SELECT value FROM log_file_lines"

SHIP_LOG_FILES_TO_TOPIC = (f"SELECT CAST(NULL AS BLOB) AS key, encode(value || chr(10)) AS value "
                           f"FROM log_file_lines WHERE {LOG_FILES}")

TAIL_GROWING_LOG_FILES = f"SELECT file_path, value FROM log_file_lines WHERE {ACCESS_LOG_FILES}"

# Lenient dates: any one- or two-digit day, abbreviated or full English month
# names, rolled over from the first of the month.
TYPE_LOG_FIELDS_LENIENT = parsed_lines().replace(
    "try_strptime(regexp_replace(g.at, '\\s', ' '), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS datetime",
    "g.at AS when_text, CAST(NULL AS TIMESTAMP) AS datetime") + r"""
, dated AS (
  SELECT *, regexp_extract(when_text, '^(\d{1,2})/([A-Za-z]+)/(\d{4}):(\d{1,2}):(\d{1,2}):(\d{1,2})\s([+\-])(\d{2})(\d{2})$',
                           ['d', 'mon', 'y', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS p
  FROM parsed WHERE line <> '' AND matched),
months AS (
  SELECT * EXCLUDE (datetime), CASE lower(p.mon)
      WHEN 'jan' THEN 1 WHEN 'january' THEN 1 WHEN 'feb' THEN 2 WHEN 'february' THEN 2
      WHEN 'mar' THEN 3 WHEN 'march' THEN 3 WHEN 'apr' THEN 4 WHEN 'april' THEN 4 WHEN 'may' THEN 5
      WHEN 'jun' THEN 6 WHEN 'june' THEN 6 WHEN 'jul' THEN 7 WHEN 'july' THEN 7
      WHEN 'aug' THEN 8 WHEN 'august' THEN 8 WHEN 'sep' THEN 9 WHEN 'september' THEN 9
      WHEN 'oct' THEN 10 WHEN 'october' THEN 10 WHEN 'nov' THEN 11 WHEN 'november' THEN 11
      WHEN 'dec' THEN 12 WHEN 'december' THEN 12 END AS month
  FROM dated WHERE p.d <> '')
SELECT host, user_id,
       make_timestamp(CAST(p.y AS BIGINT), month, 1, 0, 0, 0)
         + to_seconds((CAST(p.d AS BIGINT) - 1) * 86400 + CAST(p.h AS BIGINT) * 3600
                      + CAST(p.mi AS BIGINT) * 60 + CAST(p.s AS BIGINT)
                      - (CASE p.sign WHEN '-' THEN -1 ELSE 1 END)
                        * (CAST(p.oh AS BIGINT) * 3600 + CAST(p.om AS BIGINT) * 60)) AS datetime,
       req_method, req_url, req_protocol, status, bytes, referrer, user_agent
FROM months
WHERE month IS NOT NULL AND CAST(p.y AS INTEGER) >= 1 AND CAST(p.oh AS INTEGER) <= 18
  AND CAST(p.om AS INTEGER) <= 59
"""
