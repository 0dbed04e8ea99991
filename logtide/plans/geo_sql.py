"""DuckDB statements of the location lookup's results, used to test the Spark jobs.

It states longest-prefix matching directly: an address lies in a network when
the first ``length`` bits of both agree, comparing bit strings. That shares no
code or method with the range join of the Spark jobs.
"""

from logtide.plans.parse_sql import ARCHIVE_FILES, LOG_FILES, parsed_lines

_V4_BITS = r"""CASE WHEN regexp_matches({t}, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
   AND list_bool_and(list_transform(string_split({t}, '.'), lambda o: CAST(o AS INTEGER) <= 255))
  THEN array_to_string(list_transform(string_split({t}, '.'),
                       lambda o: lpad(bin(CAST(o AS INTEGER)), 8, '0')), '') END"""

# IPv6 text to 128 bits: split around "::", pad the gap with zero groups.
_V6_PARTS = r"""lower({t}) AS _h,
  CASE WHEN contains(lower({t}), '::') THEN split_part(lower({t}), '::', 1) ELSE lower({t}) END AS _head,
  CASE WHEN contains(lower({t}), '::') THEN split_part(lower({t}), '::', 2) ELSE '' END AS _tail"""
_V6_BITS = r"""CASE WHEN regexp_matches(_h, '^[0-9a-f:]+$') AND NOT contains(_h, ':::')
    AND length(_h) - length(replace(_h, '::', '')) <= 2 THEN
  (CASE WHEN _head = '' THEN [] ELSE string_split(_head, ':') END)
  || (CASE WHEN contains(_h, '::') THEN list_transform(range(greatest(0, 8
        - len(CASE WHEN _head = '' THEN [] ELSE string_split(_head, ':') END)
        - len(CASE WHEN _tail = '' THEN [] ELSE string_split(_tail, ':') END))), lambda x: '0')
      ELSE [] END)
  || (CASE WHEN _tail = '' THEN [] ELSE string_split(_tail, ':') END) END"""
_V6_CHECK = r"""CASE WHEN len(_groups) = 8
    AND list_bool_and(list_transform(_groups, lambda g: regexp_matches(g, '^[0-9a-f]{1,4}$')))
    AND (NOT contains(_h, '::') OR len(string_split(_h, ':')) <= 9)
  THEN array_to_string(list_transform(_groups, lambda g: lpad(bin(CAST('0x' || g AS INTEGER)), 16, '0')), '') END"""


def _address_bits(source: str, text: str, keep: str) -> str:
    """SQL selecting ``keep`` plus ``fam`` and ``bits`` for the address in column ``text``."""
    v4 = _V4_BITS.replace("{t}", text)
    parts = _V6_PARTS.replace("{t}", text)
    return f"""
  SELECT {keep}, CASE WHEN v4 IS NOT NULL THEN 4 WHEN v6 IS NOT NULL THEN 6 END AS fam,
         coalesce(v4, v6) AS bits
  FROM (SELECT *, {_V6_CHECK} AS v6
        FROM (SELECT *, {v4} AS v4, {_V6_BITS} AS _groups
              FROM (SELECT *, {parts} FROM {source})))"""


NETWORK_BITS = """
nets AS (SELECT network, CAST(split_part(network, '/', 2) AS INTEGER) AS len, fam, bits
         FROM (""" + _address_bits(
    "(SELECT network, split_part(network, '/', 1) AS addr FROM geo_networks "
    r"WHERE regexp_matches(network, '^[0-9A-Fa-f:.]+/\d{1,3}$'))", "addr", "network") + """)
         WHERE bits IS NOT NULL
           AND CAST(split_part(network, '/', 2) AS INTEGER) <= CASE fam WHEN 4 THEN 32 ELSE 128 END)
"""

_GEO = ("countryCode, countryName, region, city, latitude, longitude, postalCode, continent, "
        "regionCode, continentCode, timezone")

_FILLED = """
  CASE WHEN network IS NOT NULL THEN coalesce(countryCode, 'None') END AS countryCode,
  CASE WHEN network IS NOT NULL THEN coalesce(countryName, 'None') END AS countryName,
  CASE WHEN network IS NOT NULL THEN coalesce(region, 'None') END AS region,
  CASE WHEN network IS NOT NULL THEN coalesce(city, 'None') END AS city,
  CASE WHEN network IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
       THEN latitude ELSE 0.0 END AS latitude,
  CASE WHEN network IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
       THEN longitude ELSE 0.0 END AS longitude,
  CASE WHEN network IS NOT NULL THEN coalesce(postalCode, 'None') END AS postalCode,
  CASE WHEN network IS NOT NULL THEN coalesce(continent, 'None') END AS continent,
  CASE WHEN network IS NOT NULL THEN coalesce(regionCode, 'None') END AS regionCode,
  CASE WHEN network IS NOT NULL THEN coalesce(continentCode, 'None') END AS continentCode,
  CASE WHEN network IS NOT NULL THEN coalesce(timezone, 'None') END AS timezone"""

# Client field of every log-file line, numbered, with its address bits.
_LINE_HOSTS = r"""
_lines AS (
  SELECT row_number() OVER () AS rid,
         nullif(regexp_extract(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                               '^[^ \t\n\x0B\f\r]+', 0), '') AS host
  FROM log_file_lines),
hosts AS (""" + _address_bits("_lines", "host", "rid, host") + """),
matches AS (
  SELECT h.rid, arg_max(n.network, n.len) AS network
  FROM hosts h JOIN nets n ON h.fam = n.fam AND left(h.bits, n.len) = left(n.bits, n.len)
  GROUP BY h.rid),
located AS (
  SELECT h.rid, h.host, h.fam, m.network, """ + ", ".join(f"g.{c}" for c in _GEO.split(", ")) + """
  FROM hosts h LEFT JOIN matches m USING (rid) LEFT JOIN geo_networks g USING (network))
"""

JOIN_GEOLOCATION = "WITH " + NETWORK_BITS + "," + _LINE_HOSTS + f"""
SELECT host, network, {_GEO} FROM located
"""

FILL_GEO_DEFAULTS = "WITH " + NETWORK_BITS + "," + _LINE_HOSTS + f"""
SELECT host, network IS NOT NULL AS hit, {_FILLED} FROM located
"""

IPV6_GEOLOCATION = "WITH " + NETWORK_BITS + "," + _LINE_HOSTS + f"""
SELECT host, network, {_FILLED} FROM located WHERE fam = 6
"""

_ENRICHED = parsed_lines("{files}") + "," + NETWORK_BITS + """,
hosts AS (""" + _address_bits("(SELECT row_number() OVER () AS rid, * FROM accepted)", "host",
                              "rid, host, user_id, datetime, req_method, req_url, req_protocol, "
                              "status, bytes, referrer, user_agent") + """),
matches AS (
  SELECT h.rid, arg_max(n.network, n.len) AS network
  FROM hosts h JOIN nets n ON h.fam = n.fam AND left(h.bits, n.len) = left(n.bits, n.len)
  GROUP BY h.rid),
located AS (
  SELECT h.*, m.network, """ + ", ".join(f"g.{c}" for c in _GEO.split(", ")) + """
  FROM hosts h LEFT JOIN matches m USING (rid) LEFT JOIN geo_networks g USING (network)),
enriched AS (
  SELECT host, user_id, datetime, req_method, req_url, req_protocol, status, bytes, referrer,
         user_agent, """ + _FILLED + """ FROM located)
"""

def enriched(files: str = "TRUE") -> str:
    """The enriched-lines statement over the log-file lines chosen by the SQL condition ``files``."""
    return _ENRICHED.replace("{files}", files)


SELECT_ENRICHED = enriched() + "SELECT * FROM enriched"
KEEP_LOCATED = enriched() + "SELECT * FROM enriched WHERE countryCode IS NOT NULL"
ENRICH_LOG_FILES_BATCH = enriched(LOG_FILES) + (
    "SELECT *, CAST(datetime AS DATE) AS event_date FROM enriched WHERE countryCode IS NOT NULL")
BACKFILL_ROTATED_LOG_FILES = enriched(ARCHIVE_FILES) + (
    "SELECT *, CAST(datetime AS DATE) AS event_date FROM enriched WHERE countryCode IS NOT NULL")

# Disjoint ranges: cut the address line at every network start and end + 1; each
# piece belongs to the longest network holding its first address.
LOAD_GEO_RANGES = "WITH " + NETWORK_BITS + r""",
v4 AS (
  SELECT network, len, addr - addr % pow2 AS first_addr, addr - addr % pow2 + pow2 - 1 AS last_addr
  FROM (SELECT n.network, n.len, CAST(pow(2, 32 - n.len) AS BIGINT) AS pow2,
               list_reduce(list_transform(string_split(split_part(n.network, '/', 1), '.'),
                                          lambda o: CAST(o AS BIGINT)),
                           lambda acc, o: acc * 256 + o) AS addr
        FROM nets n WHERE n.fam = 4)),
cuts AS (SELECT first_addr AS cut FROM v4 UNION SELECT last_addr + 1 FROM v4),
pieces AS (SELECT cut AS piece_start, lead(cut) OVER (ORDER BY cut) - 1 AS piece_end FROM cuts),
owned AS (
  SELECT p.piece_start, p.piece_end, arg_max(v.network, v.len) AS network
  FROM pieces p JOIN v4 v ON p.piece_start BETWEEN v.first_addr AND v.last_addr
  WHERE p.piece_end IS NOT NULL
  GROUP BY p.piece_start, p.piece_end)
SELECT o.piece_start AS ip_start, o.piece_end AS ip_end, o.network, """ + ", ".join(
    f"g.{c}" for c in _GEO.split(", ")) + """
FROM owned o JOIN geo_networks g USING (network)
"""
