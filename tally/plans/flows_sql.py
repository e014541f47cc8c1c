"""DuckDB reference SQL for the network-flow jobs (view ``tcp_flows``).

DuckDB rounds when casting a double to an integer, so whole milliseconds are
taken with ``trunc`` first; ``epoch_ms`` then gives a zone-free timestamp.
"""

CONNECTIONS_PER_CLIENT_SQL = """
SELECT ip_c, count(*)::BIGINT AS connections FROM tcp_flows WHERE ip_c IS NOT NULL GROUP BY ip_c
"""

CONNECTIONS_PER_IP_SQL = """
SELECT ip, count(*)::BIGINT AS connections
FROM (SELECT ip_c AS ip FROM tcp_flows UNION ALL SELECT ip_s AS ip FROM tcp_flows)
WHERE ip IS NOT NULL GROUP BY ip
"""

CONNECTIONS_TIME_ROLLUP_SQL = """
WITH t AS (SELECT ip_c, epoch_ms(trunc(first_time_abs)::BIGINT) AS ts FROM tcp_flows
           WHERE ip_c IS NOT NULL AND first_time_abs IS NOT NULL),
     f AS (SELECT ip_c, year(ts) AS year, month(ts) AS month, week(ts) AS week,
                  day(ts) AS day_of_month, hour(ts) AS hour FROM t)
SELECT ip_c, coalesce(year, -1)::INTEGER AS year, coalesce(month, -1)::INTEGER AS month,
       coalesce(week, -1)::INTEGER AS week, coalesce(day_of_month, -1)::INTEGER AS day_of_month,
       coalesce(hour, -1)::INTEGER AS hour, count(*)::BIGINT AS connections
FROM f
GROUP BY GROUPING SETS ((ip_c, year, month, week, day_of_month, hour),
                        (ip_c, year, month, week, day_of_month), (ip_c, year, month, week),
                        (ip_c, year, month), (ip_c, year), (ip_c))
"""

CONNECTIONS_TO_DOMAIN_SQL = """
SELECT ip_c, count(*)::BIGINT AS connections FROM tcp_flows
WHERE ip_c IS NOT NULL AND regexp_full_match(fqdn, '.*google.it.*') GROUP BY ip_c
"""

BYTES_PER_CLIENT_SQL = """
SELECT ip_c, sum(unique_bytes_c)::BIGINT AS total_upload, sum(unique_bytes_s)::BIGINT AS total_download,
       (sum(unique_bytes_c) + sum(unique_bytes_s))::BIGINT AS total
FROM tcp_flows WHERE ip_c IS NOT NULL GROUP BY ip_c
"""

TOP_UPLOADERS_SQL = """
SELECT ip_c, sum(unique_bytes_c)::BIGINT AS total_upload FROM tcp_flows WHERE ip_c IS NOT NULL
GROUP BY ip_c ORDER BY total_upload DESC NULLS LAST, ip_c LIMIT 10
"""

TOP_DOWNLOADERS_SQL = """
SELECT (row_number() OVER (ORDER BY total_download DESC NULLS LAST, ip_c))::INTEGER AS rank,
       ip_c, total_download
FROM (SELECT ip_c, sum(unique_bytes_s)::BIGINT AS total_download FROM tcp_flows
      WHERE ip_c IS NOT NULL GROUP BY ip_c)
ORDER BY rank LIMIT 10
"""

BYTES_PER_DOMAIN_SQL = """
SELECT fqdn, count(*)::BIGINT AS connections, sum(unique_bytes_c)::BIGINT AS total_upload,
       sum(unique_bytes_s)::BIGINT AS total_download
FROM tcp_flows GROUP BY fqdn
"""

TOP_DOMAINS_SQL = """
SELECT (row_number() OVER (ORDER BY connections DESC, fqdn))::INTEGER AS rank, fqdn, connections
FROM (SELECT fqdn, count(*)::BIGINT AS connections FROM tcp_flows
      WHERE fqdn IS NOT NULL AND fqdn <> '-' GROUP BY fqdn)
ORDER BY rank LIMIT 20
"""

HOURLY_TRAFFIC_SQL = """
WITH t AS (SELECT floor(first_time_abs)::BIGINT AS ms, unique_bytes_c, unique_bytes_s
           FROM tcp_flows WHERE first_time_abs IS NOT NULL)
SELECT ms - ((ms % 3600000) + 3600000) % 3600000 AS hour_start_ms, count(*)::BIGINT AS connections,
       sum(unique_bytes_c)::BIGINT AS total_upload, sum(unique_bytes_s)::BIGINT AS total_download
FROM t GROUP BY 1
"""

DOMAIN_BYTES_PER_CLIENT_SQL = """
SELECT ip_c, count(*)::BIGINT AS connections, sum(unique_bytes_c)::BIGINT AS total_upload,
       sum(unique_bytes_s)::BIGINT AS total_download,
       (sum(unique_bytes_c) + sum(unique_bytes_s))::BIGINT AS total
FROM tcp_flows WHERE ip_c IS NOT NULL AND regexp_full_match(fqdn, '.*google.it.*') GROUP BY ip_c
"""

BYTES_PER_SERVER_SQL = """
SELECT ip_s, count(*)::BIGINT AS connections, sum(unique_bytes_c)::BIGINT AS total_received,
       sum(unique_bytes_s)::BIGINT AS total_sent
FROM tcp_flows WHERE ip_s IS NOT NULL GROUP BY ip_s
"""

CLIENT_SERVER_PAIRS_SQL = """
SELECT ip_c, ip_s, count(*)::BIGINT AS connections FROM tcp_flows
WHERE ip_c IS NOT NULL AND ip_s IS NOT NULL GROUP BY ip_c, ip_s
"""

DEDUP_BYTES_PER_CLIENT_SQL = """
SELECT ip_c, count(*)::BIGINT AS connections, sum(unique_bytes_c)::BIGINT AS total_upload,
       sum(unique_bytes_s)::BIGINT AS total_download
FROM (SELECT DISTINCT * FROM tcp_flows) WHERE ip_c IS NOT NULL GROUP BY ip_c
"""

HOURLY_CONNECTIONS_SQL = """
WITH t AS (SELECT trunc(first_time_abs)::BIGINT AS ms, ip_c FROM tcp_flows
           WHERE first_time_abs IS NOT NULL AND ip_c IS NOT NULL)
SELECT ms - ((ms % 3600000) + 3600000) % 3600000 AS window_start_ms, ip_c,
       count(*)::BIGINT AS connections
FROM t GROUP BY 1, 2
"""

DISTINCT_FLOW_COUNTS_SQL = """
SELECT ip_c, count(*)::BIGINT AS connections FROM (SELECT DISTINCT * FROM tcp_flows)
WHERE ip_c IS NOT NULL GROUP BY ip_c
"""


def _flow_field_sql(i: int, name: str, type_name: str) -> str:
    f = f"f[{i + 1}]"
    if type_name in ("int", "bigint"):
        target = "INTEGER" if type_name == "int" else "BIGINT"
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {target}) END AS {name}"
    if type_name == "double":
        return f"TRY_CAST({f} AS DOUBLE) AS {name}"
    if type_name == "binary":
        return (
            f"CASE WHEN regexp_full_match({f}, '([0-9A-Fa-f]{{2}})+') THEN unhex({f}) END AS {name}"
        )
    return f"nullif({f}, '') AS {name}"


def _load_flow_records_sql() -> str:
    from tally.sources.schemas import FLOW_FIELDS

    cols = ", ".join(_flow_field_sql(i, n, t) for i, (n, t) in enumerate(FLOW_FIELDS))
    return f"""
SELECT line_id, {cols}
FROM (SELECT line_id, string_split(line, ' ') AS f FROM flow_lines WHERE line <> '')
"""


LOAD_FLOW_RECORDS_SQL = _load_flow_records_sql()

CLIENT_SESSIONS_SQL = """
WITH t AS (SELECT *, floor(first_time_abs)::BIGINT AS ms FROM tcp_flows
           WHERE isfinite(first_time_abs) AND first_time_abs >= -62135596800000 AND first_time_abs < 253402300800000),
     f AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY ip_c ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS fresh FROM t),
     s AS (SELECT *, sum(fresh) OVER (PARTITION BY ip_c ORDER BY ms) AS session FROM f)
SELECT ip_c, min(ms) AS session_start_ms, max(ms) AS session_end_ms, count(*)::BIGINT AS connections,
       count(DISTINCT ip_s)::BIGINT AS servers, sum(unique_bytes_c)::BIGINT AS total_upload,
       sum(unique_bytes_s)::BIGINT AS total_download
FROM s GROUP BY ip_c, session
"""

PEAK_SERVER_CONNECTIONS_SQL = """
WITH t AS (SELECT ip_s, first_time_abs AS a, first_time_abs + completion_time AS b FROM tcp_flows
           WHERE isfinite(first_time_abs) AND first_time_abs >= -62135596800000 AND first_time_abs < 253402300800000
             AND isfinite(completion_time) AND completion_time >= 0),
     m AS (SELECT x.ip_s, x.a, count(*) AS n FROM (SELECT DISTINCT ip_s, a FROM t) x
           JOIN t y ON x.ip_s = y.ip_s AND y.a <= x.a AND x.a <= y.b GROUP BY ALL),
     c AS (SELECT ip_s, count(*)::BIGINT AS connections FROM t GROUP BY ip_s)
SELECT ip_s, connections, n::BIGINT AS peak, floor(a)::BIGINT AS peak_at_ms
FROM m JOIN c USING (ip_s) QUALIFY row_number() OVER (PARTITION BY ip_s ORDER BY n DESC, a) = 1
"""

FLOW_LOG_DAILY_USAGE_SQL = """
WITH f AS (SELECT string_split(line, ' ') AS f FROM flow_lines WHERE line <> ''),
     t AS (SELECT f[1] AS ip_c, f[7] AS up, f[51] AS down, TRY_CAST(string_split(f[98], '.')[1] AS BIGINT) AS ms
           FROM f WHERE len(f) = 113 AND regexp_full_match(f[98], '[0-9]+([.][0-9]+)?'))
SELECT ip_c, DATE '1970-01-01' + (ms // 86400000)::INTEGER AS day, count(*)::BIGINT AS connections,
       sum(TRY_CAST(up AS BIGINT))::BIGINT AS total_upload, sum(TRY_CAST(down AS BIGINT))::BIGINT AS total_download
FROM t
WHERE ip_c NOT IN ('', '-') AND ms < 253402300800000
  AND (up = '-' OR (regexp_full_match(up, '[0-9]+') AND TRY_CAST(up AS BIGINT) IS NOT NULL))
  AND (down = '-' OR (regexp_full_match(down, '[0-9]+') AND TRY_CAST(down AS BIGINT) IS NOT NULL))
GROUP BY 1, 2
"""
