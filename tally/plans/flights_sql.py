"""DuckDB reference SQL for the flight jobs (views ``flights``, ``flight_lines``)."""

from tally.sources.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS


def _share_sql(keys: str, where: str, late: str, source: str = "flights") -> str:
    return f"""
SELECT {keys}, delayed, flights, delayed / flights AS fraction
FROM (SELECT {keys}, (count(*) FILTER (WHERE {late}))::BIGINT AS delayed,
             count(*)::BIGINT AS flights
      FROM {source} WHERE {where} GROUP BY {keys})
"""


DELAY_FRACTION_SQL = _share_sql("year, month", "year IS NOT NULL", "arrtime - satime >= 15")
DELAY_FRACTION_STRICT_SQL = _share_sql("year, month", "year IS NOT NULL", "arrtime - satime > 15")
DELAY_FRACTION_ARRIVAL_DELAY_SQL = _share_sql("year, month", "year IS NOT NULL", "adelay >= 15")
DELAY_FRACTION_HOURLY_SQL = _share_sql(
    "year, month, day, hour",
    "year IS NOT NULL",
    "arrtime - satime >= 15",
    "(SELECT *, (sdtime // 100)::INTEGER AS hour FROM flights)",
)
DELAY_FRACTION_WEEKLY_SQL = """
WITH d AS (SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt FROM flights),
     w AS (SELECT isoyear(dt)::INTEGER AS week_year, week(dt)::INTEGER AS week, arrtime, satime
           FROM d WHERE dt IS NOT NULL)
SELECT week_year, week, delayed, flights, delayed / flights AS fraction
FROM (SELECT week_year, week, (count(*) FILTER (WHERE arrtime - satime >= 15))::BIGINT AS delayed,
             count(*)::BIGINT AS flights FROM w GROUP BY week_year, week)
"""

CARRIER_DELAY_FRACTION_SQL = _share_sql(
    "carrier, year, month", "carrier IS NOT NULL", "cdelay >= 15"
)
CARRIER_DELAY_FRACTION_STRICT_SQL = _share_sql(
    "carrier, year, month", "carrier IS NOT NULL", "cdelay > 15"
)
CARRIER_DELAY_FRACTION_DAILY_SQL = _share_sql(
    "carrier, year, month, day", "carrier IS NOT NULL", "cdelay >= 15"
)
AIRPORT_DELAY_FRACTION_SQL = _share_sql(
    "scode, year", "scode IS NOT NULL AND year IS NOT NULL", "ddelay >= 15"
)

ROUTE_DELAY_FRACTION_SQL = _share_sql(
    "scode, dcode, year",
    "scode IS NOT NULL AND dcode IS NOT NULL AND year IS NOT NULL",
    "adelay >= 15",
)

BUSIEST_AIRPORTS_SQL = """
WITH o AS (SELECT scode AS code, count(year) AS total_outbound FROM flights
           WHERE scode IS NOT NULL GROUP BY scode),
     i AS (SELECT dcode AS code, count(year) AS total_inbound FROM flights
           WHERE dcode IS NOT NULL GROUP BY dcode)
SELECT code, total_outbound::BIGINT AS total_outbound, total_inbound::BIGINT AS total_inbound,
       (total_outbound + total_inbound)::BIGINT AS total
FROM o JOIN i USING (code) ORDER BY total DESC, code LIMIT 20
"""

BUSIEST_AIRPORTS_ALL_SQL = """
WITH o AS (SELECT scode AS code, count(year) AS total_outbound FROM flights
           WHERE scode IS NOT NULL GROUP BY scode),
     i AS (SELECT dcode AS code, count(year) AS total_inbound FROM flights
           WHERE dcode IS NOT NULL GROUP BY dcode)
SELECT code, coalesce(total_outbound, 0)::BIGINT AS total_outbound,
       coalesce(total_inbound, 0)::BIGINT AS total_inbound,
       (coalesce(total_outbound, 0) + coalesce(total_inbound, 0))::BIGINT AS total
FROM o FULL OUTER JOIN i USING (code) ORDER BY total DESC, code LIMIT 20
"""


def _volume_sql(stat: str) -> str:
    return f"""
SELECT carrier, {stat}(lv)::DOUBLE AS log_volume
FROM (SELECT carrier, year, log10(count(*)) AS lv FROM flights WHERE year IS NOT NULL
      GROUP BY carrier, year)
GROUP BY carrier ORDER BY log_volume DESC, carrier NULLS FIRST
"""


CARRIER_VOLUME_SQL = _volume_sql("avg")
CARRIER_VOLUME_MEDIAN_SQL = _volume_sql("median")

ROUTE_FREQUENCY_SQL = """
SELECT scode, dcode, count(scode)::BIGINT AS flights FROM flights GROUP BY scode, dcode
"""

ROUTE_FREQUENCY_UNDIRECTED_SQL = """
SELECT least(scode, dcode) AS airport_a, greatest(scode, dcode) AS airport_b,
       count(*)::BIGINT AS flights
FROM flights WHERE scode IS NOT NULL AND dcode IS NOT NULL AND scode <> dcode GROUP BY 1, 2
"""

ROUTE_FREQUENCY_LINES_SQL = """
SELECT coalesce(scode, '') || chr(9) || coalesce(dcode, '') || chr(9)
       || CAST(count(scode) AS VARCHAR) AS line
FROM flights GROUP BY scode, dcode
"""

TOP_ROUTES_SQL = """
SELECT (row_number() OVER (ORDER BY flights DESC, scode, dcode))::INTEGER AS rank,
       scode, dcode, flights
FROM (SELECT scode, dcode, count(*)::BIGINT AS flights FROM flights
      WHERE scode IS NOT NULL AND dcode IS NOT NULL GROUP BY scode, dcode)
ORDER BY rank LIMIT 20
"""

CARRIER_CANCELLATION_RATE_SQL = """
SELECT carrier, year, flights, cancelled, diverted, cancelled / flights AS rate
FROM (SELECT carrier, year, count(*)::BIGINT AS flights,
             (count(*) FILTER (WHERE cancel = '1'))::BIGINT AS cancelled,
             (count(*) FILTER (WHERE diverted = 1))::BIGINT AS diverted
      FROM flights WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year)
"""

DELAY_CAUSE_TOTALS_SQL = """
SELECT carrier, year, count(cdelay)::BIGINT AS reported,
       sum(cdelay)::BIGINT AS carrier_minutes, sum(wdelay)::BIGINT AS weather_minutes,
       sum(ndelay)::BIGINT AS airspace_minutes, sum(sdelay)::BIGINT AS security_minutes,
       sum(latedelay)::BIGINT AS late_aircraft_minutes
FROM flights WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year
"""

TAIL_NUMBER_USAGE_SQL = """
SELECT tn, count(*)::BIGINT AS flights, sum(dist)::BIGINT AS miles,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                      THEN (year, month, day) END)::BIGINT AS days
FROM flights WHERE tn IS NOT NULL AND cancel IS DISTINCT FROM '1' GROUP BY tn
"""

CARRIER_DELAY_ROLLUP_SQL = """
SELECT carrier, coalesce(year, -1)::INTEGER AS year, coalesce(month, -1)::INTEGER AS month,
       coalesce(day, -1)::INTEGER AS day, count(*)::BIGINT AS flights,
       (count(*) FILTER (WHERE adelay >= 15))::BIGINT AS delayed,
       sum(adelay)::BIGINT AS delay_minutes
FROM flights
WHERE carrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY GROUPING SETS ((carrier, year, month, day), (carrier, year, month), (carrier, year), (carrier))
"""

_ALL_COLUMNS = ", ".join(FLIGHT_COLUMNS)

FLIGHT_RECORD_DEDUP_SQL = f"""
WITH g AS (SELECT year, month, count(*) AS copies FROM flights GROUP BY {_ALL_COLUMNS})
SELECT year, month, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS dropped
FROM g WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""


def _field_sql(i: int, name: str, type_name: str) -> str:
    f = f"f[{i + 1}]"
    if type_name == "int":
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END AS {name}"
    return f"nullif({f}, '') AS {name}"


LOAD_FLIGHT_RECORDS_SQL = f"""
SELECT line_id, {", ".join(_field_sql(i, n, t) for i, (n, t) in enumerate(FLIGHT_FIELDS))}
FROM (SELECT line_id, string_split(line, ',') AS f FROM flight_lines WHERE line <> '')
"""

_INT_OK = " AND ".join(
    f"(f[{i + 1}] IN ('NA', '') OR (regexp_full_match(f[{i + 1}], '-?[0-9]+') "
    f"AND TRY_CAST(f[{i + 1}] AS INTEGER) IS NOT NULL))"
    for i, (_, t) in enumerate(FLIGHT_FIELDS)
    if t == "int"
)

VALIDATE_FLIGHT_RECORDS_SQL = f"""
WITH s AS (SELECT line_id, string_split(line, ',') AS f FROM flight_lines WHERE line <> ''),
     r AS (SELECT line_id, CASE WHEN len(f) <> 29 THEN 'field_count'
                                WHEN NOT ({_INT_OK}) THEN 'bad_number' END AS reason FROM s)
SELECT line_id, reason IS NULL AS valid, reason FROM r
"""

MISSED_CONNECTIONS_SQL = """
WITH t AS (SELECT *, sdtime // 100 * 60 + sdtime % 100 AS l, satime // 100 * 60 + satime % 100 AS a FROM flights
           WHERE sdtime BETWEEN 0 AND 2359 AND sdtime % 100 < 60 AND satime BETWEEN 0 AND 2359 AND satime % 100 < 60)
SELECT f.dcode AS airport, f.year, count(*)::BIGINT AS connections,
       count(*) FILTER (f.adelay > s.l - f.a + s.ddelay)::BIGINT AS missed,
       count(*) FILTER (f.adelay > s.l - f.a + s.ddelay) / count(*) AS fraction
FROM t f JOIN t s ON f.year = s.year AND f.month = s.month AND f.day = s.day AND f.dcode = s.scode
WHERE s.dcode <> f.scode AND f.satime > f.sdtime AND s.l - f.a BETWEEN 30 AND 180
  AND f.adelay IS NOT NULL AND s.ddelay IS NOT NULL
GROUP BY 1, 2
"""
