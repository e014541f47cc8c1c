"""DuckDB reference SQL for the jobs that follow travellers and aircraft (view ``flights``)."""

# Walks every journey, flight by flight, without the job's rule that an earlier arrival is always better.
EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE origin AS (
    SELECT scode FROM flights WHERE scode IS NOT NULL GROUP BY scode ORDER BY count(*) DESC, scode LIMIT 1
), legs AS (
    SELECT DISTINCT year, month, day, scode, dcode, sdtime, satime,
           sdtime // 100 * 60 + sdtime % 100 AS leaves, satime // 100 * 60 + satime % 100 AS arrives
    FROM flights
    WHERE sdtime BETWEEN 0 AND 2359 AND satime BETWEEN 0 AND 2359 AND sdtime % 100 < 60 AND satime % 100 < 60
      AND satime > sdtime
), journeys AS (
    SELECT year, month, day, dcode AS airport, arrives, satime, 1 AS flights FROM legs SEMI JOIN origin USING (scode)
    UNION
    SELECT l.year, l.month, l.day, l.dcode, l.arrives, l.satime, j.flights + 1
    FROM journeys j JOIN legs l
      ON l.year = j.year AND l.month = j.month AND l.day = j.day AND l.scode = j.airport AND l.leaves >= j.arrives + 30
)
SELECT year, month, day, airport, min(satime) AS arrival, arg_min(flights, satime * 1000 + flights) AS flights
FROM journeys ANTI JOIN (SELECT scode AS airport FROM origin) USING (airport)
GROUP BY year, month, day, airport
"""

AIRCRAFT_DELAY_CHAINS_SQL = """
WITH f AS (
    SELECT DISTINCT tn, year, month, day, sdtime, satime, carrier, fn, scode, dcode, ddelay, adelay
    FROM flights WHERE tn IS NOT NULL AND ddelay IS NOT NULL AND adelay IS NOT NULL
), n AS (
    SELECT *, row_number() OVER w AS i, ddelay >= 15 AND coalesce(lag(adelay) OVER w >= 15, false) AS held_up
    FROM f
    WINDOW w AS (PARTITION BY tn, year, month, day
                 ORDER BY sdtime NULLS FIRST, satime NULLS FIRST, carrier, fn NULLS FIRST, scode, dcode, ddelay, adelay)
), starts AS (
    SELECT * FROM n WHERE adelay >= 15 AND NOT held_up
), chains AS (
    SELECT s.scode AS airport, s.year, s.tn, s.month, s.day, s.i, count(h.i) AS n, coalesce(sum(h.ddelay), 0) AS minutes
    FROM starts s LEFT JOIN n h
      ON h.tn = s.tn AND h.year = s.year AND h.month = s.month AND h.day = s.day AND h.i > s.i AND h.held_up
     AND NOT EXISTS (
        SELECT 1 FROM n b
        WHERE b.tn = s.tn AND b.year = s.year AND b.month = s.month AND b.day = s.day
          AND b.i > s.i AND b.i < h.i AND NOT b.held_up)
    GROUP BY ALL
)
SELECT airport, year, count(*) AS chains, sum(n)::BIGINT AS held_up, sum(minutes)::BIGINT AS held_up_minutes, max(n) AS longest
FROM chains GROUP BY airport, year
"""
