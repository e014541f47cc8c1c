"""Flight jobs over scheduled-flight records (29 columns, one row per flight).

Clock columns (``dtime``, ``sdtime``, ``arrtime``, ``satime``) are local times
packed as ``hhmm`` integers, not durations. The delay-fraction jobs count a
NULL delay as "not delayed" while keeping the flight in the denominator, and
count rows, so repeated records count each time. Every job is one scan and
one (or two tiny) aggregations; the hub airport that holds a large share of
departures is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.render import delimited
from tally.functions.timefields import clock_minutes
from tally.operators.ranking import top_n
from tally.sources.records import flight_line_checks, parse_flight_lines
from tally.sources.schemas import FLIGHT_COLUMNS
from tally.sources.tables import load

DELAY_THRESHOLD = 15


def _rows() -> Column:
    return F.count(F.lit(1))


def _share(delayed: Column) -> list[Column]:
    return [
        F.count(F.when(delayed, F.lit(1))).alias("delayed"),
        _rows().alias("flights"),
    ]


def _with_fraction(df: DataFrame) -> DataFrame:
    return df.withColumn("fraction", F.col("delayed").cast("double") / F.col("flights"))


def _late(delay: Column, threshold: int, strict: bool) -> Column:
    return delay > threshold if strict else delay >= threshold


def flight_date(flights: DataFrame) -> Column:
    """The flight's calendar date, NULL when the parts are NULL or not a real date."""
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    return F.try_to_date(text, "yyyy-MM-dd")


def busiest_airports(
    flights: DataFrame, n: int = 20, all_airports: bool = False
) -> DataFrame:
    """``(code, total_outbound, total_inbound, total)``: top ``n`` airports by
    departures plus arrivals (rows with a non-NULL year), ties by code.

    By default only airports seen both as origin and as destination are kept;
    ``all_airports`` keeps every airport, a missing role counting 0. Both roles
    come from a single scan and a single aggregation.
    """
    roles = flights.select(
        "year",
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("out"), F.col("scode").alias("code")),
                F.struct(F.lit(False).alias("out"), F.col("dcode").alias("code")),
            )
        ),
    ).where(F.col("code").isNotNull())
    dated = F.col("year").isNotNull()
    totals = roles.groupBy("code").agg(
        F.count(F.when(F.col("out") & dated, F.lit(1))).alias("total_outbound"),
        F.count(F.when(~F.col("out") & dated, F.lit(1))).alias("total_inbound"),
        F.bool_or("out").alias("as_origin"),
        F.bool_or(~F.col("out")).alias("as_destination"),
    )
    if not all_airports:
        totals = totals.where(F.col("as_origin") & F.col("as_destination"))
    totals = totals.withColumn("total", F.col("total_outbound") + F.col("total_inbound"))
    top = top_n(totals, n, [F.col("total").desc(), F.col("code").asc()])
    return top.select("code", "total_outbound", "total_inbound", "total")


def carrier_volume(flights: DataFrame, statistic: str = "mean") -> DataFrame:
    """``(carrier, log_volume)``: per carrier, the mean (or ``statistic='median'``)
    over its years of ``log10(flights that year)``, highest first."""
    yearly = (
        flights.where(F.col("year").isNotNull())
        .groupBy("carrier", "year")
        .agg(F.log10(_rows()).alias("lv"))
    )
    if statistic == "mean":
        agg = F.avg("lv")
    elif statistic == "median":
        agg = F.median("lv")
    else:
        raise ValueError(f"unknown statistic {statistic!r}")
    per = yearly.groupBy("carrier").agg(agg.cast("double").alias("log_volume"))
    return per.orderBy(F.col("log_volume").desc(), F.col("carrier").asc_nulls_first())


GRANULARITIES = ("hour", "day", "week", "month", "year")


def _period(flights: DataFrame, granularity: str) -> tuple[DataFrame, list[Column]]:
    """Rows that have a period and the period's key columns.

    ``year``, ``month`` and ``day`` group by the date parts (rows need a year);
    ``hour`` adds ``sdtime div 100``, the scheduled departure hour; ``week`` is the
    ISO ``(week_year, week)`` of the flight date, leaving out invalid dates.
    """
    if granularity == "week":
        dated = flights.withColumn("_date", flight_date(flights)).where(F.col("_date").isNotNull())
        keys = [
            F.expr("extract(YEAROFWEEK FROM _date)").cast("int").alias("week_year"),
            F.weekofyear("_date").alias("week"),
        ]
        return dated, keys
    parts = {"year": 1, "month": 2, "day": 3, "hour": 3}
    if granularity not in parts:
        raise ValueError(f"unknown granularity {granularity!r}; use one of {GRANULARITIES}")
    keys = [F.col(c) for c in ("year", "month", "day")[: parts[granularity]]]
    if granularity == "hour":
        keys.append(F.expr("sdtime div 100").cast("int").alias("hour"))
    return flights.where(F.col("year").isNotNull()), keys


def delay_fraction(
    flights: DataFrame,
    threshold: int = DELAY_THRESHOLD,
    granularity: str = "month",
    delay: str = "clock",
    strict: bool = False,
) -> DataFrame:
    """Share of flights that were late, per period.

    ``delay='clock'`` takes ``arrtime - satime`` as plain ``hhmm`` integers (so
    ``804 - 750 = 54`` for a 14-minute delay, and wraps past midnight are
    negative); ``delay='adelay'`` takes the recorded minutes late, the better
    measure. A flight is late at ``>= threshold``, or ``> threshold`` if ``strict``.

    ``granularity`` is ``month`` -> ``(year, month)`` (the default), ``year``,
    ``day`` -> ``(year, month, day)``, ``hour`` -> ``(year, month, day, hour)``
    with ``hour = sdtime div 100``, or ``week`` -> ISO ``(week_year, week)`` of the
    flight date (invalid dates left out).
    """
    if delay == "clock":
        d = F.col("arrtime") - F.col("satime")
    elif delay == "adelay":
        d = F.col("adelay")
    else:
        raise ValueError(f"unknown delay {delay!r}")
    base, keys = _period(flights, granularity)
    return _with_fraction(base.groupBy(*keys).agg(*_share(_late(d, threshold, strict))))


def carrier_delay_fraction(
    flights: DataFrame,
    threshold: int = DELAY_THRESHOLD,
    strict: bool = False,
    granularity: str = "month",
) -> DataFrame:
    """``(carrier, <period>, delayed, flights, fraction)``: share of flights with at
    least ``threshold`` minutes of carrier-caused delay (``cdelay``), sorted by
    the period, fraction, then carrier.

    ``granularity`` is as for :func:`delay_fraction`, except that ``month`` and
    ``day`` keep rows whose date parts are NULL as groups of their own.
    """
    late = _late(F.col("cdelay"), threshold, strict)
    named = flights.where(F.col("carrier").isNotNull())
    if granularity in ("month", "day"):
        keys = [F.col(c) for c in ("year", "month", "day")[: 2 if granularity == "month" else 3]]
        base = named
    else:
        base, keys = _period(named, granularity)
    per = _with_fraction(base.groupBy("carrier", *keys).agg(*_share(late)))
    period = [k for k in per.columns if k not in ("carrier", "delayed", "flights", "fraction")]
    return per.orderBy(*period, "fraction", "carrier")


def route_frequency(flights: DataFrame, directed: bool = True) -> DataFrame:
    """Flights per route.

    Directed (default): ``(scode, dcode, flights)`` counting non-NULL ``scode``,
    NULL codes forming groups of their own. Undirected: ``(airport_a, airport_b,
    flights)`` over distinct non-NULL codes, ``airport_a < airport_b``.
    """
    if directed:
        return flights.groupBy("scode", "dcode").agg(F.count("scode").alias("flights"))
    pairs = flights.where(
        F.col("scode").isNotNull() & F.col("dcode").isNotNull() & (F.col("scode") != F.col("dcode"))
    ).select(
        F.least("scode", "dcode").alias("airport_a"), F.greatest("scode", "dcode").alias("airport_b")
    )
    return pairs.groupBy("airport_a", "airport_b").agg(_rows().alias("flights"))


def route_frequency_lines(flights: DataFrame) -> DataFrame:
    """``(line)``: ``scode<TAB>dcode<TAB>flights``, NULL codes as empty fields."""
    return route_frequency(flights).select(delimited(["scode", "dcode", "flights"]).alias("line"))


def top_routes(flights: DataFrame, n: int = 20) -> DataFrame:
    """``(rank, scode, dcode, flights)``: the busiest directed routes."""
    both = flights.where(F.col("scode").isNotNull() & F.col("dcode").isNotNull())
    counts = both.groupBy("scode", "dcode").agg(_rows().alias("flights"))
    order = [F.col("flights").desc(), F.col("scode").asc(), F.col("dcode").asc()]
    return top_n(counts, n, order, "rank").select("rank", "scode", "dcode", "flights")


def airport_delay_fraction(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """``(scode, year, delayed, flights, fraction)``: departures at least
    ``threshold`` minutes late (``ddelay``) per origin and year."""
    base = flights.where(F.col("scode").isNotNull() & F.col("year").isNotNull())
    per = base.groupBy("scode", "year").agg(*_share(F.col("ddelay") >= threshold))
    return _with_fraction(per)


def route_delay_fraction(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """``(scode, dcode, year, delayed, flights, fraction)``: per directed route and
    year, the share of flights at least ``threshold`` minutes late by ``adelay``
    (NULL delays stay in the denominator)."""
    base = flights.where(
        F.col("scode").isNotNull() & F.col("dcode").isNotNull() & F.col("year").isNotNull()
    )
    per = base.groupBy("scode", "dcode", "year").agg(*_share(F.col("adelay") >= threshold))
    return _with_fraction(per)


def carrier_cancellation_rate(flights: DataFrame) -> DataFrame:
    """``(carrier, year, flights, cancelled, diverted, rate)``."""
    base = flights.where(F.col("carrier").isNotNull() & F.col("year").isNotNull())
    per = base.groupBy("carrier", "year").agg(
        _rows().alias("flights"),
        F.count(F.when(F.col("cancel") == "1", F.lit(1))).alias("cancelled"),
        F.count(F.when(F.col("diverted") == 1, F.lit(1))).alias("diverted"),
    )
    return per.withColumn("rate", F.col("cancelled").cast("double") / F.col("flights"))


CAUSE_COLUMNS = [
    ("cdelay", "carrier_minutes"),
    ("wdelay", "weather_minutes"),
    ("ndelay", "airspace_minutes"),
    ("sdelay", "security_minutes"),
    ("latedelay", "late_aircraft_minutes"),
]


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """``(carrier, year, reported, <cause>_minutes...)``: delay minutes by cause."""
    base = flights.where(F.col("carrier").isNotNull() & F.col("year").isNotNull())
    return base.groupBy("carrier", "year").agg(
        F.count("cdelay").alias("reported"),
        *[F.sum(c).cast("bigint").alias(name) for c, name in CAUSE_COLUMNS],
    )


def tail_number_usage(flights: DataFrame) -> DataFrame:
    """``(tn, flights, miles, days)`` per aircraft, cancelled flights left out."""
    flown = flights.where(F.col("tn").isNotNull() & ~F.col("cancel").eqNullSafe("1"))
    return flown.groupBy("tn").agg(
        _rows().alias("flights"),
        F.sum("dist").cast("bigint").alias("miles"),
        F.count_distinct("year", "month", "day").alias("days"),
    )


DAY_LEVELS = ["year", "month", "day"]


def carrier_delay_rollup(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """``(carrier, year, month, day, flights, delayed, delay_minutes)`` per carrier
    at day, month, year and all-time levels; rolled-up fields read ``-1``."""
    base = flights.where(
        F.col("carrier").isNotNull() & F.col("year").isNotNull()
        & F.col("month").isNotNull() & F.col("day").isNotNull()
    )
    sets = [["carrier", *DAY_LEVELS[:k]] for k in range(len(DAY_LEVELS), -1, -1)]
    rolled = base.groupingSets(sets, "carrier", *DAY_LEVELS).agg(
        _rows().alias("flights"),
        F.count(F.when(F.col("adelay") >= threshold, F.lit(1))).alias("delayed"),
        F.sum("adelay").cast("bigint").alias("delay_minutes"),
        *[F.grouping(c).alias(f"g_{c}") for c in DAY_LEVELS],
    )
    return rolled.select(
        "carrier",
        *[
            F.when(F.col(f"g_{c}") == 1, F.lit(-1)).otherwise(F.col(c)).cast("int").alias(c)
            for c in DAY_LEVELS
        ],
        "flights",
        "delayed",
        "delay_minutes",
    )


def approx_delay_percentiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(carrier, year, p50, p90)`` of arrival delay from bounded quantile summaries."""
    base = flights.where(
        F.col("carrier").isNotNull() & F.col("year").isNotNull() & F.col("adelay").isNotNull()
    )
    q = base.groupBy("carrier", "year").agg(
        F.percentile_approx("adelay", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "carrier", "year", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def distinct_flights(flights: DataFrame) -> DataFrame:
    """``(29 columns..., copies)``: each distinct record once with its number of copies."""
    return flights.groupBy(*FLIGHT_COLUMNS).agg(_rows().alias("copies"))


def flight_record_dedup(flights: DataFrame) -> DataFrame:
    """``(year, month, rows, distinct_rows, dropped)``: copies removed per month.

    One shuffle on the whole record finds the distinct rows (hash-spread, so a
    hot month never lands on one task); the monthly counts are a tiny second
    aggregation.
    """
    groups = distinct_flights(flights.select(*FLIGHT_COLUMNS)).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    per = groups.groupBy("year", "month").agg(
        F.sum("copies").alias("rows"), _rows().alias("distinct_rows")
    )
    return per.withColumn("dropped", F.col("rows") - F.col("distinct_rows"))


def load_flight_records(lines: DataFrame) -> DataFrame:
    """``(line_id, 29 typed columns)`` from raw comma-separated lines."""
    return parse_flight_lines(lines)


def validate_flight_records(lines: DataFrame) -> DataFrame:
    """``(line_id, valid, reason)`` for each non-empty raw flight line."""
    return flight_line_checks(lines).select("line_id", "valid", "reason")


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """``(airport, year, connections, missed, fraction)``: planned changes of plane within a
    day, and those missed because the first flight came too late.

    A change leaves ``shortest`` to ``longest`` minutes and doesn't lead back. Flights
    alike in times, delay and other airport are counted before the join, so it
    meets each kind of flight once a day.
    """

    leaves, arrives = clock_minutes(F.col("sdtime")), clock_minutes(F.col("satime"))
    day = ["year", "month", "day"]
    timed = flights.select(
        *day, "scode", "dcode", "adelay", "ddelay", leaves.alias("leaves"), arrives.alias("arrives")
    ).where(F.col("leaves").isNotNull() & F.col("arrives").isNotNull())
    first = (
        timed.where(F.col("adelay").isNotNull() & (F.col("arrives") > F.col("leaves")))
        .groupBy(*day, F.col("dcode").alias("airport"), F.col("scode").alias("origin"), "arrives", "adelay")
        .agg(_rows().alias("n_first"))
    )
    second = (
        timed.where(F.col("ddelay").isNotNull())
        .groupBy(*day, F.col("scode").alias("airport"), F.col("dcode").alias("target"), "leaves", "ddelay")
        .agg(_rows().alias("n_second"))
    )
    layover, pairs = F.col("leaves") - F.col("arrives"), F.col("n_first") * F.col("n_second")
    late = F.col("adelay") > layover + F.col("ddelay")
    changes = first.join(second, [*day, "airport"]).where(
        layover.between(shortest, longest) & (F.col("origin") != F.col("target"))
    )
    sums = changes.groupBy("airport", "year").agg(
        F.sum(pairs).alias("connections"), F.sum(F.when(late, pairs).otherwise(0)).alias("missed")
    )
    return sums.withColumn("fraction", F.col("missed") / F.col("connections"))


# ---------------------------------------------------------------- table entry points


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "flights")


def _flight_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "flight_lines").select("line_id", "line")


def busiest_airports_from(spark, root):
    return busiest_airports(_flights(spark, root))


def busiest_airports_all_from(spark, root):
    return busiest_airports(_flights(spark, root), all_airports=True)


def carrier_volume_from(spark, root):
    return carrier_volume(_flights(spark, root))


def carrier_volume_median_from(spark, root):
    return carrier_volume(_flights(spark, root), statistic="median")


def delay_fraction_from(spark, root):
    return delay_fraction(_flights(spark, root))


def delay_fraction_weekly_from(spark, root):
    return delay_fraction(_flights(spark, root), granularity="week")


def delay_fraction_hourly_from(spark, root):
    return delay_fraction(_flights(spark, root), granularity="hour")


def delay_fraction_arrival_delay_from(spark, root):
    return delay_fraction(_flights(spark, root), delay="adelay")


def delay_fraction_strict_from(spark, root):
    return delay_fraction(_flights(spark, root), strict=True)


def carrier_delay_fraction_from(spark, root):
    return carrier_delay_fraction(_flights(spark, root))


def carrier_delay_fraction_strict_from(spark, root):
    return carrier_delay_fraction(_flights(spark, root), strict=True)


def carrier_delay_fraction_daily_from(spark, root):
    return carrier_delay_fraction(_flights(spark, root), granularity="day")


def route_frequency_from(spark, root):
    return route_frequency(_flights(spark, root))


def route_frequency_undirected_from(spark, root):
    return route_frequency(_flights(spark, root), directed=False)


def route_frequency_delimited_lines_from(spark, root):
    return route_frequency_lines(_flights(spark, root))


def top_routes_from(spark, root):
    return top_routes(_flights(spark, root))


def airport_delay_fraction_from(spark, root):
    return airport_delay_fraction(_flights(spark, root))


def route_delay_fraction_from(spark, root):
    return route_delay_fraction(_flights(spark, root))


def carrier_cancellation_rate_from(spark, root):
    return carrier_cancellation_rate(_flights(spark, root))


def delay_cause_totals_from(spark, root):
    return delay_cause_totals(_flights(spark, root))


def tail_number_usage_from(spark, root):
    return tail_number_usage(_flights(spark, root))


def carrier_delay_rollup_from(spark, root):
    return carrier_delay_rollup(_flights(spark, root))


def approx_delay_percentiles_from(spark, root):
    return approx_delay_percentiles(_flights(spark, root))


def flight_record_dedup_from(spark, root):
    return flight_record_dedup(_flights(spark, root))


def load_flight_records_from(spark, root):
    return load_flight_records(_flight_lines(spark, root))


def validate_flight_records_from(spark, root):
    return validate_flight_records(_flight_lines(spark, root))


def missed_connections_from(spark, root):
    return missed_connections(_flights(spark, root))
