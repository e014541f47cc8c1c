import pytest

from tally.plans import flights
from tally.sources.schemas import FLIGHT_FIELDS
from tests.conftest import rows

DDL = ", ".join(f"{n} {t}" for n, t in FLIGHT_FIELDS)


def flight(**kw):
    base = {n: None for n, _ in FLIGHT_FIELDS}
    base.update(year=2008, month=1, day=3, dow=4, carrier="WN", cancel="0", cancelcode="",
                diverted=0, dist=500, sdtime=750, satime=900, fn=1)
    base.update(kw)
    return tuple(base[n] for n, _ in FLIGHT_FIELDS)


# Made-up flights: an origin-only airport (ORG), a destination-only one (DST), both
# directions of a route, arrivals across an hour and across midnight, a delay of exactly 15,
# NULL delays, and three uneven years for one carrier.
ROWS = [
    flight(scode="AAA", dcode="BBB", arrtime=804, satime=750, adelay=14, cdelay=None),
    flight(scode="BBB", dcode="AAA", arrtime=915, satime=900, adelay=15, cdelay=15),
    flight(scode="AAA", dcode="BBB", arrtime=17, satime=2340, adelay=37, cdelay=20),
    flight(scode="ORG", dcode="AAA", arrtime=None, satime=900, adelay=None, cancel="1"),
    flight(scode="AAA", dcode="DST", arrtime=930, satime=900, adelay=30, cdelay=16),
    flight(year=2006, scode="AAA", dcode="BBB", adelay=0),
    flight(year=2007, scode="AAA", dcode="BBB", adelay=0),
    flight(year=2007, scode="BBB", dcode="AAA", adelay=0),
    flight(year=None, scode="AAA", dcode="BBB"),
]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_busiest_airports_inner_and_all(df):
    inner = {r[0]: r[1:] for r in rows(flights.busiest_airports(df))}
    assert set(inner) == {"AAA", "BBB"}
    assert inner["AAA"] == (5, 3, 8)
    every = {r[0]: r[1:] for r in rows(flights.busiest_airports(df, all_airports=True))}
    assert every["ORG"] == (1, 0, 1) and every["DST"] == (0, 1, 1)


def test_clock_delay_quirk_and_thresholds(df):
    month = {(r[0], r[1]): r[2:] for r in rows(flights.delay_fraction(df))}
    # 804 - 750 = 54 counts as late; the midnight wrap gives a negative difference.
    assert month[(2008, 1)][:2] == (3, 5)
    strict = {(r[0], r[1]): r[2] for r in rows(flights.delay_fraction(df, strict=True))}
    assert strict[(2008, 1)] == 2
    minutes = {(r[0], r[1]): r[2] for r in rows(flights.delay_fraction(df, delay="adelay"))}
    assert minutes[(2008, 1)] == 3


def test_carrier_delay_counts_carrier_minutes(df):
    got = {(r[0], r[1], r[2]): r[3:5] for r in rows(flights.carrier_delay_fraction(df))}
    assert got[("WN", 2008, 1)] == (3, 5)
    strict = {(r[0], r[1], r[2]): r[3] for r in rows(flights.carrier_delay_fraction(df, strict=True))}
    assert strict[("WN", 2008, 1)] == 2
    ordered = flights.carrier_delay_fraction(df).collect()
    keys = [(r["year"], r["month"], r["fraction"], r["carrier"]) for r in ordered]
    assert keys == sorted(keys, key=lambda k: tuple((v is not None, v) for v in k))


def test_carrier_volume_mean_and_median(spark):
    data = [flight(year=2005)] * 10 + [flight(year=2006)] * 1000 + [flight(year=2007)] * 100
    df = spark.createDataFrame(data, DDL)
    assert rows(flights.carrier_volume(df)) == [("WN", pytest.approx(2.0))]
    assert rows(flights.carrier_volume(df, statistic="median")) == [("WN", pytest.approx(2.0))]


def test_routes_directed_and_undirected(df):
    directed = dict(((r[0], r[1]), r[2]) for r in rows(flights.route_frequency(df)))
    assert directed[("AAA", "BBB")] == 5 and directed[("BBB", "AAA")] == 2
    undirected = dict(((r[0], r[1]), r[2]) for r in rows(flights.route_frequency(df, directed=False)))
    assert undirected[("AAA", "BBB")] == 7


def test_weekly_uses_iso_week_year(spark):
    df = spark.createDataFrame(
        [flight(year=2008, month=12, day=29), flight(year=2008, month=2, day=30)], DDL
    )
    assert [r[:2] for r in rows(flights.delay_fraction(df, granularity="week"))] == [(2009, 1)]


def test_tail_numbers_skip_cancelled(spark):
    df = spark.createDataFrame(
        [flight(tn="N1"), flight(tn="N1"), flight(tn="N1", day=4), flight(tn="N1", cancel="1"),
         flight(tn=None)], DDL
    )
    assert rows(flights.tail_number_usage(df)) == [("N1", 3, 1500, 2)]


def test_delay_rollup_levels_sum(df):
    got = rows(flights.carrier_delay_rollup(df))
    total = [r for r in got if r[1:4] == (-1, -1, -1)]
    assert total == [("WN", -1, -1, -1, 8, 3, 96)]


def test_record_dedup_counts_copies(spark):
    df = spark.createDataFrame([flight(), flight(), flight(day=4), flight(year=None)], DDL)
    assert rows(flights.flight_record_dedup(df)) == [(2008, 1, 3, 2, 1)]


@pytest.mark.parametrize("granularity,width", [("year", 1), ("month", 2), ("day", 3), ("hour", 4), ("week", 2)])
def test_delay_fraction_granularities_partition_the_rows(df, granularity, width):
    got = flights.delay_fraction(df, granularity=granularity).collect()
    assert all(len(r) == width + 3 for r in got)
    dated = 8
    assert sum(r["flights"] for r in got) == dated


@pytest.mark.parametrize("granularity", ["year", "week", "hour"])
def test_carrier_delay_fraction_other_granularities(df, granularity):
    got = flights.carrier_delay_fraction(df, granularity=granularity).collect()
    assert sum(r["flights"] for r in got) == 8
