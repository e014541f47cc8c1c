"""Journeys and delay chains of days worked out by hand."""

from tally.plans.journeys import aircraft_delay_chains, earliest_arrivals
from tests.conftest import rows

SCHEDULE = "year int, month int, day int, sdtime int, satime int, scode string, dcode string"
FLOWN = SCHEDULE + ", tn string, carrier string, fn int, ddelay int, adelay int"


def test_earliest_arrivals(spark):
    day = [
        (800, 900, "A", "B"), (930, 1000, "B", "C"), (929, 940, "B", "D"),  # one minute short for D
        (810, 1200, "A", "C"), (1100, 1159, "C", "D"), (1015, 1159, "A", "D"),  # two ways to D at 1159
        (1100, 2359, "A", "E"), (1000, 900, "A", "E"), (1075, 1100, "A", "E"), (None, 1000, "A", "E"),
        (1300, 1400, "D", "A"), (1000, 1100, "X", "Y"),
    ]
    flights = [(2005, 1, 1, *f) for f in day] + [(2005, 1, 2, 950, 1000, "B", "C"), (2005, 1, 2, 700, 800, "A", "B")]
    df = spark.createDataFrame(flights, SCHEDULE)
    assert rows(earliest_arrivals(df)) == [
        (2005, 1, 1, "B", 900, 1), (2005, 1, 1, "C", 1000, 2), (2005, 1, 1, "D", 1159, 1), (2005, 1, 1, "E", 2359, 1),
        (2005, 1, 2, "B", 800, 1), (2005, 1, 2, "C", 1000, 2),
    ]
    assert rows(earliest_arrivals(df, "X")) == [(2005, 1, 1, "Y", 1100, 1)]
    assert rows(earliest_arrivals(df, "C", change=0), "airport", "arrival", "flights") == [("A", 1400, 2), ("D", 1159, 1)]
    assert earliest_arrivals(df.limit(0)).count() == 0


def test_aircraft_delay_chains(spark):
    def flown(tn, *day):
        return [(2005, 1, 1, at, at + 50, a, b, tn, "XX", 1, dd, ad) for at, a, b, dd, ad in day]

    flights = (
        # Late into B, holds up two flights; the third leaves on time, so a new chain starts there.
        flown("N1", (800, "A", "B", 0, 15), (900, "B", "C", 20, 30), (1000, "C", "D", 15, 40), (1100, "D", "E", 14, 20), (1200, "E", "F", 99, 0), (1300, "F", "G", 50, 0))
        + flown("N2", (800, "A", "B", 40, 50)) * 2
        + flown("N3", (800, "A", "B", 40, None), (900, "B", "C", 40, 50))
        + flown(None, (800, "Z", "B", 40, 50))
    )
    got = rows(aircraft_delay_chains(spark.createDataFrame(flights, FLOWN)))
    assert got == [("A", 2005, 2, 2, 35, 2), ("B", 2005, 1, 0, 0, 0), ("D", 2005, 1, 1, 99, 1)]
