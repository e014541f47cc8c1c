"""Jobs that follow travellers and aircraft from flight to flight within a day."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.timefields import clock_minutes
from tally.operators.lineage import Rounds
from tally.plans.flights import DELAY_THRESHOLD
from tally.sources.tables import load

DAY = ["year", "month", "day"]
CHANGE_MINUTES = 30


def busiest_origin(flights: DataFrame) -> str | None:
    """The airport with the most departures, ties by code."""
    counts = flights.where(F.col("scode").isNotNull()).groupBy("scode").count()
    top = counts.orderBy(F.col("count").desc(), "scode").first()
    return top and top["scode"]


def earliest_arrivals(flights: DataFrame, origin: str | None = None, change: int = CHANGE_MINUTES) -> DataFrame:
    """``(year, month, day, airport, arrival, flights)``: when a traveller who starts at
    ``origin`` can first be at each other airport that day, and with how few flights.

    Only scheduled times count, and changing planes takes ``change`` minutes. Flights
    that arrive after midnight or lack a clock time are left out. ``origin`` is the
    busiest airport by default.

    Round k finds the earliest arrivals with at most k flights: it extends only the
    journeys that round k - 1 made earlier, so it ends after the longest useful
    journey. Days never meet, and a round keeps one row per day and airport.
    """
    rounds = Rounds(flights.sparkSession)
    leaves, arrives = clock_minutes(F.col("sdtime")), clock_minutes(F.col("satime"))
    legs = rounds.save(
        flights.select(*DAY, "scode", "dcode", leaves.alias("leaves"), arrives.alias("arrives"))
        .where(F.col("arrives") > F.col("leaves"))
        .groupBy(*DAY, "scode", "dcode", "leaves")
        .agg(F.min("arrives").alias("arrives"))
    )
    start = F.lit(busiest_origin(flights) if origin is None else origin)
    step, found = legs.where(F.col("scode") == start), None
    for taken in count(1):
        new = step.where(F.col("dcode") != start).groupBy(*DAY, F.col("dcode").alias("airport")).agg(F.min("arrives").alias("minute"))
        if found:
            known = found.select(*DAY, "airport", F.col("minute").alias("before"))
            sooner = F.col("before").isNull() | (F.col("minute") < F.col("before"))
            new = new.join(known, [*DAY, "airport"], "left").where(sooner).drop("before")
        new = rounds.save(new.withColumn("flights", F.lit(taken)))
        if found and new.isEmpty():
            break
        best = F.min(F.struct("minute", "flights")).alias("best")
        both = found.unionByName(new).groupBy(*DAY, "airport").agg(best) if found else None
        found = rounds.save(both.select(*DAY, "airport", "best.*")) if found else new
        at = new.select(*DAY, F.col("airport").alias("scode"), F.col("minute").alias("landed"))
        step = legs.join(at, [*DAY, "scode"]).where(F.col("leaves") >= F.col("landed") + change)
    clock = F.expr("minute div 60 * 100 + minute % 60").cast("int")
    return found.select(*DAY, "airport", clock.alias("arrival"), "flights")


def aircraft_delay_chains(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """``(airport, year, chains, held_up, held_up_minutes, longest)``: how delays travel with an aircraft.

    A flight is held up if it leaves ``threshold`` minutes late or more after the
    aircraft's flight before it, that day, arrived as late. A chain starts with a late
    arrival that wasn't held up itself and goes on as long as the next flight is;
    it counts for the airport where it started. Flights lacking the tail number or a
    delay are left out, repeated ones count once.

    Both windows and the chains share one partitioning, by aircraft and day.
    """
    plane = ["tn", *DAY]
    order = ["sdtime", "satime", "carrier", "fn", "scode", "dcode", "ddelay", "adelay"]
    known = flights.select(*plane, *order).dropna(subset=["tn", "ddelay", "adelay"]).repartition(*plane).distinct()
    day = Window.partitionBy(*plane).orderBy(*order)
    late = F.col("adelay") >= threshold
    held_up = F.coalesce((F.col("ddelay") >= threshold) & F.lag(late).over(day), F.lit(False))
    marked = known.withColumn("late", late).withColumn("held_up", held_up)
    # A held-up flight belongs to the last one before it that wasn't held up.
    chain = F.count(F.when(~F.col("held_up"), 1)).over(day.rowsBetween(Window.unboundedPreceding, 0))
    chains = (
        marked.withColumn("chain", chain)
        .where("late OR held_up")
        .groupBy(*plane, "chain")
        .agg(
            F.max(F.when(~F.col("held_up"), F.col("scode"))).alias("airport"),
            F.count(F.when(F.col("held_up"), 1)).alias("n"),
            F.coalesce(F.sum(F.when(F.col("held_up"), F.col("ddelay"))), F.lit(0)).alias("minutes"),
        )
    )
    return chains.groupBy("airport", "year").agg(
        F.count(F.lit(1)).alias("chains"),
        F.sum("n").alias("held_up"),
        F.sum("minutes").alias("held_up_minutes"),
        F.max("n").alias("longest"),
    )


def earliest_arrivals_from(spark: SparkSession, root: str) -> DataFrame:
    return earliest_arrivals(load(spark, root, "flights"))


def aircraft_delay_chains_from(spark: SparkSession, root: str) -> DataFrame:
    return aircraft_delay_chains(load(spark, root, "flights"))
