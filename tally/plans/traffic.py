"""When did a client's traffic change its level?"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.timefields import MS_PER_HOUR, hour_start
from tally.plans.flows import start_millis
from tally.sources.tables import load

CHANGE_COST = 1_000_000


def steady_levels(values: np.ndarray, repeats: np.ndarray, change_cost: int = CHANGE_COST) -> np.ndarray:
    """The level of each value so that distances from the levels plus ``change_cost`` per change are least.

    ``repeats`` says how many times each value stands in a row. Of equally good
    choices the one with the lower level in the first place where they differ wins.

    An optimal level is always one of the values. From the last value back, ``ahead``
    holds the least cost from there on for every level; one bit per value and level
    remembers whether to leave the level next.
    """
    levels = np.unique(values)
    steps = len(values)
    ahead = np.zeros(len(levels), np.int64)
    leave, target = np.zeros((steps, (len(levels) + 7) // 8), np.uint8), np.zeros(steps, np.int64)
    place = np.arange(len(levels))
    for t in range(steps - 1, -1, -1):
        if t < steps - 1:
            best = int(ahead.argmin())
            moved = ahead[best] + change_cost
            leaves = (moved < ahead) | ((moved == ahead) & (best < place))
            leave[t], target[t] = np.packbits(leaves), best
            ahead = np.where(leaves, moved, ahead)
        ahead = ahead + np.abs(levels - values[t]) * repeats[t]
    out = np.empty(steps, np.int64)
    at = int(ahead.argmin())
    for t in range(steps):
        out[t] = levels[at]
        if leave[t, at >> 3] >> (7 - (at & 7)) & 1:
            at = int(target[t])
    return out


def traffic_changes(flows: DataFrame, change_cost: int = CHANGE_COST) -> DataFrame:
    """``(ip_c, start_ms, hours, bytes, level)``: each client's hourly traffic cut into steady stretches.

    Flows are summed by client and hour first, so a client comes to one task as one row
    for each of its hours with traffic, however many flows it has. Hours without any
    count as 0 and are handled as one step between two others.
    """
    both = F.coalesce("unique_bytes_c", F.lit(0)) + F.coalesce("unique_bytes_s", F.lit(0))
    timed = flows.select("ip_c", start_millis().alias("ms"), both.alias("bytes")).where("ms IS NOT NULL AND ip_c IS NOT NULL")
    hourly = timed.groupBy("ip_c", hour_start(F.col("ms")).alias("start_ms")).agg(F.sum("bytes").alias("bytes"))

    def cut(client: pd.DataFrame) -> pd.DataFrame:
        client = client.sort_values("start_ms")
        starts, values = client["start_ms"].to_numpy(), client["bytes"].to_numpy()
        quiet = np.diff(starts) // MS_PER_HOUR - 1
        gaps = np.flatnonzero(quiet)
        starts = np.insert(starts, gaps + 1, starts[gaps] + MS_PER_HOUR)
        values = np.insert(values, gaps + 1, 0)
        repeats = np.insert(np.ones(len(client), np.int64), gaps + 1, quiet[gaps])
        level = steady_levels(values, repeats, change_cost)
        first = np.flatnonzero(np.append(True, level[1:] != level[:-1]))
        return pd.DataFrame(
            {
                "ip_c": client["ip_c"].iloc[0],
                "start_ms": starts[first],
                "hours": np.add.reduceat(repeats, first),
                "bytes": np.add.reduceat(values, first),
                "level": level[first],
            }
        )

    return hourly.groupBy("ip_c").applyInPandas(cut, "ip_c string, start_ms bigint, hours bigint, bytes bigint, level bigint")


def traffic_changes_from(spark: SparkSession, root: str) -> DataFrame:
    return traffic_changes(load(spark, root, "tcp_flows"))
