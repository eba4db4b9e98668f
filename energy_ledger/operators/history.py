"""The estate's past: when each fact of the daily snapshots held, and when a server's power changed for good."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = ["servername", "clustername", "type", "datacenter", "locationname", "watts"]
FACT = ["servername", "vm_name", "clustername", "type", "datacenter", "locationname", "watts", "cpu_cores"]

#: Fewest days of a level of power draw.
LEAST_DAYS = 3


def estate_history(servers: DataFrame, vms: DataFrame) -> DataFrame:
    """Hosts and VM placements with the first and last day of each time they held.

    A fact is a host's snapshot row, or that row with a VM on it. Its time ends
    at a snapshot day that lacks it; days without any snapshot don't count.
    NULLs equal each other. Rows without a server name are left out.
    """
    # One row for each day on which snapshots were taken.
    days = servers.select("period").distinct().withColumn("number", F.row_number().over(Window.orderBy("period")))
    hosts = servers.filter("servername IS NOT NULL").select("period", *HOST)
    placed = hosts.distinct().join(vms.filter("vm_name IS NOT NULL").select("period", "servername", "vm_name", "cpu_cores").distinct(),
                                   ["period", "servername"])
    facts = hosts.withColumn("vm_name", F.lit(None).cast("string")).withColumn("cpu_cores", F.lit(None).cast("double")).unionByName(placed)
    held = facts.join(F.broadcast(days), "period").groupBy(*FACT).agg(F.sort_array(F.collect_set(F.struct("number", "period"))).alias("days"))
    number = lambda i: F.get("days", i)["number"]
    first = F.filter("days", lambda day, i: (i == 0) | (number(i - 1) < day["number"] - 1))
    last = F.filter("days", lambda day, i: (i == F.size("days") - 1) | (number(i + 1) > day["number"] + 1))
    runs = F.arrays_zip(first["period"].alias("valid_from"), last["period"].alias("valid_to"))
    return held.select(*FACT, F.inline(runs).alias("valid_from", "valid_to"))


def level_changes(watts: np.ndarray) -> list[int]:
    """Where a series moves to a new level, by the split into levels with the smallest cost.

    The cost is the squared distance of each value to its level's mean, and
    ``3 ln(n) v`` for each change, where ``v`` is the variance that neighbouring
    values suggest. Of equal costs, the fewest and then the earliest changes
    win. ``best[i]`` is the cost of the values from ``i`` on.
    """
    n = len(watts)
    if n < 2 * LEAST_DAYS:
        return []
    values = watts - watts.mean()
    penalty = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    # Costs that differ by less are equal but for rounding.
    same = 1e-9 * (squares[-1] + penalty)
    best, changes, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[n], changes[n] = -penalty, -1
    for i in range(n - LEAST_DAYS, -1, -1):
        ends = np.arange(i + LEAST_DAYS, n + 1)
        level = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        costs = level + penalty + best[ends]
        ends = ends[costs <= costs.min() + same]
        end = ends[np.argmin(changes[ends])]
        best[i], changes[i], following[i] = costs[end - i - LEAST_DAYS], changes[end] + 1, end
    found, i = [], following[0]
    while i < n:
        found.append(int(i))
        i = following[i]
    return found


def power_level_shifts(daily: DataFrame, changes: Callable[[np.ndarray], list[int]] = level_changes) -> DataFrame:
    """Days on which a server's draw moved to a lasting new level: ``servername, changed_on, before_watts, after_watts``.

    ``daily`` has one row per server and day with its mean watts ``acw``, so a
    task gets no more rows of a server than there are days. Levels last at
    least three measured days; days and servers without a value are left out.
    """
    schema = "servername string, changed_on date, before_watts double, after_watts double"

    def shifts(days: pa.Table) -> pa.Table:
        days = days.sort_by("period")
        watts = days["acw"].to_numpy()
        at = changes(watts)
        bounds = [0, *at, len(watts)]
        means = [float(watts[a:b].mean()) for a, b in zip(bounds, bounds[1:])]
        names = days["servername"].combine_chunks()
        return pa.table({
            "servername": names.take(pa.array(at, pa.int64())), "changed_on": days["period"].take(pa.array(at, pa.int64())),
            "before_watts": pa.array(means[:-1], pa.float64()), "after_watts": pa.array(means[1:], pa.float64()),
        })

    known = daily.filter("servername IS NOT NULL AND acw IS NOT NULL").select("servername", "period", "acw")
    return known.groupBy("servername").applyInArrow(shifts, schema)
