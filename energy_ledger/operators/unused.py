"""Hosts that use energy although nothing runs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.operators.energy import server_energy

#: Services of this category only keep the virtual machines running.
INFRASTRUCTURE = "virtual-infrastructure"


def unused_hosts(
    servers: DataFrame, vms: DataFrame, apps: DataFrame, readings: DataFrame, utilisation: DataFrame
) -> DataFrame:
    """Compute hosts with the days on which they had neither a virtual machine nor an application.

    An application without a category counts; the virtual infrastructure's own
    services don't. ``energy`` is that of the unused days, with the mean where
    a day has several figures. ``peak_util`` is the host's greatest valid
    utilisation in any month: a high one hints at an application that nobody
    has recorded.
    """
    day = ["period", "servername"]
    placed = vms.select(*day).distinct()
    running = apps.where(~F.col("category").eqNullSafe(INFRASTRUCTURE)).select("servername").distinct()
    hosts = servers.where("type = 'compute' AND servername IS NOT NULL").select(*day).distinct()
    unused = hosts.join(placed, day, "left_anti").join(running, "servername", "left_anti")

    # Only inventory rows of unused days are matched with readings.
    energy = server_energy(servers.join(unused, day, "left_semi"), readings, utilisation)
    by_day = energy.groupBy(*day).agg(F.avg("bup").alias("bup"))
    found = by_day.groupBy("servername").agg(F.count("*").alias("unused_days"), F.sum("bup").alias("energy"))

    latest = F.struct(-F.unix_date("period"), "datacenter")
    places = servers.dropna(subset=["servername", "datacenter"]).groupBy("servername").agg(
        F.min_by("datacenter", latest).alias("datacenter")
    )
    peaks = utilisation.where("cpu_util BETWEEN 0 AND 100").groupBy("servername").agg(F.max("cpu_util").alias("peak_util"))
    return found.join(places, "servername", "left").join(peaks, "servername", "left").select(
        "servername", "datacenter", "unused_days", "energy", "peak_util"
    )
