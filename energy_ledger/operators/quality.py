"""Data-quality checks on the inputs and conservation checks on the results.

These find the input patterns that make the report silently wrong:
repeated readings, readings for unknown or misspelt servers, missing or
stale utilisation, VMs on several hosts, pools that duplicate rows, and
energy that never reaches a VM or a meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from energy_ledger.functions.power_factor import power_factor
from energy_ledger.operators.energy import daily_power, utilisation_by_month
from energy_ledger.operators.names import plain_name

EXPECTED_POLLS = 72


def metering_coverage(energy: DataFrame) -> DataFrame:
    """Per data centre and day: servers metered versus rated and the energy of each path."""
    actual = F.col("origin") == F.lit("actual")
    rated = F.col("origin") == F.lit("rated")
    g = energy.groupBy("period", "datacenter").agg(
        F.countDistinct("servername").alias("servers"),
        F.countDistinct(F.when(actual, F.col("servername"))).alias("metered"),
        F.coalesce(F.sum(F.when(actual, F.col("bup"))), F.lit(0.0)).alias("actual_bup"),
        F.coalesce(F.sum(F.when(rated, F.col("bup"))), F.lit(0.0)).alias("rated_bup"),
    )
    return g.select(
        "period", "datacenter", "servers", "metered",
        F.try_divide(F.col("metered"), F.col("servers")).cast("double").alias("metered_share"),
        "actual_bup", "rated_bup",
    )


def dc_energy_balance(servers: DataFrame, dc_meters: DataFrame, report: DataFrame) -> DataFrame:
    """Reported energy per data-centre day against its meters."""
    keys = (
        servers.filter(F.col("datacenter").isNotNull()).select("period", "datacenter")
        .unionByName(dc_meters.select("period", "datacenter"))
        .distinct()
    )
    m = dc_meters.select(
        "period", "datacenter", (F.col("it_energy") + F.col("building_energy")).alias("metered"),
        F.lit(True).alias("_m"),
    )
    r = report.filter(F.col("datacenter").isNotNull()).groupBy("period", "datacenter").agg(
        F.sum("tot_energy").alias("_rep")
    )
    j = keys.join(m, ["period", "datacenter"], "left").join(r, ["period", "datacenter"], "left")
    reported = F.coalesce(F.col("_rep"), F.lit(0.0))
    return j.select(
        "period", "datacenter",
        F.coalesce(F.col("_m"), F.lit(False)).alias("has_meter"),
        "metered",
        reported.alias("reported"),
        (reported - F.col("metered")).alias("diff"),
    )


def poll_completeness(readings: DataFrame, servers: DataFrame) -> DataFrame:
    """Per metered inventory server and day: polls received against the 72 expected.

    Each task gathers a server's distinct timestamps of a day in one row before
    the shuffle, so it never holds a table with an entry for every reading, and
    a server polled by many collectors is reduced inside each task first.
    """
    inv = servers.filter(F.col("servername").isNotNull()).select("period", "servername")
    g = readings.filter(F.col("servername").isNotNull()).groupBy(
        F.to_date("ts").alias("period"), "servername"
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.size(F.collect_set("ts")).cast("bigint").alias("distinct_ts"),
        F.sum("intervalinmin").alias("mm"),
    )
    g = g.join(inv, ["period", "servername"], "left_semi")
    status = (
        F.when(F.col("distinct_ts") > EXPECTED_POLLS, F.lit("over"))
        .when(F.col("distinct_ts") < EXPECTED_POLLS, F.lit("gap"))
        .otherwise(F.lit("complete"))
    )
    return g.select(
        "period", "servername", "readings", "distinct_ts", "mm",
        F.lit(EXPECTED_POLLS).cast("int").alias("expected"), status.alias("status"),
    )


READING_COLUMNS = [
    "ts", "servername", "minconsumedwatts", "averageconsumedwatts", "maxconsumedwatts", "intervalinmin",
]


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings written more than once (all six values equal, NULLs equal), with the copy count."""
    g = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.filter(F.col("copies") > 1)


def unknown_reading_servers(readings: DataFrame, servers: DataFrame) -> DataFrame:
    """Reading groups (server, day) with no inventory row of that exact name that day.

    ``near_match`` suggests the inventory name equal after trimming and lower
    casing, which usually reveals a misspelling.
    """
    d = daily_power(readings).select("period", "servername", F.col("n_readings").alias("readings"))
    inv = servers.filter(F.col("servername").isNotNull())
    unknown = d.join(inv.select("period", "servername").distinct(), ["period", "servername"], "left_anti")
    near = inv.groupBy(F.col("period").alias("_n_period"), plain_name(F.col("servername")).alias("_n_key")).agg(
        F.min("servername").alias("near_match")
    )
    cond = [unknown["period"] == near["_n_period"], plain_name(unknown["servername"]) == near["_n_key"]]
    return unknown.join(near, cond, "left").select("period", "servername", "readings", "near_match")


def _snapshot_names(servers: DataFrame, vms: DataFrame) -> DataFrame:
    hosts = servers.filter(F.col("servername").isNotNull()).select(
        "period", F.lit("host").alias("kind"), F.col("servername").alias("name")
    )
    guests = vms.filter(F.col("vm_name").isNotNull()).select(
        "period", F.lit("vm").alias("kind"), F.col("vm_name").alias("name")
    )
    return hosts.unionByName(guests).distinct()


def utilisation_quality(servers: DataFrame, vms: DataFrame, utilisation: DataFrame) -> DataFrame:
    """Per day and kind: names whose utilisation is missing, stale, doubled, NULL or out of range."""
    names = _snapshot_names(servers, vms)
    u = utilisation_by_month(utilisation)
    per_month = u.groupBy("_u_name", "_u_month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("cpu_util").isNull().cast("int")).alias("_null"),
        F.max(((F.col("cpu_util") < 0) | (F.col("cpu_util") > 100)).cast("int")).alias("_oor"),
    )
    first = u.groupBy("_u_name").agg(F.min("_u_month").alias("_first"))
    j = names.join(
        per_month,
        (names["name"] == per_month["_u_name"]) & (F.trunc(names["period"], "month") == per_month["_u_month"]),
        "left",
    ).drop("_u_name", "_u_month")
    j = j.join(first, j["name"] == first["_u_name"], "left")
    missing = F.col("_n").isNull()
    stale = missing & (F.col("_first") < F.trunc(F.col("period"), "month"))

    def count_if(c):
        return F.sum(F.when(c, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    return j.groupBy("period", "kind").agg(
        F.count(F.lit(1)).alias("names"),
        count_if(missing).alias("missing"),
        count_if(stale).alias("stale"),
        count_if(F.col("_n") >= 2).alias("doubled"),
        count_if(F.col("_null") == 1).alias("null_value"),
        count_if(F.col("_oor") == 1).alias("out_of_range"),
    )


def server_churn(servers: DataFrame, vms: DataFrame) -> DataFrame:
    """Hosts and VMs added to or removed from the snapshot since the previous snapshot day.

    The previous day comes from a window over the distinct snapshot days
    only (a few hundred rows), then joins back onto the names.
    """
    names = _snapshot_names(servers, vms)
    days = (
        servers.select(F.lit("host").alias("kind"), "period")
        .unionByName(vms.select(F.lit("vm").alias("kind"), "period"))
        .distinct()
    )
    steps = days.withColumn("prev", F.lag("period").over(Window.partitionBy("kind").orderBy("period")))
    steps = steps.filter(F.col("prev").isNotNull()).select(
        F.col("kind").alias("_k"), F.col("period").alias("_d"), F.col("prev").alias("_p")
    )
    now = names.select(F.col("kind").alias("_k"), F.col("period").alias("_day"), F.col("name").alias("_n"))
    # Names of each day d paired with d's previous day p, and of each p paired with the next day d.
    on_d = now.join(steps, (now["_k"] == steps["_k"]) & (now["_day"] == steps["_d"]), "inner").select(
        now["_k"].alias("kind"), steps["_d"].alias("period"), steps["_p"].alias("other"), now["_n"].alias("name")
    )
    on_p = now.join(steps, (now["_k"] == steps["_k"]) & (now["_day"] == steps["_p"]), "inner").select(
        now["_k"].alias("kind"), steps["_d"].alias("period"), steps["_d"].alias("other"), now["_n"].alias("name")
    )
    present = names.select(
        F.col("kind").alias("kind"), F.col("period").alias("other"), F.col("name").alias("name")
    )
    added = on_d.join(present, ["kind", "other", "name"], "left_anti").select(
        "period", "kind", "name", F.lit("added").alias("change")
    )
    removed = on_p.join(present, ["kind", "other", "name"], "left_anti").select(
        "period", "kind", "name", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def vm_placement_conflicts(vms: DataFrame, servers: DataFrame) -> DataFrame:
    """VMs listed on several hosts on one day, or on a host missing from the server snapshot."""
    vh = vms.filter(F.col("vm_name").isNotNull() & F.col("servername").isNotNull()).select(
        "period", "vm_name", "servername"
    ).distinct()
    inv = servers.filter(F.col("servername").isNotNull()).select(
        "period", "servername", F.lit(1).alias("_known")
    ).distinct()
    j = vh.join(inv, ["period", "servername"], "left")
    g = j.groupBy("period", "vm_name").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.when(F.col("_known").isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("unknown_hosts"),
    )
    g = g.filter((F.col("hosts") > 1) | (F.col("unknown_hosts") > 0))
    problem = F.when(F.col("hosts") > 1, F.lit("several_hosts")).otherwise(F.lit("unknown_host"))
    return g.select("period", "vm_name", "hosts", "unknown_hosts", problem.alias("problem"))


def pool_precondition_violations(servers: DataFrame) -> DataFrame:
    """Inventory patterns that make the report duplicate rows or move energy between pools.

    ``locations``: a data centre and type with several locations (its pool
    repeats each workload row). ``cluster_span``: a cluster spanning several
    (data centre, type) pairs (its energy moves between pools).
    """
    loc = servers.filter(
        F.col("datacenter").isNotNull() & F.col("type").isNotNull() & F.col("locationname").isNotNull()
    ).groupBy("period", "datacenter", "type").agg(F.countDistinct("locationname").alias("n"))
    loc = loc.filter(F.col("n") > 1).select(
        "period", F.lit("locations").alias("check_name"),
        F.concat_ws("/", "datacenter", "type").alias("subject"), "n",
    )
    pairs = servers.filter(F.col("clustername").isNotNull()).select(
        "period", "clustername", "datacenter", "type"
    ).distinct()
    span = pairs.groupBy("period", "clustername").agg(F.count(F.lit(1)).alias("n"))
    span = span.filter(F.col("n") > 1).select(
        "period", F.lit("cluster_span").alias("check_name"), F.col("clustername").alias("subject"), "n"
    )
    return loc.unionByName(span)


def emission_factor_coverage(servers: DataFrame, factors: DataFrame, energy: DataFrame) -> DataFrame:
    """Data-centre locations without an emission factor and the energy left without emissions."""
    locs = servers.filter(F.col("datacenter").isNotNull() & F.col("locationname").isNotNull()).groupBy(
        "datacenter", "locationname"
    ).agg(F.countDistinct("period").alias("days"))
    f = factors.select(F.col("country"))
    missing = locs.join(f, locs["locationname"] == f["country"], "left_anti")
    bup = energy.groupBy("datacenter", "locationname").agg(F.sum("bup").alias("_bup"))
    near = f.groupBy(plain_name(F.col("country")).alias("_key")).agg(F.min("country").alias("near_match"))
    j = missing.join(bup, ["datacenter", "locationname"], "left")
    j = j.join(near, plain_name(j["locationname"]) == near["_key"], "left")
    return j.select(
        "datacenter", "locationname", "days",
        F.coalesce(F.col("_bup"), F.lit(0.0)).alias("bup"), "near_match",
    )


def cluster_energy_balance(energy: DataFrame, weights: DataFrame, totals: DataFrame, vm_energy: DataFrame) -> DataFrame:
    """Per cluster and day: host energy against energy handed to VMs."""
    hosts = energy.filter(F.col("clustername").isNotNull()).select("period", "clustername", "servername").distinct()
    with_vm = weights.select("period", "servername").distinct().withColumn("_has_vm", F.lit(1))
    h = hosts.join(with_vm, ["period", "servername"], "left").groupBy("period", "clustername").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.when(F.col("_has_vm").isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(
            "hosts_without_vms"
        ),
    )
    alloc = vm_energy.filter(F.col("clustername").isNotNull()).groupBy("period", "clustername").agg(
        F.sum("bup").alias("_alloc")
    )
    j = totals.join(h, ["period", "clustername"], "left").join(alloc, ["period", "clustername"], "left")
    allocated = F.coalesce(F.col("_alloc"), F.lit(0.0))
    return j.select(
        "period", "clustername",
        F.coalesce(F.col("hosts"), F.lit(0)).cast("bigint").alias("hosts"),
        F.coalesce(F.col("hosts_without_vms"), F.lit(0)).cast("bigint").alias("hosts_without_vms"),
        "cluster_bup", "tot_pf",
        allocated.alias("allocated"),
        (F.col("cluster_bup") - allocated).alias("lost"),
    )


def power_factor_check(servers: DataFrame, daily: DataFrame, utilisation: DataFrame) -> DataFrame:
    """Measured draw over rated watts of metered servers, per power-factor band.

    Pairs each measured server-day (an inventory row with a daily mean) with
    its same-month utilisation; the ratio of measured to rated watts shows
    how well the power-factor table fits the estate.
    """
    metered = daily.filter(F.col("acw").isNotNull()).select("period", "servername", "acw")
    a = servers.filter(F.col("servername").isNotNull() & (F.col("watts") > 0)).join(
        metered, ["period", "servername"], "inner"
    )
    u = utilisation_by_month(utilisation).filter(F.col("cpu_util").isNotNull())
    cond = [a["servername"] == u["_u_name"], F.trunc(a["period"], "month") == u["_u_month"]]
    j = a.join(u, cond, "inner")
    ratio = F.col("acw") / F.col("watts")
    return j.groupBy(power_factor("cpu_util").alias("pf")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(ratio).alias("mean_ratio"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
    )
