"""Top-down overheads: spread metered IT and building energy over workloads.

Each data centre's metered energy is split by server type in proportion to
rated watts. Within a type, the IT energy not explained by the bottom-up
estimate (the gap) and the building energy are then apportioned to each
workload in proportion to its bottom-up energy. Divisions use
``try_divide``, so a zero or missing total yields NULL rather than failing
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from energy_ledger.operators.joins import join_to_few

POOL_COLUMNS = [
    "period", "datacenter", "locationname", "type", "it_energy", "b_etba", "bup", "perc", "it_etba",
]

# Default split of a data centre's overheads over IT categories.
DEFAULT_FRACTIONS: dict[str, float] = {
    "compute": 0.5,
    "storage": 0.25,
    "network": 0.125,
    "other": 0.125,
}


def rated_power_share(servers: DataFrame) -> DataFrame:
    """Rated watts per data centre, day and type, and the type's share of the data centre.

    The window runs over the aggregated rows, so each window partition holds
    only the handful of types of one data-centre day. A NULL data centre gets
    a NULL share (it never joins to a meter).
    """
    g = servers.groupBy("period", "datacenter", "type").agg(F.sum("watts").alias("watts"))
    total = F.sum("watts").over(Window.partitionBy("period", "datacenter"))
    share = F.when(F.col("datacenter").isNotNull(), F.try_divide(F.col("watts"), total))
    return g.select("period", "datacenter", "type", "watts", share.alias("pwr_perc"))


def bottom_up_by_type(energy: DataFrame) -> DataFrame:
    """Host-level bottom-up energy per data centre, type and location for each day."""
    return energy.groupBy("period", "datacenter", "type", "locationname").agg(
        F.sum("bup").alias("bup")
    )


def bottom_up_by_pool(energy: DataFrame) -> DataFrame:
    """Host-level bottom-up energy per data centre and type, with one location per pool.

    :func:`bottom_up_by_type` also keys by location, so a type whose servers
    carry two location names in one data centre yields two pools, and every
    workload of that type is then repeated against both (doubling its
    energy and overheads). Here the pool sums all its locations and takes
    the location holding most of its energy (a named location before a
    missing one, ties to the smallest name), whose factors then apply to the
    whole pool. The window runs over the per-location sums, a few rows per
    data-centre day, never over servers.
    """
    per_location = bottom_up_by_type(energy)
    pool = Window.partitionBy("period", "datacenter", "type")
    ranked = per_location.select(
        "period", "datacenter", "type", "locationname",
        F.sum("bup").over(pool).alias("bup"),
        F.row_number().over(pool.orderBy(
            F.col("locationname").isNull(), F.col("bup").desc_nulls_last(), F.col("locationname")
        )).alias("_rank"),
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def overhead_pools(dc_meters: DataFrame, bottom_up: DataFrame, shares: DataFrame) -> DataFrame:
    """Per metered data-centre day and type: building energy and IT gap to apportion.

    ``b_etba = building_energy * perc`` and ``it_etba = it_energy * perc - bup``,
    where ``perc`` is the type's share of rated watts. ``it_etba`` may be
    negative and is deliberately not clamped, so totals are conserved.
    """
    b = bottom_up.select("period", "datacenter", "type", "locationname", "bup")
    s = shares.select(
        F.col("period").alias("_s_period"),
        F.col("datacenter").alias("_s_dc"),
        F.col("type").alias("_s_type"),
        F.col("pwr_perc").alias("perc"),
    )
    mb = dc_meters.join(b, ["period", "datacenter"], "left")
    cond = [mb["period"] == s["_s_period"], mb["datacenter"] == s["_s_dc"], mb["type"] == s["_s_type"]]
    pools = mb.join(s, cond, "left")
    return pools.select(
        "period", "datacenter", "locationname", "type", "it_energy",
        (F.col("building_energy") * F.col("perc")).alias("b_etba"),
        "bup", "perc",
        (F.col("it_energy") * F.col("perc") - F.col("bup")).alias("it_etba"),
    )


def apportion_overheads(workloads: DataFrame, pools: DataFrame) -> DataFrame:
    """Give each workload its share of its pool's overheads.

    ``perc = bup / pool bup``; ``it_oh = perc * it_etba``; ``b_oh = perc * b_etba``;
    ``tot_energy = bup + it_oh + b_oh``. The pool's location is passed on as
    ``pool_location`` for the emission-factor lookup. A pool repeated for two
    locations repeats the workload row; a workload without a pool gets NULLs.
    """
    p = pools.select(
        F.col("period").alias("_p_period"),
        F.col("datacenter").alias("_p_dc"),
        F.col("type").alias("_p_type"),
        F.col("locationname").alias("pool_location"),
        F.col("bup").alias("_p_bup"),
        "it_etba",
        "b_etba",
        *[c for c in pools.columns if c in ("loc_m", "mar_m")],
    )
    keys = {"period": "_p_period", "datacenter": "_p_dc", "type": "_p_type"}
    j = join_to_few(workloads, p, keys, deal_by=["servername", "vm_name"])
    perc = F.try_divide(F.col("bup"), F.col("_p_bup"))
    j = j.withColumn("perc", perc)
    j = j.withColumn("it_oh", F.col("perc") * F.col("it_etba"))
    j = j.withColumn("b_oh", F.col("perc") * F.col("b_etba"))
    j = j.withColumn("tot_energy", F.col("bup") + F.col("it_oh") + F.col("b_oh"))
    return j.drop("_p_bup", "it_etba", "b_etba")


def data_gap_detail(dc_meters: DataFrame, energy: DataFrame) -> DataFrame:
    """Meter rows with the bottom-up total of their data-centre day and the gap."""
    bu = energy.groupBy("period", "datacenter").agg(F.sum("bup").alias("_bu"))
    j = dc_meters.join(bu, ["period", "datacenter"], "left")
    bottom_up = F.coalesce(F.col("_bu"), F.lit(0.0))
    coverage = F.when(F.col("it_energy") != F.lit(0.0), F.try_divide(bottom_up, F.col("it_energy")))
    return j.select(
        "period", "datacenter", "it_energy", "building_energy",
        bottom_up.alias("bottom_up"),
        (F.col("it_energy") - bottom_up).alias("gap"),
        coverage.alias("coverage"),
    )


def data_gap(dc_meters: DataFrame, energy: DataFrame) -> DataFrame:
    """Metered IT energy minus the bottom-up estimate, and the estimate's coverage."""
    return data_gap_detail(dc_meters, energy).select(
        "period", "datacenter", "it_energy", "bottom_up", "gap", "coverage"
    )


def overheads_by_fractions(gap: DataFrame, fractions: dict[str, float] | None = None) -> DataFrame:
    """Spread each data-centre day's IT gap and building energy over IT categories.

    ``gap`` is :func:`data_gap_detail` output. The categories are generated
    per row from a literal array (no join), so the plan stays a single
    projection over the gap rows.
    """
    fractions = DEFAULT_FRACTIONS if fractions is None else fractions
    cats = F.array(*[
        F.struct(F.lit(name).alias("category"), F.lit(float(frac)).alias("fraction"))
        for name, frac in fractions.items()
    ])
    x = gap.select("period", "datacenter", "gap", "building_energy", F.explode(cats).alias("c"))
    return x.select(
        "period", "datacenter",
        F.col("c.category").alias("category"),
        F.col("c.fraction").alias("fraction"),
        (F.col("gap") * F.col("c.fraction")).alias("it_oh"),
        (F.col("building_energy") * F.col("c.fraction")).alias("b_oh"),
    )


def overheads_by_app(gap: DataFrame, apps: DataFrame, fractions: DataFrame) -> DataFrame:
    """Spread each data-centre day's IT gap and building energy over server types, then over applications.

    ``gap`` is :func:`data_gap_detail` output, ``apps`` has bottom-up energy
    ``bup`` per period, datacenter, category and app_name, and ``fractions`` a
    fraction per datacenter and category. A data centre without fractions takes
    :data:`DEFAULT_FRACTIONS`. Within a category applications share by energy;
    where there is none, the row without an application takes everything, so
    nothing of the gap is lost.
    """
    entries = fractions.groupBy("datacenter", "category").agg(F.max("fraction").alias("fraction"))
    stated = entries.groupBy("datacenter").agg(F.map_from_entries(F.collect_list(F.struct("category", "fraction"))).alias("stated"))
    default = F.create_map(*[F.lit(x) for pair in DEFAULT_FRACTIONS.items() for x in pair])
    metered = gap.join(stated, "datacenter", "left").select(
        "period", "datacenter", "gap", "building_energy", F.coalesce("stated", default).alias("fractions")
    )
    key = ["period", "datacenter", "category"]
    nobody = metered.select("period", "datacenter", F.explode(F.map_keys("fractions")).alias("category")).unionByName(apps.select(*key))
    nobody = nobody.distinct().select(*key, F.lit(None).cast("string").alias("app_name"), F.lit(0.0).alias("bup"), F.lit(True).alias("added"))
    rows = apps.select(*key, "app_name", "bup", F.lit(False).alias("added")).unionByName(nobody)
    rows = rows.groupBy(*key, "app_name").agg(F.sum("bup").alias("bup"), F.min("added").alias("added"))
    totals = apps.groupBy("period", "datacenter", F.col("category").alias("_category")).agg(F.sum("bup").alias("_total"))
    j = rows.join(metered, ["period", "datacenter"]).join(totals.withColumnsRenamed({"period": "_period", "datacenter": "_dc"}), [
        F.col("period") == F.col("_period"), F.col("datacenter") == F.col("_dc"), F.col("category").eqNullSafe(F.col("_category")),
    ], "left")
    idle = F.coalesce("_total", F.lit(0.0)) == 0
    share = F.when(idle, F.col("app_name").isNull().cast("double")).otherwise(F.try_divide("bup", "_total"))
    fraction = F.coalesce(F.try_element_at("fractions", "category"), F.lit(0.0))
    j = j.filter(idle | ~F.col("added")).select(
        *key, "app_name", fraction.alias("fraction"), "bup",
        (fraction * F.col("gap") * share).alias("it_oh"),
        (fraction * F.col("building_energy") * share).alias("b_oh"),
    )
    return j.withColumn("tot_energy", F.col("bup") + F.col("it_oh") + F.col("b_oh"))


def workload_placement(servers: DataFrame, vms: DataFrame) -> DataFrame:
    """Distinct (period, datacenter, workload name) for hosts and the VMs on them.

    Repeated snapshot rows are dropped once, at the end, so that tasks don't
    hold tables of hosts, VMs and workloads side by side.
    """
    hosts = servers.filter(F.col("servername").isNotNull()).select(
        "period", "datacenter", F.col("servername").alias("workload")
    )
    h = hosts.select(
        F.col("period").alias("_h_period"),
        F.col("datacenter"),
        F.col("workload").alias("_h_name"),
    )
    v = vms.filter(F.col("vm_name").isNotNull()).select("period", "servername", "vm_name")
    cond = [v["period"] == h["_h_period"], v["servername"] == h["_h_name"]]
    guests = v.join(h, cond, "inner").select("period", "datacenter", F.col("vm_name").alias("workload"))
    return hosts.unionByName(guests).distinct()


def overheads_by_instances(gap: DataFrame, placement: DataFrame, instances: DataFrame) -> DataFrame:
    """Apportion each data-centre day's IT gap and building energy by instance counts.

    ``instances`` per (period, datacenter, app) counts distinct instance ids
    placed on that data centre's hosts or their VMs; the share is that count
    over all distinct instances placed there. Because an instance id belongs
    to exactly one application, the data-centre total is the sum of the
    per-application counts, so it comes from a small aggregate rather than a
    second distinct count.
    """
    inst = instances.filter(F.col("servername").isNotNull()).select(
        "instance_id", "app_name", F.col("servername").alias("workload")
    )
    placed = placement.join(inst, ["workload"], "inner")
    per_app = placed.groupBy("period", "datacenter", "app_name").agg(
        F.countDistinct("instance_id").alias("instances")
    )
    totals = per_app.groupBy("period", "datacenter").agg(F.sum("instances").alias("_total"))
    g = gap.select("period", "datacenter", "gap", "building_energy")
    j = per_app.join(totals, ["period", "datacenter"], "inner").join(g, ["period", "datacenter"], "inner")
    share = F.col("instances") / F.col("_total")
    return j.select(
        "period", "datacenter", "app_name", "instances",
        share.alias("share"),
        (share * F.col("gap")).alias("it_oh"),
        (share * F.col("building_energy")).alias("b_oh"),
    )
