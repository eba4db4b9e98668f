"""Cluster-to-VM allocation: share a cluster's host energy among its VMs.

A VM's weight is its core count times the power factor of its own
same-month utilisation. A clustered host's energy is pooled per cluster and
day and handed to the cluster's VMs in proportion to weight; an unclustered
host keeps its energy (or, in the methodology variant, splits it among its
own VMs).

Unclustered hosts all carry a NULL cluster name, so they are never grouped
or windowed by cluster: clustered and unclustered rows take separate paths
and the cluster totals are joined onto clustered rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.functions.power_factor import power_factor
from energy_ledger.operators.energy import attach_utilisation

VM_ENERGY_COLUMNS = [
    "period", "datacenter", "type", "clustername", "servername", "locationname", "vm_name", "bup",
]


def vm_weights(
    vms: DataFrame, utilisation: DataFrame, servers: DataFrame, fill: DataFrame | None = None
) -> DataFrame:
    """Each VM's power factor, weight (cores x pf) and its host's cluster, per day.

    ``fill`` optionally supplies a utilisation per month (``fill_month``,
    ``fill_util``) for VMs without one of their own.
    """
    withu = attach_utilisation(vms, utilisation, "vm_name")
    if fill is not None:
        withu = withu.join(fill, F.trunc(withu["period"], "month") == fill["fill_month"], "left")
        withu = withu.withColumn("cpu_util", F.coalesce(F.col("cpu_util"), F.col("fill_util")))
    hosts = servers.select(
        F.col("period").alias("_h_period"),
        F.col("servername").alias("_h_name"),
        F.col("clustername"),
    )
    cond = [withu["period"] == hosts["_h_period"], withu["servername"] == hosts["_h_name"]]
    joined = withu.join(hosts, cond, "left")
    pf = power_factor("cpu_util")
    return joined.select(
        "period", "servername", "vm_name", "clustername", "cpu_cores", "cpu_util",
        pf.alias("pf"),
        (F.col("cpu_cores") * pf).alias("weight"),
    )


def cluster_totals(energy: DataFrame, weights: DataFrame) -> DataFrame:
    """Per cluster and day: pooled host energy and the total VM weight that shares it."""
    bup = (
        energy.filter(F.col("clustername").isNotNull())
        .groupBy("period", "clustername")
        .agg(F.sum("bup").alias("cluster_bup"))
    )
    tot = (
        weights.filter(F.col("clustername").isNotNull())
        .groupBy("period", "clustername")
        .agg(F.sum("weight").alias("tot_pf"))
    )
    return bup.join(tot, ["period", "clustername"], "left").select(
        "period", "clustername", "cluster_bup", "tot_pf"
    )


def _host_vms(energy: DataFrame, weights: DataFrame) -> DataFrame:
    w = weights.select(
        F.col("period").alias("_w_period"),
        F.col("servername").alias("_w_host"),
        "vm_name",
        "weight",
    )
    cond = [energy["period"] == w["_w_period"], energy["servername"] == w["_w_host"]]
    return energy.join(w, cond, "left").drop("_w_period", "_w_host")


def allocate_to_vms(energy: DataFrame, weights: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Expand host energy rows to VMs.

    A clustered row gets ``cluster_bup * weight / tot_pf`` of its cluster and
    day (NULL when the host has no VM or the total weight is 0 or NULL); any
    other row keeps the host's energy, once per VM on it.
    """
    if totals is None:
        totals = cluster_totals(energy, weights)
    hv = _host_vms(energy, weights)
    clustered = hv.filter(F.col("clustername").isNotNull()).join(
        totals.select("period", "clustername", "cluster_bup", "tot_pf"),
        ["period", "clustername"],
        "left",
    )
    clustered = clustered.withColumn(
        "bup", F.try_divide(F.col("cluster_bup") * F.col("weight"), F.col("tot_pf"))
    )
    standalone = hv.filter(F.col("clustername").isNull())
    return clustered.select(*VM_ENERGY_COLUMNS).unionByName(standalone.select(*VM_ENERGY_COLUMNS))


def allocate_standalone_hosts(
    energy: DataFrame, weights: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Like :func:`allocate_to_vms`, but an unclustered host splits its energy over its own VMs.

    Each VM gets ``host bup * weight / sum of the host's VM weights``. A host
    whose VM weights sum to 0 or NULL (or that has no VM) keeps its energy on
    one row with a NULL ``vm_name``. Per host and day the output sums to the
    host's energy.
    """
    if totals is None:
        totals = cluster_totals(energy, weights)
    clustered_energy = energy.filter(F.col("clustername").isNotNull())
    clustered = allocate_to_vms(clustered_energy, weights, totals)

    standalone = energy.filter(F.col("clustername").isNull())
    host_weight = weights.groupBy(
        F.col("period").alias("_hw_period"), F.col("servername").alias("_hw_host")
    ).agg(F.sum("weight").alias("_host_pf"))
    cond = [standalone["period"] == host_weight["_hw_period"],
            standalone["servername"] == host_weight["_hw_host"]]
    sw = standalone.join(host_weight, cond, "left").drop("_hw_period", "_hw_host")
    splittable = F.coalesce(F.col("_host_pf"), F.lit(0.0)) != F.lit(0.0)

    keep = sw.filter(~splittable).select(
        *[c for c in VM_ENERGY_COLUMNS if c not in ("vm_name", "bup")],
        F.lit(None).cast("string").alias("vm_name"),
        "bup",
    ).select(*VM_ENERGY_COLUMNS)
    split = _host_vms(sw.filter(splittable), weights).withColumn(
        "bup", (F.col("bup") * F.col("weight")) / F.col("_host_pf")
    ).select(*VM_ENERGY_COLUMNS)
    return clustered.unionByName(keep).unionByName(split)
