"""Conservation laws of the report and its refinements, on the given tables."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from energy_ledger.operators import allocation, energy, overheads
from energy_ledger.plans.carbon import ReportInputs, carbon_report
from energy_ledger.sources.tables import Tables
from tests.fixtures import worked_inputs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def sums(rows, key, value):
    out = defaultdict(float)
    for r in rows:
        v = getattr(r, value)
        if v is not None:
            out[key(r)] += v
    return out


def test_shares_sum_to_one(spark, tables):
    shares = overheads.rated_power_share(tables.server_inventory).collect()
    for k, total in sums([s for s in shares if s.datacenter is not None], lambda r: (r.period, r.datacenter),
                         "pwr_perc").items():
        assert math.isclose(total, 1.0, abs_tol=1e-9), k
    i = worked_inputs(spark)
    rows = carbon_report(i).collect()
    for k, total in sums(rows, lambda r: (r.datacenter, r.type), "perc").items():
        assert math.isclose(total, 1.0, abs_tol=1e-9), k


def test_standalone_split_keeps_host_energy(tables):
    e = energy.server_energy(tables.server_inventory, tables.power_readings, tables.cpu_utilisation)
    w = allocation.vm_weights(tables.vm_inventory, tables.cpu_utilisation, tables.server_inventory)
    hosts = e.filter(F.col("clustername").isNull()).groupBy("period", "servername").agg(F.sum("bup").alias("h"))
    split = allocation.allocate_standalone_hosts(e, w).filter(F.col("clustername").isNull()).groupBy(
        "period", "servername").agg(F.sum("bup").alias("s"))
    j = hosts.join(split, ["period", "servername"], "full").collect()
    assert j and all((r.h is None and r.s is None) or math.isclose(r.h, r.s, abs_tol=1e-9) for r in j
                     if r.h is not None or r.s is not None)
