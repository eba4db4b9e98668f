"""Edge cases of the energy calculation, each a small change to the worked example."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from energy_ledger.functions.power_factor import power_factor, register_pf_function
from energy_ledger.operators import allocation, energy, overheads
from energy_ledger.plans.carbon import carbon_report, run_carbon_report
from tests.fixtures import (
    DAY, FACTORS, FEBRUARY, METERS, READINGS, SERVERS, UTILISATION, VMS, worked_inputs,
)


def close(a, b, tol=1e-9):
    return a is not None and math.isclose(a, b, abs_tol=tol)


def report(spark, **changes):
    return carbon_report(worked_inputs(spark, **changes)).collect()


def test_power_factor_bands(spark):
    values = [-1.0, 5.0, 5.01, 95.0, 100.0, 100.01, None]
    expected = [0.3, 0.3, 0.42, 0.91, 1.0, 0.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "u double")
    got = [r.pf for r in df.select(power_factor("u").alias("pf")).collect()]
    assert got == expected
    register_pf_function(spark)
    got_sql = [r.pf for r in spark.sql(
        "SELECT pf(u) AS pf FROM VALUES (-1.0D), (5.0D), (5.01D), (95.0D), (100.0D), (100.01D), "
        "(CAST(NULL AS DOUBLE)) AS t(u)").collect()]
    assert got_sql == expected


def test_null_server_name_is_dropped(spark):
    servers = SERVERS + [(DAY, None, None, "compute", "north", "Norway", 500.0)]
    i = worked_inputs(spark, servers=servers)
    rows = energy.server_energy(i.servers, i.readings, i.utilisation).collect()
    assert len(rows) == 7 and all(r.servername is not None for r in rows)


def test_stale_utilisation_gives_zero_rated_energy(spark):
    readings = [r for r in READINGS if r[1] != "oslo-a2"]
    i = worked_inputs(spark, readings=readings)
    (row,) = [r for r in energy.server_energy(i.servers, i.readings, i.utilisation).collect()
              if r.servername == "oslo-a2"]
    assert row.origin == "rated" and row.bup == 0.0 and row.acw == 500.0


def test_standalone_host_with_vms(spark):
    vms = VMS + [(DAY, "oslo-b1", "build", 2.0), (DAY, "oslo-b1", "test", 2.0)]
    utilisation = UTILISATION + [(FEBRUARY, "build", 10.0), (FEBRUARY, "test", 30.0)]
    i = worked_inputs(spark, vms=vms, utilisation=utilisation)
    e = energy.server_energy(i.servers, i.readings, i.utilisation)
    w = allocation.vm_weights(i.vms, i.utilisation, i.servers)
    plain = [r for r in allocation.allocate_to_vms(e, w).collect() if r.servername == "oslo-b1"]
    assert len(plain) == 2 and all(close(r.bup, 0.008784) for r in plain)
    split = {r.vm_name: r.bup for r in allocation.allocate_standalone_hosts(e, w).collect()
             if r.servername == "oslo-b1"}
    assert close(sum(split.values()), 0.008784)
    assert close(split["build"], 0.008784 * 0.42 / (0.42 + 0.51))


def test_clustered_host_without_vms_loses_nothing_else(spark):
    vms = [v for v in VMS if v[1] != "oslo-a2"]
    i = worked_inputs(spark, vms=vms)
    e = energy.server_energy(i.servers, i.readings, i.utilisation)
    rows = allocation.allocate_to_vms(e, allocation.vm_weights(i.vms, i.utilisation, i.servers)).collect()
    host = [r for r in rows if r.servername == "oslo-a2"]
    assert len(host) == 1 and host[0].bup is None and host[0].vm_name is None
    assert close(sum(r.bup for r in rows if r.clustername == "blue" and r.bup is not None), 0.024)


def test_zero_weight_cluster_gives_null_not_error(spark):
    utilisation = [u for u in UTILISATION if u[1] not in {v[2] for v in VMS}]
    rows = report(spark, utilisation=utilisation)
    clustered = [r for r in rows if r.clustername == "blue"]
    assert clustered and all(r.bup is None and r.tot_energy is None for r in clustered)


def test_days_are_independent_and_rerun_replaces_one_day(spark, scratch_dir):
    day2 = DAY + dt.timedelta(days=1)

    def shift(rows, idx):
        return rows + [tuple(day2 if k == idx else v for k, v in enumerate(r)) for r in rows]

    readings = READINGS + [
        (r[0] + dt.timedelta(days=1),) + tuple(r[1:]) for r in READINGS
    ]
    i = worked_inputs(spark, readings=readings, servers=shift(SERVERS, 0), vms=shift(VMS, 0),
                      meters=shift(METERS, 0))
    out = run_carbon_report(i, scratch_dir).collect()
    assert len(out) == 16
    by_day = {}
    for r in out:
        by_day.setdefault(r.period, []).append(
            (r.vm_name or r.servername, round(r.tot_energy, 9), round(r.loc, 9))
        )
    assert sorted(by_day[DAY]) == sorted(by_day[day2])
    again = run_carbon_report(i, scratch_dir, start=str(day2), end=str(day2 + dt.timedelta(days=1)))
    assert again.count() == 16
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out))


def test_negative_gap_is_not_clamped(spark):
    meters = [(DAY, "north", 0.08, 0.12), (DAY, "coast", 0.02, 0.01)]
    i = worked_inputs(spark, meters=meters)
    e = energy.server_energy(i.servers, i.readings, i.utilisation)
    pools = overheads.overhead_pools(i.dc_meters, overheads.bottom_up_by_type(e),
                                     overheads.rated_power_share(i.servers)).collect()
    assert any(p.datacenter == "coast" and p.it_etba < 0 for p in pools)
    rows = report(spark, meters=meters)
    assert close(sum(r.tot_energy for r in rows if r.datacenter == "coast"), 0.03)


def test_missing_meter_or_factor(spark):
    no_meter = report(spark, meters=[m for m in METERS if m[1] != "coast"])
    coast = [r for r in no_meter if r.datacenter == "coast"]
    assert coast and all(r.perc is None and r.it_oh is None and r.b_oh is None and r.tot_energy is None
                       and r.loc is None and r.mar is None for r in coast)
    no_factor = report(spark, factors=[f for f in FACTORS if f[0] != "Portugal"])
    coast = [r for r in no_factor if r.datacenter == "coast"]
    assert coast and all(r.tot_energy is not None and r.loc is None and r.mar is None for r in coast)


def test_two_locations_in_one_pool_repeat_rows(spark):
    servers = [s if s[2] != "oslo-s2" else s[:5] + ("Elsewhere",) + s[6:] for s in SERVERS]
    rows = report(spark, servers=servers)
    storage = [r for r in rows if r.datacenter == "north" and r.type == "storage"]
    assert len(storage) == 4


def test_null_datacenter_gets_null_share(spark):
    servers = SERVERS + [(DAY, None, "oslo-x9", "compute", None, "Norway", 500.0)]
    i = worked_inputs(spark, servers=servers)
    shares = overheads.rated_power_share(i.servers).collect()
    assert [s.pwr_perc for s in shares if s.datacenter is None] == [None]
    rows = carbon_report(i).collect()
    (row,) = [r for r in rows if r.servername == "oslo-x9"]
    assert row.perc is None and row.tot_energy is None


def test_report_conserves_metered_energy(spark):
    rows = report(spark)
    for dc, (b, it) in {"north": (0.08, 0.12), "coast": (0.02, 0.03)}.items():
        assert close(sum(r.tot_energy for r in rows if r.datacenter == dc), b + it)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_multi_day_equals_single_days(spark, data_root, name):
    from energy_ledger.plans.carbon import ReportInputs
    from energy_ledger.sources.tables import Tables

    i = ReportInputs.from_tables(Tables(spark, f"{data_root}/{name}"))
    whole = carbon_report(i).filter(F.col("period").isin(dt.date(2024, 2, 20), dt.date(2024, 3, 1)))
    parts = carbon_report(i, "2024-02-20", "2024-02-21").unionByName(carbon_report(i, "2024-03-01", "2024-03-02"))
    key = [F.round(F.col(c), 9).alias(c) if c in ("bup", "tot_energy", "loc", "mar", "perc", "it_oh", "b_oh")
           else F.col(c) for c in whole.columns]
    assert whole.select(*key).exceptAll(parts.select(*key)).count() == 0
    assert parts.select(*key).exceptAll(whole.select(*key)).count() == 0
