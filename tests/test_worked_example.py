"""The one-day worked example, checked against hand-derived figures."""

import math

import pytest

from energy_ledger.operators import allocation, energy, overheads
from energy_ledger.plans.carbon import carbon_report, run_carbon_report
from tests.fixtures import SERVERS, worked_inputs

# name -> (origin, watts, minutes measured, MWh). Measured: mean watts x 24 h; rated: watts x power factor x 24 h.
EXPECTED_ENERGY = {
    "oslo-a1": ("actual", 600.0, 40.0, 0.0144),
    "oslo-a2": ("actual", 400.0, 60.0, 0.0096),
    "oslo-b1": ("rated", 600.0, 0.0, 0.008784),
    "oslo-s1": ("rated", 1500.0, 0.0, 0.0108),
    "oslo-s2": ("actual", 200.0, 30.0, 0.0048),
    "faro-a1": ("rated", 750.0, 0.0, 0.01224),
    "faro-n1": ("actual", 100.0, 60.0, 0.0024),
}


def part(bup, pool, it, building, loc, mar):
    """A workload's report figures from its pool's estimate and the pool's part of both meters."""
    share = bup / pool
    total = share * (it + building)
    return bup, share, share * (it - pool), share * building, total, total * loc, total * mar


# name -> (bup, perc, it_oh, b_oh, tot_energy, loc, mar). The blue cluster's 0.024 MWh go 3:1:2 to its VMs.
EXPECTED_REPORT = {
    "web": part(0.012, 0.032784, 0.06, 0.04, 0.03, 0.5),
    "search": part(0.004, 0.032784, 0.06, 0.04, 0.03, 0.5),
    "batch": part(0.008, 0.032784, 0.06, 0.04, 0.03, 0.5),
    "oslo-b1": part(0.008784, 0.032784, 0.06, 0.04, 0.03, 0.5),
    "oslo-s1": part(0.0108, 0.0156, 0.06, 0.04, 0.03, 0.5),
    "oslo-s2": part(0.0048, 0.0156, 0.06, 0.04, 0.03, 0.5),
    "mail": (0.01224, 1.0, 0.01026, 0.015, 0.0375, 0.0075, 0.009375),
    "faro-n1": (0.0024, 1.0, 0.0051, 0.005, 0.0125, 0.0025, 0.003125),
}


def close(a, b, tol=1e-9):
    return a is not None and math.isclose(a, b, abs_tol=tol)


def test_server_energy(spark):
    i = worked_inputs(spark)
    rows = energy.server_energy(i.servers, i.readings, i.utilisation).collect()
    assert len(rows) == 7
    for r in rows:
        origin, acw, mm, bup = EXPECTED_ENERGY[r.servername]
        assert r.origin == origin and close(r.acw, acw) and close(r.mm, mm) and close(r.bup, bup)


def test_fused_energy_equals_union(spark):
    i = worked_inputs(spark)
    daily = energy.daily_power(i.readings)
    actual = energy.actual_energy(i.servers, daily)
    rated = energy.rated_energy(energy.unmetered_servers(i.servers, daily), i.utilisation)
    fused = energy.server_energy(i.servers, i.readings, i.utilisation)
    assert sorted(map(repr, fused.collect())) == sorted(map(repr, actual.unionByName(rated).collect()))


def test_cluster_totals(spark):
    i = worked_inputs(spark)
    e = energy.server_energy(i.servers, i.readings, i.utilisation)
    w = allocation.vm_weights(i.vms, i.utilisation, i.servers)
    rows = {r.clustername: r for r in allocation.cluster_totals(e, w).collect()}
    assert sorted(rows) == ["blue", "green"]
    assert close(rows["blue"].cluster_bup, 0.024) and close(rows["blue"].tot_pf, 6.0)
    assert close(rows["green"].cluster_bup, 0.01224) and close(rows["green"].tot_pf, 1.64)


def test_overhead_pools(spark):
    i = worked_inputs(spark)
    e = energy.server_energy(i.servers, i.readings, i.utilisation)
    pools = overheads.overhead_pools(
        i.dc_meters, overheads.bottom_up_by_type(e), overheads.rated_power_share(i.servers)
    ).collect()
    got = {(r.datacenter, r.type): r for r in pools}
    assert close(got[("north", "compute")].perc, 0.5)
    assert close(got[("north", "compute")].it_etba, 0.027216)
    assert close(got[("coast", "network")].b_etba, 0.005)


@pytest.mark.parametrize("materialised", [False, True])
def test_carbon_report(spark, scratch_dir, materialised):
    i = worked_inputs(spark)
    df = run_carbon_report(i, scratch_dir) if materialised else carbon_report(i)
    rows = df.collect()
    assert len(rows) == 8
    for r in rows:
        name = r.vm_name or r.servername
        exp = EXPECTED_REPORT[name]
        got = (r.bup, r.perc, r.it_oh, r.b_oh, r.tot_energy, r.loc, r.mar)
        assert all(close(g, x) for g, x in zip(got, exp)), (name, got, exp)
    assert close(sum(r.tot_energy for r in rows), 0.25)
    assert close(sum(r.loc for r in rows), 0.016)
    assert close(sum(r.mar for r in rows), 0.1125)


def test_factors_joined_late_equal_factors_on_pools(spark):
    from energy_ledger.operators import emissions
    from energy_ledger.operators.emissions import REPORT_COLUMNS

    i = worked_inputs(spark)
    e = energy.server_energy(i.servers, i.readings, i.utilisation)
    v = allocation.allocate_to_vms(e, allocation.vm_weights(i.vms, i.utilisation, i.servers))
    pools = overheads.overhead_pools(i.dc_meters, overheads.bottom_up_by_type(e),
                                     overheads.rated_power_share(i.servers))
    late = emissions.emissions(overheads.apportion_overheads(v, pools), i.factors).select(*REPORT_COLUMNS)
    assert sorted(map(repr, late.collect())) == sorted(map(repr, carbon_report(i).collect()))


# Observed energy of the metered servers: average watts x hours of each reading, summed.
EXPECTED_OBSERVED = {"oslo-a1": 0.0004, "oslo-a2": 0.0004, "oslo-s2": 0.0001, "faro-n1": 0.0001}


def test_interval_energy_replaces_only_metered_rows(spark):
    i = worked_inputs(spark)
    rows = energy.server_energy(i.servers, i.readings, i.utilisation, measured="interval").collect()
    assert len(rows) == 7
    for r in rows:
        origin, acw, mm, bup = EXPECTED_ENERGY[r.servername]
        assert r.origin == origin and close(r.acw, acw) and close(r.mm, mm)
        assert close(r.bup, EXPECTED_OBSERVED.get(r.servername, bup))


def test_interval_report_keeps_metered_totals(spark):
    i = worked_inputs(spark)
    rows = carbon_report(i, measured="interval").collect()
    assert sorted(r.vm_name or r.servername for r in rows) == sorted(EXPECTED_REPORT)
    # Overheads absorb whatever the servers do not: each data centre still adds up to its meters.
    coast = {r.servername: r for r in rows if r.datacenter == "coast"}
    assert close(sum(r.tot_energy for r in coast.values()), 0.02 + 0.03)
    assert close(coast["faro-n1"].bup, EXPECTED_OBSERVED["faro-n1"])
    assert close(coast["faro-a1"].bup, EXPECTED_ENERGY["faro-a1"][3])


def test_unknown_measured_method_is_refused(spark):
    i = worked_inputs(spark)
    with pytest.raises(ValueError):
        energy.server_energy(i.servers, i.readings, i.utilisation, measured="median")


def _two_storage_locations():
    # One storage host sits in a second location, so the pool spans two.
    return [s if s[2] != "oslo-s2" else s[:5] + ("Sweden",) + s[6:] for s in SERVERS]


def test_split_location_repeats_rows_in_the_report(spark):
    i = worked_inputs(spark, servers=_two_storage_locations())
    rows = carbon_report(i).collect()
    storage = [r for r in rows if r.type == "storage"]
    assert len(storage) == 4


def test_single_pool_report_keeps_one_row_per_workload(spark):
    i = worked_inputs(spark, servers=_two_storage_locations())
    rows = carbon_report(i, one_location_per_pool=True).collect()
    assert sorted(r.vm_name or r.servername for r in rows) == sorted(EXPECTED_REPORT)
    assert close(sum(r.tot_energy for r in rows if r.datacenter == "north"), 0.08 + 0.12)
    # The storage pool keeps the location holding most of its energy (oslo-s1's), so
    # every figure equals the report on the clean inventory.
    for r in rows:
        exp = EXPECTED_REPORT[r.vm_name or r.servername]
        got = (r.bup, r.perc, r.it_oh, r.b_oh, r.tot_energy, r.loc, r.mar)
        assert all(close(g, e) for g, e in zip(got, exp))
