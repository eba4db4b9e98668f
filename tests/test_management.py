"""Change drivers, unused hosts and Scope 2 statements: against SQL, and on a small estate worked out by hand."""

import datetime as dt
import os

import pytest

from energy_ledger.operators.changes import change_drivers
from energy_ledger.operators.statement import scope2_statement
from energy_ledger.operators.unused import unused_hosts
from energy_ledger.plans import management_jobs as jobs
from tests.fixtures import DAY, FEBRUARY, frame
from tests.oracle import assert_same_rows, duckdb_rows

NEXT = DAY + dt.timedelta(days=1)
CASES = [
    (jobs.energy_change_drivers, jobs.ENERGY_CHANGE_DRIVERS_SQL), (jobs.unused_servers, jobs.UNUSED_SERVERS_SQL),
    (jobs.monthly_scope2_statement, jobs.SCOPE2_STATEMENT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    found = job(spark, folder)
    columns, expected = duckdb_rows(folder, sql)
    assert found.columns == columns
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_drivers_tell_new_servers_from_higher_draw(spark):
    schema = ("period date, datacenter string, servername string, bup double, it_oh double, b_oh double, "
              "tot_energy double, loc_m double")
    report = spark.createDataFrame([
        (DAY, "north", "stays", 2.0, 1.0, 1.0, 4.0, 0.5), (NEXT, "north", "stays", 3.0, 0.5, 0.5, 4.0, 0.5),
        (DAY, "north", "old", 1.0, 0.0, 1.0, 2.0, None), (NEXT, "north", "new", 6.0, 0.0, 1.0, 7.0, 1.0),
        # A server that moved counts in each data centre; its new one has no earlier day.
        (NEXT, "coast", "old", 1.0, 0.0, 0.0, 1.0, 1.0),
        # Neither a data centre without a name nor a row without a total counts.
        (DAY, None, "lost", 9.0, 0.0, 0.0, 9.0, 1.0), (DAY, "north", "unknown", 9.0, None, 0.0, None, 1.0),
    ], schema)
    found = {r.driver: tuple(r)[2:] for r in change_drivers(report, (DAY, DAY), (NEXT, NEXT)).collect()}
    assert found == {
        "added": (0.0, 7.0, 0.0, 7.0), "removed": (2.0, 0.0, 0.0, 0.0),
        "draw": (2.0, 3.0, 1.0, 1.5), "overheads": (2.0, 1.0, 1.0, 0.5),
    }


def test_changes_add_up_to_the_mean_daily_energy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    days = sorted(r.period for r in spark.read.parquet(f"{folder}/server_inventory.parquet").select("period").distinct().collect())
    week = (days[-3], days[-2])
    found = jobs.energy_change_drivers(spark, folder, earlier=(days[0], days[0]), later=week)
    sums = {r.datacenter: r.total for r in found.groupBy("datacenter").agg({"later_energy": "sum"}).toDF("datacenter", "total").collect()}
    report = jobs.carbon_report(jobs.ReportInputs.from_tables(jobs.tables_for(spark, folder))).where(
        f"period BETWEEN '{week[0]}' AND '{week[1]}' AND tot_energy IS NOT NULL")
    expected = report.groupBy("datacenter").agg({"tot_energy": "sum"}).toDF("datacenter", "total").collect()
    assert sums and sums == pytest.approx({r.datacenter: r.total / 2 for r in expected if r.datacenter in sums})


def test_a_host_is_unused_without_guests_and_applications(spark):
    host = lambda day, name, kind="compute", dc="north", watts=1_000_000.0: (day, None, name, kind, dc, "Norway", watts)
    servers = frame(spark, "server_inventory", [
        host(DAY, "idle"), host(NEXT, "idle", dc="coast"), host(NEXT, "idle", dc="attic"), host(DAY, "guests"),
        host(NEXT, "guests"), host(DAY, "serves"), host(DAY, "disks", "storage"), host(DAY, "manages", dc=None), host(DAY, None),
    ])
    vms = frame(spark, "vm_inventory", [(DAY, "guests", "web", 2.0), (DAY, "guests", "mail", 2.0)])
    apps = frame(spark, "app_instances", [
        (1, "shop", "serves", None, None), (2, "hypervisor", "manages", "virtual-infrastructure", None), (3, "lost", None, None, None),
    ])
    readings = frame(spark, "power_readings", [
        (dt.datetime.combine(DAY, dt.time(5), dt.timezone.utc), name, None, watts, None, 20.0)
        for name, watts in [("idle", 2_000_000.0), ("idle", 1_000_000.0), ("serves", 5.0)]
    ])
    utilisation = frame(spark, "cpu_utilisation", [(FEBRUARY, "idle", 4.0), (FEBRUARY, "guests", 101.0)])
    found = unused_hosts(servers, vms, apps, readings, utilisation).collect()
    idle = next(r for r in found if r.servername == "idle")
    assert (idle.datacenter, idle.unused_days, idle.peak_util) == ("attic", 2, 4.0)
    assert idle.energy > 36.0  # 1.5 MW for the metered day, and some of the rated watts for the other
    assert {(r.servername, r.datacenter, r.unused_days, r.peak_util) for r in found if r is not idle} == {
        ("guests", "north", 1, None), ("manages", None, 1, None)}


def test_a_day_without_meters_is_estimated(spark):
    third, march = NEXT + dt.timedelta(days=1), dt.date(2025, 3, 1)
    meters = frame(spark, "dc_meters", [
        (DAY, "north", 4.0, 8.0), (NEXT, "north", None, 8.0), (DAY, "coast", 1.0, 1.0), (march, "bare", None, None)])
    place = lambda day, dc, country: (day, None, "any", "compute", dc, country, 1.0)
    servers = frame(spark, "server_inventory", [
        place(DAY, "north", " Norway\t"), place(NEXT, "north", "Norway"), place(third, "north", "Sweden"),
        place(DAY, "coast", "Portugal"), place(DAY, "coast", "Albania"), place(NEXT, "coast", None), place(DAY, None, "Norway"),
    ])
    energy = spark.createDataFrame(
        [(DAY, "north", 2.0), (DAY, "north", 4.0), (NEXT, "north", 5.0), (third, "north", None)],
        "period date, datacenter string, bup double")
    factors = spark.createDataFrame([("Norway", 0.5, None), ("Portugal", 9.0, 9.0)], "country string, loc_m double, mar_m double")
    found = {(r.month, r.country): tuple(r)[2:] for r in scope2_statement(meters, servers, energy, factors).collect()}
    assert found == {
        # 12 MWh metered for 6 bottom-up, so 5 bottom-up stand for 10; the third day has neither.
        (FEBRUARY, "Norway"): (22.0, 10.0, 1, 11.0, None),
        (FEBRUARY, "Albania"): (2.0, 0.0, 1, None, None),
        (march, None): (0.0, 0.0, 1, None, None),
    }
