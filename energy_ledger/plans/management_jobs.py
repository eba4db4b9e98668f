"""Jobs for those who answer for the energy used: what changed, what could be switched off, what to state.

Each job takes ``(spark, data_dir)`` and returns its result with doubles
rounded to 9 decimals. The ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from energy_ledger.operators.changes import Days, change_drivers
from energy_ledger.operators.emissions import resolve_emission_factors
from energy_ledger.operators.statement import scope2_statement
from energy_ledger.operators.unused import unused_hosts
from energy_ledger.plans.analysis_jobs import RESOLVE_EMISSION_FACTORS_SQL
from energy_ledger.plans.carbon import ReportInputs, carbon_report
from energy_ledger.plans.common import rounded
from energy_ledger.plans.energy_jobs import bottom_up_energy, tables_for
from energy_ledger.plans.sql_parts import rounded_select, with_ctes


def energy_change_drivers(
    spark: SparkSession, data_dir: str, earlier: Days | None = None, later: Days | None = None
) -> DataFrame:
    """Why each data centre's energy and emissions changed between two ranges of days.

    By default these are the last seven days of the inventory and the seven before.
    """
    inputs = ReportInputs.from_tables(tables_for(spark, data_dir))
    # One value per calendar day, whatever the size of the estate.
    days = sorted(row.period for row in inputs.servers.select("period").distinct().collect())
    earlier = earlier or first_and_last(days[-14:-7])
    later = later or first_and_last(days[-7:])
    # Days between ranges that lie far apart aren't computed.
    chosen = [day for day in days if any(first <= day <= last for first, last in (earlier, later))]
    return rounded(change_drivers(carbon_report(inputs.on_days(chosen), with_factors=True), earlier, later))


def first_and_last(days: list[dt.date]) -> Days:
    """The range of some days in order; of none, a range that holds no day."""
    return (days[0], days[-1]) if days else (dt.date.max, dt.date.min)


ENERGY_CHANGE_DRIVERS_SQL = rounded_select(
    with_ctes(["carbon_report"], """
    SELECT datacenter, driver,
           COALESCE(SUM(energy) FILTER (week = 2), 0) / MAX(earlier_days) AS earlier_energy,
           COALESCE(SUM(energy) FILTER (week = 1), 0) / MAX(later_days) AS later_energy,
           COALESCE(SUM(energy * COALESCE(loc_m, 0)) FILTER (week = 2), 0) / MAX(earlier_days) AS earlier_loc,
           COALESCE(SUM(energy * COALESCE(loc_m, 0)) FILTER (week = 1), 0) / MAX(later_days) AS later_loc
    FROM figures JOIN day_counts USING (datacenter)
    WHERE earlier_days > 0 AND later_days > 0 GROUP BY 1, 2""", extra=[
        ("weeks", """
            SELECT period, CAST(ceil(ROW_NUMBER() OVER (ORDER BY period DESC) / 7.0) AS INTEGER) AS week
            FROM (SELECT DISTINCT period FROM server_inventory) d"""),
        ("chosen", """
            SELECT r.*, w.week FROM carbon_report r JOIN weeks w ON w.period = r.period AND w.week <= 2
            WHERE r.datacenter IS NOT NULL AND r.tot_energy IS NOT NULL"""),
        ("day_counts", """
            SELECT datacenter, COUNT(DISTINCT period) FILTER (week = 2) AS earlier_days,
                   COUNT(DISTINCT period) FILTER (week = 1) AS later_days
            FROM chosen GROUP BY 1"""),
        ("seen", "SELECT datacenter, servername, MIN(week) AS last_week, MAX(week) AS first_week FROM chosen GROUP BY 1, 2"),
        ("figures", """
            SELECT datacenter, driver, 1 AS week, 0.0 AS energy, 0.0 AS loc_m
            FROM day_counts, (VALUES ('added'), ('removed'), ('draw'), ('overheads')) v(driver)
            UNION ALL
            SELECT datacenter, CASE WHEN last_week = 2 THEN 'removed' ELSE 'added' END, week, tot_energy, loc_m
            FROM chosen JOIN seen USING (datacenter, servername) WHERE first_week = last_week
            UNION ALL
            SELECT datacenter, 'draw', week, bup, loc_m
            FROM chosen JOIN seen USING (datacenter, servername) WHERE first_week > last_week
            UNION ALL
            SELECT datacenter, 'overheads', week, it_oh + b_oh, loc_m
            FROM chosen JOIN seen USING (datacenter, servername) WHERE first_week > last_week"""),
    ]),
    [("datacenter", "string"), ("driver", "string"), ("earlier_energy", "double"), ("later_energy", "double"),
     ("earlier_loc", "double"), ("later_loc", "double")],
)


def unused_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hosts that use energy although nothing runs on them: candidates for switching off."""
    t = tables_for(spark, data_dir)
    return rounded(unused_hosts(t.server_inventory, t.vm_inventory, t.app_instances, t.power_readings, t.cpu_utilisation))


UNUSED_SERVERS_SQL = rounded_select(
    with_ctes(["server_energy"], """
    SELECT u.servername,
           (SELECT s.datacenter FROM server_inventory s WHERE s.servername = u.servername AND s.datacenter IS NOT NULL
            ORDER BY s.period DESC, s.datacenter LIMIT 1) AS datacenter,
           COUNT(*) AS unused_days, SUM(d.bup) AS energy,
           (SELECT MAX(c.cpu_util) FROM cpu_utilisation c
            WHERE c.servername = u.servername AND c.cpu_util BETWEEN 0 AND 100) AS peak_util
    FROM unused u LEFT JOIN days d USING (period, servername) GROUP BY u.servername""", extra=[
        ("unused", """
            SELECT DISTINCT period, servername FROM server_inventory s
            WHERE servername IS NOT NULL AND type = 'compute'
              AND NOT EXISTS (SELECT 1 FROM vm_inventory v WHERE v.period = s.period AND v.servername = s.servername)
              AND NOT EXISTS (SELECT 1 FROM app_instances a WHERE a.servername = s.servername
                              AND a.category IS DISTINCT FROM 'virtual-infrastructure')"""),
        ("days", "SELECT period, servername, AVG(bup) AS bup FROM server_energy GROUP BY 1, 2"),
    ]),
    [("servername", "string"), ("datacenter", "string"), ("unused_days", "bigint"), ("energy", "double"),
     ("peak_util", "double")],
)


def monthly_scope2_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """All metered energy and its emissions by month and country, with days without meter readings estimated."""
    t = tables_for(spark, data_dir)
    factors = resolve_emission_factors(t.factor_candidates)
    return rounded(scope2_statement(t.dc_meters, t.server_inventory, bottom_up_energy(t), factors))


SCOPE2_STATEMENT_SQL = rounded_select(
    with_ctes(["server_energy"], """
    SELECT month, country, energy, estimated_energy, missing_days, energy * loc_m AS loc, energy * mar_m AS mar
    FROM (SELECT CAST(date_trunc('month', period) AS DATE) AS month, country,
                 COALESCE(SUM(COALESCE(metered, estimate)), 0) AS energy,
                 COALESCE(SUM(estimate) FILTER (metered IS NULL), 0) AS estimated_energy,
                 COUNT(*) FILTER (metered IS NULL AND estimate IS NULL) AS missing_days
          FROM days LEFT JOIN countries USING (datacenter) GROUP BY 1, 2) months
    LEFT JOIN resolved USING (country)""", extra=[
        ("resolved", RESOLVE_EMISSION_FACTORS_SQL),
        ("countries", r"""
            SELECT datacenter, country FROM (
                SELECT datacenter, regexp_replace(locationname, '^\s+|\s+$', '', 'g') AS country,
                       ROW_NUMBER() OVER (PARTITION BY datacenter ORDER BY COUNT(*) DESC, country) AS place
                FROM server_inventory WHERE datacenter IS NOT NULL AND locationname IS NOT NULL GROUP BY 1, 2) c
            WHERE place = 1"""),
        ("bottom_up", "SELECT period, datacenter, SUM(bup) AS bup FROM server_energy GROUP BY 1, 2"),
        ("matched", """
            SELECT period, datacenter, it_energy + building_energy AS metered, bup
            FROM (SELECT period, datacenter FROM server_inventory WHERE datacenter IS NOT NULL
                  UNION SELECT period, datacenter FROM dc_meters WHERE datacenter IS NOT NULL) d
            LEFT JOIN dc_meters USING (period, datacenter) LEFT JOIN bottom_up USING (period, datacenter)"""),
        ("ratios", """
            SELECT datacenter, SUM(metered) / SUM(bup) AS ratio FROM matched
            WHERE metered IS NOT NULL AND bup > 0 GROUP BY 1"""),
        ("days", "SELECT matched.*, bup * ratio AS estimate FROM matched LEFT JOIN ratios USING (datacenter)"),
    ]),
    [("month", "date"), ("country", "string"), ("energy", "double"), ("estimated_energy", "double"),
     ("missing_days", "bigint"), ("loc", "double"), ("mar", "double")],
)
