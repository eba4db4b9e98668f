"""Jobs for the methodology refinements, report roll-ups, quality checks and power profiles.

Each job takes ``(spark, data_dir)`` and returns its result with doubles
rounded to 9 decimals; the ``*_SQL`` constants state the same results in
DuckDB SQL over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_ledger.operators import (
    allocation,
    emissions,
    energy,
    mapping,
    overheads,
    power_model,
    profiles,
    quality,
    reporting,
    lateness,
)
from energy_ledger.operators.emissions import LOCATION_TIERS, MARKET_TIERS
from energy_ledger.plans.carbon import ReportInputs, methodology_report
from energy_ledger.plans.common import rounded
from energy_ledger.plans.energy_jobs import (
    GAP_SQL,
    PLACED_INSTANCES_SQL,
    bottom_up_energy,
    report_rows,
    tables_for,
    vm_weight_rows,
)
from energy_ledger.plans.sql_parts import month, pf_sql, rounded_select, utc_date, with_ctes
from energy_ledger.session import shared_table, use_utc
from energy_ledger.sources.tables import Tables


def _split(t: Tables, bottom_up: DataFrame | None = None) -> DataFrame:
    kept = mapping.drop_infrastructure_services(t.app_instances)
    return mapping.split_by_service(report_rows(t, bottom_up), kept)


# --- methodology refinements -------------------------------------------------


def rated_power_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot watts against the hardware inventory's maximum rated watts."""
    t = tables_for(spark, data_dir)
    return rounded(mapping.rated_power_lookup(t.server_inventory, t.hardware_inventory))


def impute_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-month utilisation with gaps filled by the month mean, flagged."""
    t = tables_for(spark, data_dir)
    return rounded(mapping.impute_utilisation(t.server_inventory, t.vm_inventory, t.cpu_utilisation))


def drop_infrastructure_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application instances without hypervisor agents on workloads that run other services."""
    return mapping.drop_infrastructure_services(tables_for(spark, data_dir).app_instances)


def estate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hardware, hosts, VMs and application instances mapped per day."""
    t = tables_for(spark, data_dir)
    return mapping.map_estate(t.server_inventory, t.vm_inventory, t.hardware_inventory, t.app_instances)


def resolve_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best location- and market-based factor per country by tier hierarchy."""
    t = tables_for(spark, data_dir)
    return rounded(emissions.resolve_emission_factors(t.factor_candidates))


def carbon_report_methodology(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carbon report with the methodology's four refinements."""
    t = tables_for(spark, data_dir)
    report = methodology_report(ReportInputs.from_tables(t), t.hardware_inventory, t.factor_candidates)
    return rounded(report)


def service_energy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report row divided equally among the services on its workload."""
    return rounded(_split(tables_for(spark, data_dir)))


# --- report roll-ups -----------------------------------------------------------


def energy_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals by day, week, month and year per data centre and type."""
    return rounded(reporting.energy_by_period(report_rows(tables_for(spark, data_dir))))


def emissions_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals by data centre, type, cluster and server, with subtotals."""
    return rounded(reporting.emissions_by(report_rows(tables_for(spark, data_dir))))


def top_emitting_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten report rows with the most energy per data-centre day."""
    return rounded(reporting.top_workloads(report_rows(tables_for(spark, data_dir))))


def app_carbon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and emissions per application and data-centre day."""
    return rounded(reporting.app_carbon(_split(tables_for(spark, data_dir))))


def app_carbon_by_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: bottom-up energy plus overheads apportioned by instance count."""
    t = tables_for(spark, data_dir)
    bottom_up = shared_table(bottom_up_energy(t), "server-energy")
    gap = overheads.data_gap_detail(t.dc_meters, bottom_up)
    placement = overheads.workload_placement(t.server_inventory, t.vm_inventory)
    by_inst = overheads.overheads_by_instances(gap, placement, t.app_instances)
    return rounded(
        reporting.app_carbon_by_instances(by_inst, _split(t, bottom_up), t.server_inventory, t.emission_factors)
    )


def app_energy_by_dc_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per application with overheads split by each data centre's own fractions per server type."""
    t = tables_for(spark, data_dir)
    bottom_up = shared_table(bottom_up_energy(t), "server-energy")
    apps = _split(t, bottom_up).groupBy("period", "datacenter", F.col("type").alias("category"), "app_name").agg(
        F.coalesce(F.sum("bup"), F.lit(0.0)).alias("bup")
    )
    gap = overheads.data_gap_detail(t.dc_meters, bottom_up)
    return rounded(overheads.overheads_by_app(gap, shared_table(apps, "app-energy"), t.overhead_fractions))


def learned_server_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured and learned average watts of every server and day, and its energy from them."""
    t = tables_for(spark, data_dir)
    return rounded(power_model.learned_power(t.server_inventory, t.power_readings, t.cpu_utilisation, t.hardware_inventory))


# --- quality and conservation checks --------------------------------------------


def metering_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered versus rated servers and energy per data-centre day."""
    return rounded(quality.metering_coverage(bottom_up_energy(tables_for(spark, data_dir))))


def dc_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported energy per data-centre day against the meters."""
    t = tables_for(spark, data_dir)
    return rounded(quality.dc_energy_balance(t.server_inventory, t.dc_meters, report_rows(t)))


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls received per metered server-day against the 72 expected."""
    t = tables_for(spark, data_dir)
    return rounded(quality.poll_completeness(t.power_readings, t.server_inventory))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written more than once."""
    return rounded(quality.duplicate_readings(tables_for(spark, data_dir).power_readings))


def unknown_reading_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading groups for servers missing from that day's inventory, with a near match."""
    t = tables_for(spark, data_dir)
    return quality.unknown_reading_servers(t.power_readings, t.server_inventory)


def utilisation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, stale, doubled, NULL and out-of-range utilisation per day and kind."""
    t = tables_for(spark, data_dir)
    return quality.utilisation_quality(t.server_inventory, t.vm_inventory, t.cpu_utilisation)


def server_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts and VMs added or removed since the previous snapshot day."""
    t = tables_for(spark, data_dir)
    return quality.server_churn(t.server_inventory, t.vm_inventory)


def vm_placement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """VMs on several hosts, or on hosts missing from the server snapshot."""
    t = tables_for(spark, data_dir)
    return quality.vm_placement_conflicts(t.vm_inventory, t.server_inventory)


def pool_precondition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory patterns that duplicate report rows or move energy between pools."""
    return quality.pool_precondition_violations(tables_for(spark, data_dir).server_inventory)


def emission_factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-centre locations without an emission factor and their energy."""
    t = tables_for(spark, data_dir)
    return rounded(quality.emission_factor_coverage(t.server_inventory, t.emission_factors, bottom_up_energy(t)))


def cluster_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and day: host energy against energy handed to VMs."""
    t = tables_for(spark, data_dir)
    e, w = bottom_up_energy(t), vm_weight_rows(t)
    totals = allocation.cluster_totals(e, w)
    vm = allocation.allocate_to_vms(e, w, totals)
    return rounded(quality.cluster_energy_balance(e, w, totals, vm))


def power_factor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured over rated watts of metered servers per power-factor band."""
    t = tables_for(spark, data_dir)
    daily = energy.daily_power(t.power_readings)
    return rounded(quality.power_factor_check(t.server_inventory, daily, t.cpu_utilisation))


# --- power profiles ---------------------------------------------------------------


def hourly_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power per data centre and type from inventory servers' readings."""
    t = tables_for(spark, data_dir)
    return rounded(profiles.hourly_power_profile(t.power_readings, t.server_inventory))


def approx_power_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of average watts per data centre, type and day."""
    t = tables_for(spark, data_dir)
    return profiles.approx_power_percentiles(t.power_readings, t.server_inventory)


def approx_reporting_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting servers per UTC hour."""
    return profiles.approx_reporting_servers(tables_for(spark, data_dir).power_readings)


# --- SQL statements of the results above ------------------------------------------


RATED_POWER_LOOKUP_SQL = rounded_select(
    """
    SELECT s.period, s.servername, s.watts, h.max_watts, COALESCE(h.items, 0) AS items,
           COALESCE(h.max_watts, s.watts) AS rated_watts,
           COALESCE(s.watts IS NOT NULL AND h.max_watts IS NOT NULL AND s.watts <> h.max_watts, FALSE)
             AS differs
    FROM server_inventory s
    LEFT JOIN (SELECT servername, MAX(max_watts) AS max_watts, COUNT(*) AS items
               FROM hardware_inventory WHERE servername IS NOT NULL GROUP BY 1) h
      ON h.servername = s.servername
    WHERE s.servername IS NOT NULL""",
    [("period", "date"), ("servername", "string"), ("watts", "double"), ("max_watts", "double"),
     ("items", "bigint"), ("rated_watts", "double"), ("differs", "boolean")],
)

UTILISATION_MATCH_ROWS_SQL = f"""
    SELECT x.period, x.kind, x.name, u.cpu_util
    FROM (SELECT period, 'host' AS kind, servername AS name FROM server_inventory
          UNION ALL SELECT period, 'vm', vm_name FROM vm_inventory) x
    LEFT JOIN cpu_utilisation u ON u.servername = x.name AND {month('u.period')} = {month('x.period')}"""

MONTH_MEANS_SQL = f"""
    SELECT 'host' AS kind, {month('u.period')} AS m, AVG(u.cpu_util) AS v
    FROM cpu_utilisation u
    WHERE u.cpu_util IS NOT NULL AND EXISTS (
        SELECT 1 FROM server_inventory s
        WHERE s.servername = u.servername AND {month('s.period')} = {month('u.period')})
    GROUP BY 2
    UNION ALL
    SELECT 'vm', {month('u.period')}, AVG(u.cpu_util)
    FROM cpu_utilisation u
    WHERE u.cpu_util IS NOT NULL AND EXISTS (
        SELECT 1 FROM vm_inventory v
        WHERE v.vm_name = u.servername AND {month('v.period')} = {month('u.period')})
    GROUP BY 2"""

IMPUTE_UTILISATION_SQL = rounded_select(
    with_ctes([], f"""
    SELECT x.period, x.kind, x.name, COALESCE(x.cpu_util, f.v) AS cpu_util,
           (x.cpu_util IS NULL AND f.v IS NOT NULL) AS imputed
    FROM utilisation_match x LEFT JOIN fill f ON f.kind = x.kind AND f.m = {month('x.period')}""",
              extra=[("utilisation_match", UTILISATION_MATCH_ROWS_SQL), ("fill", MONTH_MEANS_SQL)]),
    [("period", "date"), ("kind", "string"), ("name", "string"), ("cpu_util", "double"),
     ("imputed", "boolean")],
)

KEPT_INSTANCES_SQL = """
    SELECT a.instance_id, a.app_name, a.servername, a.category, a.environment
    FROM app_instances a
    WHERE NOT COALESCE(
        a.category = 'virtual-infrastructure' AND a.servername IS NOT NULL AND EXISTS (
            SELECT 1 FROM app_instances b
            WHERE b.servername = a.servername AND b.category IS DISTINCT FROM 'virtual-infrastructure'),
        FALSE)"""

DROP_INFRASTRUCTURE_SERVICES_SQL = KEPT_INSTANCES_SQL

ESTATE_MAP_SQL = """
    WITH hosts AS (SELECT DISTINCT period, servername AS host FROM server_inventory
                   WHERE servername IS NOT NULL),
    wl AS (SELECT period, host, CAST(NULL AS VARCHAR) AS vm_name, host AS workload FROM hosts
           UNION ALL
           SELECT DISTINCT v.period, v.servername, v.vm_name, v.vm_name FROM vm_inventory v
           WHERE EXISTS (SELECT 1 FROM hosts h WHERE h.period = v.period AND h.host = v.servername))
    SELECT w.period, h.hw_key, w.host AS servername, w.vm_name, a.instance_id, a.app_name, a.category
    FROM wl w
    LEFT JOIN hardware_inventory h ON h.servername = w.host
    LEFT JOIN app_instances a ON a.servername = w.workload"""


def _tier_rank_sql() -> str:
    arms = [f"WHEN method = 'location' AND tier = '{t}' THEN {i}" for i, t in enumerate(LOCATION_TIERS)]
    arms += [f"WHEN method = 'market' AND tier = '{t}' THEN {i}" for i, t in enumerate(MARKET_TIERS)]
    return "CASE " + " ".join(arms) + " END"


RESOLVE_EMISSION_FACTORS_SQL = rounded_select(
    f"""
    WITH ranked AS (SELECT country, method, tier, factor, published, {_tier_rank_sql()} AS rnk
                    FROM factor_candidates WHERE factor IS NOT NULL),
    best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country, method
                                          ORDER BY rnk, published DESC, factor) AS rn
             FROM ranked WHERE rnk IS NOT NULL)
    SELECT country,
           MAX(CASE WHEN method = 'location' THEN factor END) AS loc_m,
           MAX(CASE WHEN method = 'location' THEN tier END) AS loc_tier,
           MAX(CASE WHEN method = 'market' THEN factor END) AS mar_m,
           MAX(CASE WHEN method = 'market' THEN tier END) AS mar_tier
    FROM best WHERE rn = 1 GROUP BY country""",
    [("country", "string"), ("loc_m", "double"), ("loc_tier", "string"), ("mar_m", "double"),
     ("mar_tier", "string")],
)

SPLIT_SQL = """
    SELECT period, datacenter, type, servername, vm_name, app_name, share,
           bup * share AS bup, tot_energy * share AS tot_energy, loc * share AS loc, mar * share AS mar
    FROM (SELECT r.*, s.app_name,
                 CASE WHEN s.k IS NULL THEN CAST(1.0 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) / s.k END AS share
          FROM carbon_report r
          LEFT JOIN svck s ON s.servername = COALESCE(r.vm_name, r.servername)) x"""

SPLIT_CTES = [
    ("kept", KEPT_INSTANCES_SQL),
    ("svc", "SELECT DISTINCT servername, app_name FROM kept WHERE servername IS NOT NULL"),
    ("svck", "SELECT s.servername, s.app_name, c.k FROM svc s "
             "JOIN (SELECT servername, COUNT(*) AS k FROM svc GROUP BY 1) c ON c.servername = s.servername"),
]

SPLIT_COLS = [
    ("period", "date"), ("datacenter", "string"), ("type", "string"), ("servername", "string"),
    ("vm_name", "string"), ("app_name", "string"), ("share", "double"), ("bup", "double"),
    ("tot_energy", "double"), ("loc", "double"), ("mar", "double"),
]

SERVICE_ENERGY_SPLIT_SQL = rounded_select(with_ctes(["carbon_report"], SPLIT_SQL, extra=SPLIT_CTES), SPLIT_COLS)

ENERGY_BY_PERIOD_SQL = rounded_select(
    with_ctes(["carbon_report"], """
    SELECT g.grain,
           CASE WHEN g.grain = 'day' THEN d.period ELSE CAST(date_trunc(g.grain, d.period) AS DATE) END
             AS period_start,
           d.datacenter, d.type, COUNT(DISTINCT d.period) AS days,
           SUM(d.bup) AS bup, SUM(d.tot_energy) AS tot_energy, SUM(d.loc) AS loc, SUM(d.mar) AS mar
    FROM carbon_report d
    JOIN (VALUES ('day'), ('week'), ('month'), ('year')) AS g(grain) ON TRUE
    GROUP BY 1, 2, 3, 4"""),
    [("grain", "string"), ("period_start", "date"), ("datacenter", "string"), ("type", "string"),
     ("days", "bigint"), ("bup", "double"), ("tot_energy", "double"), ("loc", "double"), ("mar", "double")],
)


def _level_sql(level: str, cols: tuple[str, ...]) -> str:
    dims = ["datacenter", "type", "clustername", "servername"]
    sel = ", ".join(c if c in cols else f"CAST(NULL AS VARCHAR) AS {c}" for c in dims)
    group = ", ".join(cols)
    return (f"SELECT '{level}' AS level, period, {sel}, COUNT(*) AS rows, SUM(tot_energy) AS tot_energy, "
            f"SUM(loc) AS loc, SUM(mar) AS mar FROM carbon_report GROUP BY {group}")


EMISSIONS_BY_DIMENSION_SQL = rounded_select(
    with_ctes(["carbon_report"], "\nUNION ALL\n".join(
        _level_sql(name, cols) for name, cols in reporting.LEVELS.items()
    )),
    [("level", "string"), ("period", "date"), ("datacenter", "string"), ("type", "string"),
     ("clustername", "string"), ("servername", "string"), ("rows", "bigint"), ("tot_energy", "double"),
     ("loc", "double"), ("mar", "double")],
)

TOP_EMITTING_WORKLOADS_SQL = rounded_select(
    with_ctes(["carbon_report"], """
    SELECT period, datacenter, CAST(rn AS INTEGER) AS rank, servername, vm_name, tot_energy, loc, mar
    FROM (SELECT *, ROW_NUMBER() OVER (
              PARTITION BY period, datacenter
              ORDER BY tot_energy DESC, servername ASC NULLS FIRST, vm_name ASC NULLS FIRST,
                       loc DESC NULLS LAST, mar DESC NULLS LAST) AS rn
          FROM carbon_report WHERE tot_energy IS NOT NULL) q
    WHERE rn <= 10"""),
    [("period", "date"), ("datacenter", "string"), ("rank", "int"), ("servername", "string"),
     ("vm_name", "string"), ("tot_energy", "double"), ("loc", "double"), ("mar", "double")],
)

APP_CARBON_REPORT_SQL = rounded_select(
    with_ctes(["carbon_report"], """
    SELECT s.period, s.datacenter, s.app_name, w.workloads, s.bup, s.tot_energy, s.loc, s.mar
    FROM (SELECT period, datacenter, app_name, SUM(bup) AS bup, SUM(tot_energy) AS tot_energy,
                 SUM(loc) AS loc, SUM(mar) AS mar FROM split GROUP BY 1, 2, 3) s
    JOIN (SELECT period, datacenter, app_name, COUNT(*) AS workloads
          FROM (SELECT DISTINCT period, datacenter, app_name, servername, vm_name FROM split) d
          GROUP BY 1, 2, 3) w
      ON w.period = s.period AND w.datacenter IS NOT DISTINCT FROM s.datacenter
     AND w.app_name IS NOT DISTINCT FROM s.app_name""", extra=SPLIT_CTES + [("split", SPLIT_SQL)]),
    [("period", "date"), ("datacenter", "string"), ("app_name", "string"), ("workloads", "bigint"),
     ("bup", "double"), ("tot_energy", "double"), ("loc", "double"), ("mar", "double")],
)

APP_CARBON_BY_INSTANCES_SQL = rounded_select(
    with_ctes(["carbon_report"], """
    SELECT o.period, o.datacenter, o.app_name, o.instances, COALESCE(b.b, 0) AS bup, o.it_oh, o.b_oh,
           COALESCE(b.b, 0) + o.it_oh + o.b_oh AS tot_energy,
           f.loc_m * (COALESCE(b.b, 0) + o.it_oh + o.b_oh) AS loc,
           f.mar_m * (COALESCE(b.b, 0) + o.it_oh + o.b_oh) AS mar
    FROM obi o
    LEFT JOIN (SELECT period, datacenter, app_name, SUM(bup) AS b FROM split GROUP BY 1, 2, 3) b
      ON b.period = o.period AND b.datacenter = o.datacenter AND b.app_name = o.app_name
    LEFT JOIN (SELECT period, datacenter, loc_m, mar_m FROM (
                   SELECT l.period, l.datacenter, e.loc_m, e.mar_m,
                          ROW_NUMBER() OVER (PARTITION BY l.period, l.datacenter ORDER BY e.country) AS rn
                   FROM (SELECT DISTINCT period, datacenter, locationname FROM server_inventory
                         WHERE datacenter IS NOT NULL AND locationname IS NOT NULL) l
                   JOIN emission_factors e ON e.country = l.locationname) q WHERE rn = 1) f
      ON f.period = o.period AND f.datacenter = o.datacenter""",
              extra=SPLIT_CTES + [("split", SPLIT_SQL)] + [
                  ("placed", PLACED_INSTANCES_SQL),
                  ("per_app", "SELECT period, datacenter, app_name, COUNT(DISTINCT instance_id) AS instances "
                              "FROM placed GROUP BY 1, 2, 3"),
                  ("tot", "SELECT period, datacenter, COUNT(DISTINCT instance_id) AS total FROM placed GROUP BY 1, 2"),
                  ("gap", GAP_SQL),
                  ("obi", "SELECT p.period, p.datacenter, p.app_name, p.instances, "
                          "CAST(p.instances AS DOUBLE) / t.total * g.gap AS it_oh, "
                          "CAST(p.instances AS DOUBLE) / t.total * g.building_energy AS b_oh "
                          "FROM per_app p JOIN tot t ON t.period = p.period AND t.datacenter = p.datacenter "
                          "JOIN gap g ON g.period = p.period AND g.datacenter = p.datacenter"),
              ]),
    [("period", "date"), ("datacenter", "string"), ("app_name", "string"), ("instances", "bigint"),
     ("bup", "double"), ("it_oh", "double"), ("b_oh", "double"), ("tot_energy", "double"),
     ("loc", "double"), ("mar", "double")],
)

METERING_COVERAGE_SQL = rounded_select(
    with_ctes(["server_energy"], """
    SELECT period, datacenter, COUNT(DISTINCT servername) AS servers,
           COUNT(DISTINCT CASE WHEN origin = 'actual' THEN servername END) AS metered,
           CAST(COUNT(DISTINCT CASE WHEN origin = 'actual' THEN servername END) AS DOUBLE)
             / NULLIF(COUNT(DISTINCT servername), 0) AS metered_share,
           COALESCE(SUM(CASE WHEN origin = 'actual' THEN bup END), 0) AS actual_bup,
           COALESCE(SUM(CASE WHEN origin = 'rated' THEN bup END), 0) AS rated_bup
    FROM server_energy GROUP BY 1, 2"""),
    [("period", "date"), ("datacenter", "string"), ("servers", "bigint"), ("metered", "bigint"),
     ("metered_share", "double"), ("actual_bup", "double"), ("rated_bup", "double")],
)

DC_ENERGY_BALANCE_SQL = rounded_select(
    with_ctes(["carbon_report"], """
    SELECT k.period, k.datacenter, m.datacenter IS NOT NULL AS has_meter,
           m.it_energy + m.building_energy AS metered, COALESCE(r.r, 0) AS reported,
           COALESCE(r.r, 0) - (m.it_energy + m.building_energy) AS diff
    FROM (SELECT DISTINCT period, datacenter FROM server_inventory WHERE datacenter IS NOT NULL
          UNION SELECT period, datacenter FROM dc_meters) k
    LEFT JOIN dc_meters m ON m.period = k.period AND m.datacenter = k.datacenter
    LEFT JOIN (SELECT period, datacenter, SUM(tot_energy) AS r FROM carbon_report
               WHERE datacenter IS NOT NULL GROUP BY 1, 2) r
      ON r.period = k.period AND r.datacenter = k.datacenter"""),
    [("period", "date"), ("datacenter", "string"), ("has_meter", "boolean"), ("metered", "double"),
     ("reported", "double"), ("diff", "double")],
)

POLL_COMPLETENESS_SQL = rounded_select(
    f"""
    SELECT g.period, g.servername, g.readings, g.distinct_ts, g.mm, CAST(72 AS INTEGER) AS expected,
           CASE WHEN g.distinct_ts > 72 THEN 'over' WHEN g.distinct_ts < 72 THEN 'gap' ELSE 'complete' END
             AS status
    FROM (SELECT {utc_date('ts')} AS period, servername, COUNT(*) AS readings,
                 COUNT(DISTINCT ts) AS distinct_ts, SUM(intervalinmin) AS mm
          FROM power_readings WHERE servername IS NOT NULL GROUP BY 1, 2) g
    WHERE EXISTS (SELECT 1 FROM server_inventory s WHERE s.period = g.period AND s.servername = g.servername)""",
    [("period", "date"), ("servername", "string"), ("readings", "bigint"), ("distinct_ts", "bigint"),
     ("mm", "double"), ("expected", "int"), ("status", "string")],
)

DUPLICATE_READINGS_SQL = """
    SELECT ts, servername, minconsumedwatts, averageconsumedwatts, maxconsumedwatts, intervalinmin,
           COUNT(*) AS copies
    FROM power_readings GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(*) > 1"""

UNKNOWN_READING_SERVERS_SQL = with_ctes(["daily_power"], """
    SELECT d.period, d.servername, d.n_readings AS readings, n.nm AS near_match
    FROM daily_power d
    LEFT JOIN (SELECT period, lower(trim(servername)) AS k, MIN(servername) AS nm FROM server_inventory
               WHERE servername IS NOT NULL GROUP BY 1, 2) n
      ON n.period = d.period AND n.k = lower(trim(d.servername))
    WHERE NOT EXISTS (SELECT 1 FROM server_inventory s
                      WHERE s.period = d.period AND s.servername = d.servername)""")

SNAPSHOT_NAMES_SQL = """
    SELECT DISTINCT period, 'host' AS kind, servername AS name FROM server_inventory
    WHERE servername IS NOT NULL
    UNION
    SELECT DISTINCT period, 'vm', vm_name FROM vm_inventory WHERE vm_name IS NOT NULL"""

UTILISATION_QUALITY_SQL = with_ctes([], f"""
    SELECT x.period, x.kind, COUNT(*) AS names,
           SUM(CASE WHEN pm.n IS NULL THEN 1 ELSE 0 END) AS missing,
           SUM(CASE WHEN pm.n IS NULL AND fm.f < {month('x.period')} THEN 1 ELSE 0 END) AS stale,
           SUM(CASE WHEN pm.n >= 2 THEN 1 ELSE 0 END) AS doubled,
           SUM(CASE WHEN pm.has_null = 1 THEN 1 ELSE 0 END) AS null_value,
           SUM(CASE WHEN pm.oor = 1 THEN 1 ELSE 0 END) AS out_of_range
    FROM names x
    LEFT JOIN pm ON pm.servername = x.name AND pm.m = {month('x.period')}
    LEFT JOIN fm ON fm.servername = x.name
    GROUP BY 1, 2""", extra=[
    ("names", SNAPSHOT_NAMES_SQL),
    ("pm", f"SELECT servername, {month('period')} AS m, COUNT(*) AS n, "
           "MAX(CASE WHEN cpu_util IS NULL THEN 1 ELSE 0 END) AS has_null, "
           "MAX(CASE WHEN cpu_util < 0 OR cpu_util > 100 THEN 1 ELSE 0 END) AS oor "
           "FROM cpu_utilisation GROUP BY 1, 2"),
    ("fm", f"SELECT servername, MIN({month('period')}) AS f FROM cpu_utilisation GROUP BY 1"),
])

SERVER_CHURN_SQL = with_ctes([], """
    SELECT s.d AS period, s.kind, n.name, 'added' AS change
    FROM steps s JOIN names n ON n.kind = s.kind AND n.period = s.d
    WHERE s.p IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM names o WHERE o.kind = s.kind AND o.period = s.p AND o.name = n.name)
    UNION ALL
    SELECT s.d, s.kind, n.name, 'removed'
    FROM steps s JOIN names n ON n.kind = s.kind AND n.period = s.p
    WHERE s.p IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM names o WHERE o.kind = s.kind AND o.period = s.d AND o.name = n.name)""", extra=[
    ("names", SNAPSHOT_NAMES_SQL),
    ("days", "SELECT DISTINCT 'host' AS kind, period FROM server_inventory "
             "UNION SELECT DISTINCT 'vm', period FROM vm_inventory"),
    ("steps", "SELECT kind, period AS d, LAG(period) OVER (PARTITION BY kind ORDER BY period) AS p FROM days"),
])

VM_PLACEMENT_CONFLICTS_SQL = """
    WITH vh AS (SELECT DISTINCT period, vm_name, servername FROM vm_inventory
                WHERE vm_name IS NOT NULL AND servername IS NOT NULL),
    inv AS (SELECT DISTINCT period, servername FROM server_inventory WHERE servername IS NOT NULL),
    g AS (SELECT vh.period, vh.vm_name, COUNT(*) AS hosts,
                 SUM(CASE WHEN inv.servername IS NULL THEN 1 ELSE 0 END) AS unknown_hosts
          FROM vh LEFT JOIN inv ON inv.period = vh.period AND inv.servername = vh.servername
          GROUP BY 1, 2)
    SELECT period, vm_name, hosts, unknown_hosts,
           CASE WHEN hosts > 1 THEN 'several_hosts' ELSE 'unknown_host' END AS problem
    FROM g WHERE hosts > 1 OR unknown_hosts > 0"""

POOL_PRECONDITION_VIOLATIONS_SQL = """
    SELECT period, 'locations' AS check_name, datacenter || '/' || type AS subject,
           COUNT(DISTINCT locationname) AS n
    FROM server_inventory
    WHERE datacenter IS NOT NULL AND type IS NOT NULL AND locationname IS NOT NULL
    GROUP BY period, datacenter, type HAVING COUNT(DISTINCT locationname) > 1
    UNION ALL
    SELECT period, 'cluster_span', clustername, COUNT(*)
    FROM (SELECT DISTINCT period, clustername, datacenter, type FROM server_inventory
          WHERE clustername IS NOT NULL) d
    GROUP BY period, clustername HAVING COUNT(*) > 1"""

EMISSION_FACTOR_COVERAGE_SQL = rounded_select(
    with_ctes(["server_energy"], """
    SELECT l.datacenter, l.locationname, l.days, COALESCE(b.b, 0) AS bup, n.nm AS near_match
    FROM (SELECT datacenter, locationname, COUNT(DISTINCT period) AS days FROM server_inventory
          WHERE datacenter IS NOT NULL AND locationname IS NOT NULL GROUP BY 1, 2) l
    LEFT JOIN (SELECT datacenter, locationname, SUM(bup) AS b FROM server_energy GROUP BY 1, 2) b
      ON b.datacenter = l.datacenter AND b.locationname = l.locationname
    LEFT JOIN (SELECT lower(trim(country)) AS k, MIN(country) AS nm FROM emission_factors GROUP BY 1) n
      ON n.k = lower(trim(l.locationname))
    WHERE NOT EXISTS (SELECT 1 FROM emission_factors e WHERE e.country = l.locationname)"""),
    [("datacenter", "string"), ("locationname", "string"), ("days", "bigint"), ("bup", "double"),
     ("near_match", "string")],
)

CLUSTER_ENERGY_BALANCE_SQL = rounded_select(
    with_ctes(["vm_energy"], """
    SELECT c.period, c.clustername, COALESCE(h.hosts, 0) AS hosts,
           COALESCE(h.hwv, 0) AS hosts_without_vms, c.cluster_bup, c.tot_pf,
           COALESCE(a.a, 0) AS allocated, c.cluster_bup - COALESCE(a.a, 0) AS lost
    FROM cluster_totals c
    LEFT JOIN (SELECT h.period, h.clustername, COUNT(*) AS hosts,
                      SUM(CASE WHEN w.servername IS NULL THEN 1 ELSE 0 END) AS hwv
               FROM (SELECT DISTINCT period, clustername, servername FROM server_energy
                     WHERE clustername IS NOT NULL) h
               LEFT JOIN (SELECT DISTINCT period, servername FROM vm_weights) w
                 ON w.period = h.period AND w.servername = h.servername
               GROUP BY 1, 2) h
      ON h.period = c.period AND h.clustername = c.clustername
    LEFT JOIN (SELECT period, clustername, SUM(bup) AS a FROM vm_energy
               WHERE clustername IS NOT NULL GROUP BY 1, 2) a
      ON a.period = c.period AND a.clustername = c.clustername"""),
    [("period", "date"), ("clustername", "string"), ("hosts", "bigint"), ("hosts_without_vms", "bigint"),
     ("cluster_bup", "double"), ("tot_pf", "double"), ("allocated", "double"), ("lost", "double")],
)

POWER_FACTOR_CHECK_SQL = rounded_select(
    with_ctes(["daily_power"], f"""
    SELECT {pf_sql('u.cpu_util')} AS pf, COUNT(*) AS pairs, AVG(d.acw / s.watts) AS mean_ratio,
           MIN(d.acw / s.watts) AS min_ratio, MAX(d.acw / s.watts) AS max_ratio
    FROM server_inventory s
    JOIN daily_power d ON d.period = s.period AND d.servername = s.servername
    JOIN cpu_utilisation u ON u.servername = s.servername AND {month('u.period')} = {month('s.period')}
    WHERE s.servername IS NOT NULL AND s.watts > 0 AND d.acw IS NOT NULL AND u.cpu_util IS NOT NULL
    GROUP BY 1"""),
    [("pf", "double"), ("pairs", "bigint"), ("mean_ratio", "double"), ("min_ratio", "double"),
     ("max_ratio", "double")],
)

SERVER_ATTRIBUTION_SQL = """
    SELECT period, servername, datacenter, type FROM (
        SELECT period, servername, datacenter, type,
               ROW_NUMBER() OVER (PARTITION BY period, servername
                                  ORDER BY datacenter ASC NULLS LAST, type ASC NULLS LAST) AS rn
        FROM server_inventory WHERE servername IS NOT NULL) q
    WHERE rn = 1"""

HOURLY_POWER_PROFILE_SQL = rounded_select(
    with_ctes([], f"""
    SELECT date_trunc('hour', r.ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
           a.datacenter, a.type, COUNT(*) AS readings, COUNT(DISTINCT r.servername) AS servers,
           AVG(r.averageconsumedwatts) AS avg_watts, MAX(r.maxconsumedwatts) AS max_watts
    FROM power_readings r
    JOIN attr a ON a.period = {utc_date('r.ts')} AND a.servername = r.servername
    GROUP BY 1, 2, 3""", extra=[("attr", SERVER_ATTRIBUTION_SQL)]),
    [("hour", "timestamp"), ("datacenter", "string"), ("type", "string"), ("readings", "bigint"),
     ("servers", "bigint"), ("avg_watts", "double"), ("max_watts", "double")],
)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and day, how many readings landed after the daily stream had closed the day."""
    use_utc(spark)
    return rounded(lateness.late_readings(spark.read.parquet(f"{data_dir}/reading_landings.parquet")))


LATE_READINGS_SQL = """
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS period, servername, COUNT(*) AS readings,
           COUNT(*) FILTER (landed_at >= (date_trunc('day', ts AT TIME ZONE 'UTC') + INTERVAL 4 DAY) AT TIME ZONE 'UTC') AS late,
           ROUND(late / readings, 9) AS late_share
    FROM reading_landings GROUP BY 1, 2"""


def _methodology_sql() -> str:
    from energy_ledger.plans.sql_parts import CTES

    def on_rated(name: str) -> str:
        return CTES[name].replace("server_inventory", "rated_servers")

    resolved = RESOLVE_EMISSION_FACTORS_SQL
    parts = [
        ("rated_servers", """
            SELECT s.period, s.clustername, s.servername, s.type, s.datacenter, s.locationname,
                   COALESCE(h.max_watts, s.watts) AS watts
            FROM server_inventory s
            LEFT JOIN (SELECT servername, MAX(max_watts) AS max_watts FROM hardware_inventory
                       WHERE servername IS NOT NULL GROUP BY 1) h ON h.servername = s.servername"""),
        ("fill", MONTH_MEANS_SQL),
        ("daily_power", CTES["daily_power"]),
        ("actual_energy", on_rated("actual_energy")),
        ("unmetered_servers", on_rated("unmetered_servers")),
        ("rated_energy", f"""
            SELECT s.period, 'rated' AS origin, s.datacenter, s.type, s.clustername, s.servername,
                   s.locationname, s.watts AS acw, CAST(0.0 AS DOUBLE) AS mm,
                   {pf_sql('COALESCE(u.cpu_util, f.v)')} * s.watts * 1440 / 60 / 1000000 AS bup
            FROM unmetered_servers s
            LEFT JOIN cpu_utilisation u
              ON u.servername = s.servername AND {month('u.period')} = {month('s.period')}
            LEFT JOIN fill f ON f.kind = 'host' AND f.m = {month('s.period')}"""),
        ("server_energy", CTES["server_energy"]),
        ("vm_weights", f"""
            SELECT v.period, v.servername, v.vm_name, h.clustername, v.cpu_cores,
                   COALESCE(u.cpu_util, f.v) AS cpu_util,
                   {pf_sql('COALESCE(u.cpu_util, f.v)')} AS pf,
                   v.cpu_cores * {pf_sql('COALESCE(u.cpu_util, f.v)')} AS weight
            FROM vm_inventory v
            LEFT JOIN cpu_utilisation u
              ON u.servername = v.vm_name AND {month('u.period')} = {month('v.period')}
            LEFT JOIN fill f ON f.kind = 'vm' AND f.m = {month('v.period')}
            LEFT JOIN rated_servers h ON h.period = v.period AND h.servername = v.servername"""),
        ("cluster_totals", CTES["cluster_totals"]),
        ("vm_energy", CTES["vm_energy"]),
        ("allocated", """
            SELECT * FROM vm_energy WHERE clustername IS NOT NULL
            UNION ALL
            SELECT p.period, p.datacenter, p.type, p.clustername, p.servername, p.locationname,
                   CASE WHEN COALESCE(h.host_pf, 0) <> 0 THEN w.vm_name END AS vm_name,
                   CASE WHEN COALESCE(h.host_pf, 0) <> 0 THEN p.bup * w.weight / h.host_pf ELSE p.bup END
                     AS bup
            FROM server_energy p
            LEFT JOIN (SELECT period, servername, SUM(weight) AS host_pf FROM vm_weights GROUP BY 1, 2) h
              ON h.period = p.period AND h.servername = p.servername
            LEFT JOIN vm_weights w
              ON COALESCE(h.host_pf, 0) <> 0 AND w.period = p.period AND w.servername = p.servername
            WHERE p.clustername IS NULL"""),
        ("dc_power_split", on_rated("dc_power_split")),
        ("bottom_up_by_type", CTES["bottom_up_by_type"]),
        ("overhead_pools", CTES["overhead_pools"]),
        ("resolved", f"SELECT country, loc_m, mar_m FROM ({resolved}) r"),
        ("report", CTES["carbon_report"].replace("FROM vm_energy v", "FROM allocated v").replace(
            "LEFT JOIN emission_factors e", "LEFT JOIN resolved e")),
    ]
    body = "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in parts) + "\nSELECT * FROM report"
    from energy_ledger.plans.energy_jobs import REPORT_COLS

    return rounded_select(body, REPORT_COLS)


CARBON_REPORT_METHODOLOGY_SQL = _methodology_sql()


def energy_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metered server and day: the report's stretched-mean energy against observed interval energy."""
    t = tables_for(spark, data_dir)
    return rounded(energy.measured_energy_methods(t.server_inventory, t.power_readings))


ENERGY_METHOD_GAP_SQL = rounded_select(
    f"""
    SELECT g.period, g.servername, i.datacenter, g.acw * 1440 / 60 / 1000000 AS bup, g.observed, g.minutes,
           g.acw * 1440 / 60 / 1000000 - g.observed AS difference,
           g.observed / NULLIF(g.acw * 1440 / 60 / 1000000, 0) AS ratio
    FROM (SELECT {utc_date('ts')} AS period, servername, AVG(averageconsumedwatts) AS acw,
                 SUM(CASE WHEN averageconsumedwatts IS NOT NULL AND intervalinmin IS NOT NULL
                          THEN averageconsumedwatts * intervalinmin / 60 * 0.000001 END) AS observed,
                 SUM(CASE WHEN averageconsumedwatts IS NOT NULL AND intervalinmin IS NOT NULL
                          THEN intervalinmin END) AS minutes
          FROM power_readings WHERE servername IS NOT NULL GROUP BY 1, 2) g
    JOIN (SELECT period, servername, MIN(datacenter) AS datacenter FROM server_inventory
          WHERE servername IS NOT NULL GROUP BY 1, 2) i
      ON i.period = g.period AND i.servername = g.servername
    WHERE g.acw IS NOT NULL""",
    [("period", "date"), ("servername", "string"), ("datacenter", "string"), ("bup", "double"),
     ("observed", "double"), ("minutes", "double"), ("difference", "double"), ("ratio", "double")],
)
