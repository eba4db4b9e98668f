"""Jobs for bottom-up energy, VM allocation, overheads and the carbon report.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result with doubles rounded to 9 decimals.
The ``*_SQL`` constants state the same results as DuckDB SQL over views
named after the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from energy_ledger.functions.power_factor import power_factor
from energy_ledger.operators import allocation, energy, overheads
from energy_ledger.plans.carbon import ReportInputs, carbon_report, run_carbon_report
from energy_ledger.plans.common import rounded
from energy_ledger.plans.sql_parts import pf_sql, rounded_select, with_ctes
from energy_ledger.session import scratch_path, use_utc
from energy_ledger.sources.tables import Tables


def tables_for(spark: SparkSession, data_dir: str) -> Tables:
    """The input tables of ``data_dir``, with the session zone pinned to UTC."""
    use_utc(spark)
    return Tables(spark, data_dir)


def bottom_up_energy(t: Tables) -> DataFrame:
    """Bottom-up server energy of every inventory day (lazy)."""
    return energy.server_energy(t.server_inventory, t.power_readings, t.cpu_utilisation)


def vm_weight_rows(t: Tables) -> DataFrame:
    """VM weights of every inventory day (lazy)."""
    return allocation.vm_weights(t.vm_inventory, t.cpu_utilisation, t.server_inventory)


ENERGY_COLS = [
    ("period", "date"), ("origin", "string"), ("datacenter", "string"), ("type", "string"),
    ("clustername", "string"), ("servername", "string"), ("locationname", "string"),
    ("acw", "double"), ("mm", "double"), ("bup", "double"),
]


def power_factor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power factor of every utilisation row."""
    u = tables_for(spark, data_dir).cpu_utilisation
    return rounded(u.select("period", "servername", "cpu_util", power_factor("cpu_util").alias("pf")))


POWER_FACTOR_BANDS_SQL = rounded_select(
    f"SELECT period, servername, cpu_util, {pf_sql('cpu_util')} AS pf FROM cpu_utilisation",
    [("period", "date"), ("servername", "string"), ("cpu_util", "double"), ("pf", "double")],
)


def daily_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average watts, minutes measured and reading count per server and UTC day."""
    return rounded(energy.daily_power(tables_for(spark, data_dir).power_readings))


DAILY_POWER_SQL = rounded_select(
    with_ctes(["daily_power"], "SELECT * FROM daily_power"),
    [("period", "date"), ("servername", "string"), ("acw", "double"), ("mm", "double"),
     ("n_readings", "bigint")],
)


def actual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured daily energy of inventory servers with readings that day."""
    t = tables_for(spark, data_dir)
    return rounded(energy.actual_energy(t.server_inventory, energy.daily_power(t.power_readings)))


ACTUAL_ENERGY_SQL = rounded_select(with_ctes(["actual_energy"], "SELECT * FROM actual_energy"), ENERGY_COLS)


def unmetered_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows without measured energy that day."""
    t = tables_for(spark, data_dir)
    return rounded(energy.unmetered_servers(t.server_inventory, energy.daily_power(t.power_readings)))


UNMETERED_SERVERS_SQL = rounded_select(
    with_ctes(["unmetered_servers"], "SELECT * FROM unmetered_servers"),
    [("period", "date"), ("clustername", "string"), ("servername", "string"), ("type", "string"),
     ("datacenter", "string"), ("locationname", "string"), ("watts", "double")],
)


def utilisation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-month CPU utilisation of every host and VM snapshot row."""
    t = tables_for(spark, data_dir)
    return rounded(energy.utilisation_match(t.server_inventory, t.vm_inventory, t.cpu_utilisation))


UTILISATION_MATCH_SQL = rounded_select(
    """
    SELECT x.period, x.kind, x.name, u.cpu_util
    FROM (SELECT period, 'host' AS kind, servername AS name FROM server_inventory
          UNION ALL SELECT period, 'vm', vm_name FROM vm_inventory) x
    LEFT JOIN cpu_utilisation u
      ON u.servername = x.name
     AND CAST(date_trunc('month', u.period) AS DATE) = CAST(date_trunc('month', x.period) AS DATE)""",
    [("period", "date"), ("kind", "string"), ("name", "string"), ("cpu_util", "double")],
)


def rated_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated-power estimate of each unmetered server."""
    t = tables_for(spark, data_dir)
    unmetered = energy.unmetered_servers(t.server_inventory, energy.daily_power(t.power_readings))
    return rounded(energy.rated_energy(unmetered, t.cpu_utilisation))


RATED_ENERGY_SQL = rounded_select(with_ctes(["rated_energy"], "SELECT * FROM rated_energy"), ENERGY_COLS)


def server_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom-up daily energy of every named inventory server."""
    return rounded(bottom_up_energy(tables_for(spark, data_dir)))


SERVER_ENERGY_SQL = rounded_select(with_ctes(["server_energy"], "SELECT * FROM server_energy"), ENERGY_COLS)


def interval_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed energy (watts x interval) per server and UTC day."""
    return rounded(energy.interval_energy(tables_for(spark, data_dir).power_readings))


INTERVAL_ENERGY_SQL = rounded_select(
    """
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS period, servername,
           SUM(CASE WHEN averageconsumedwatts IS NOT NULL AND intervalinmin IS NOT NULL
                    THEN averageconsumedwatts * intervalinmin / 60 * 0.000001 END) AS energy,
           SUM(CASE WHEN averageconsumedwatts IS NOT NULL AND intervalinmin IS NOT NULL
                    THEN intervalinmin END) AS minutes
    FROM power_readings GROUP BY 1, 2""",
    [("period", "date"), ("servername", "string"), ("energy", "double"), ("minutes", "double")],
)


def vm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each VM's power factor, weight and host cluster per day."""
    return rounded(vm_weight_rows(tables_for(spark, data_dir)))


VM_WEIGHTS_SQL = rounded_select(
    with_ctes(["vm_weights"], "SELECT * FROM vm_weights"),
    [("period", "date"), ("servername", "string"), ("vm_name", "string"), ("clustername", "string"),
     ("cpu_cores", "double"), ("cpu_util", "double"), ("pf", "double"), ("weight", "double")],
)


def cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled host energy and total VM weight per cluster and day."""
    t = tables_for(spark, data_dir)
    return rounded(allocation.cluster_totals(bottom_up_energy(t), vm_weight_rows(t)))


CLUSTER_TOTALS_SQL = rounded_select(
    with_ctes(["cluster_totals"], "SELECT * FROM cluster_totals"),
    [("period", "date"), ("clustername", "string"), ("cluster_bup", "double"), ("tot_pf", "double")],
)

VM_ENERGY_COLS = [
    ("period", "date"), ("datacenter", "string"), ("type", "string"), ("clustername", "string"),
    ("servername", "string"), ("locationname", "string"), ("vm_name", "string"), ("bup", "double"),
]


def vm_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host energy expanded to VMs: clusters split by weight, other hosts unchanged."""
    t = tables_for(spark, data_dir)
    return rounded(allocation.allocate_to_vms(bottom_up_energy(t), vm_weight_rows(t)))


VM_ENERGY_SQL = rounded_select(with_ctes(["vm_energy"], "SELECT * FROM vm_energy"), VM_ENERGY_COLS)


def allocate_standalone_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """VM energy where unclustered hosts also split their energy over their own VMs."""
    t = tables_for(spark, data_dir)
    return rounded(allocation.allocate_standalone_hosts(bottom_up_energy(t), vm_weight_rows(t)))


ALLOCATE_STANDALONE_HOSTS_SQL = rounded_select(
    with_ctes(["vm_energy"], """
    SELECT * FROM vm_energy WHERE clustername IS NOT NULL
    UNION ALL
    SELECT p.period, p.datacenter, p.type, p.clustername, p.servername, p.locationname,
           CASE WHEN COALESCE(h.host_pf, 0) <> 0 THEN w.vm_name END AS vm_name,
           CASE WHEN COALESCE(h.host_pf, 0) <> 0 THEN p.bup * w.weight / h.host_pf ELSE p.bup END AS bup
    FROM server_energy p
    LEFT JOIN (SELECT period, servername, SUM(weight) AS host_pf FROM vm_weights GROUP BY 1, 2) h
      ON h.period = p.period AND h.servername = p.servername
    LEFT JOIN vm_weights w
      ON COALESCE(h.host_pf, 0) <> 0 AND w.period = p.period AND w.servername = p.servername
    WHERE p.clustername IS NULL"""),
    VM_ENERGY_COLS,
)


def dc_power_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated watts per data centre, day and type, and the type's share."""
    return rounded(overheads.rated_power_share(tables_for(spark, data_dir).server_inventory))


DC_POWER_SPLIT_SQL = rounded_select(
    with_ctes(["dc_power_split"], "SELECT * FROM dc_power_split"),
    [("period", "date"), ("datacenter", "string"), ("type", "string"), ("watts", "double"),
     ("pwr_perc", "double")],
)


def bottom_up_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host bottom-up energy per data centre, type and location for each day."""
    return rounded(overheads.bottom_up_by_type(bottom_up_energy(tables_for(spark, data_dir))))


BOTTOM_UP_BY_TYPE_SQL = rounded_select(
    with_ctes(["bottom_up_by_type"], "SELECT * FROM bottom_up_by_type"),
    [("period", "date"), ("datacenter", "string"), ("type", "string"), ("locationname", "string"),
     ("bup", "double")],
)


def overhead_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building energy and IT gap to apportion per metered data-centre day and type."""
    t = tables_for(spark, data_dir)
    e = bottom_up_energy(t)
    pools = overheads.overhead_pools(
        t.dc_meters, overheads.bottom_up_by_type(e), overheads.rated_power_share(t.server_inventory)
    )
    return rounded(pools)


OVERHEAD_POOLS_SQL = rounded_select(
    with_ctes(["overhead_pools"], "SELECT * FROM overhead_pools"),
    [("period", "date"), ("datacenter", "string"), ("locationname", "string"), ("type", "string"),
     ("it_energy", "double"), ("b_etba", "double"), ("bup", "double"), ("perc", "double"),
     ("it_etba", "double")],
)

REPORT_COLS = VM_ENERGY_COLS + [
    ("perc", "double"), ("it_oh", "double"), ("b_oh", "double"), ("tot_energy", "double"),
    ("loc", "double"), ("mar", "double"),
]


def carbon_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carbon report for every inventory day, with its stages written by day."""
    t = tables_for(spark, data_dir)
    report = run_carbon_report(ReportInputs.from_tables(t), scratch_path(spark, "carbon-report"))
    return rounded(report)


def report_rows(t: Tables, bottom_up: DataFrame | None = None) -> DataFrame:
    """The carbon report as a lazy plan over ``t`` (no stages written), from server energy if it is there already."""
    return carbon_report(ReportInputs.from_tables(t), bottom_up=bottom_up)


CARBON_REPORT_SQL = rounded_select(with_ctes(["carbon_report"], "SELECT * FROM carbon_report"), REPORT_COLS)


def interval_carbon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carbon report with metered servers' energy observed as watts x interval.

    Same rows, allocation and overheads as the carbon report; only a metered
    server's energy differs: the sum over its readings of average watts times
    polling interval, instead of the day's mean stretched to 24 hours. Missed
    polls therefore lower a server's energy (and raise the overhead pool the
    meters leave for the day), which shows how sensitive the report is to
    collector gaps.
    """
    t = tables_for(spark, data_dir)
    return rounded(carbon_report(ReportInputs.from_tables(t), measured="interval"))


def _interval_report_sql() -> str:
    from energy_ledger.plans.sql_parts import CTES, utc_date

    daily = f"""
        SELECT {utc_date('ts')} AS period, servername,
               AVG(averageconsumedwatts) AS acw, SUM(intervalinmin) AS mm,
               SUM(CASE WHEN averageconsumedwatts IS NOT NULL AND intervalinmin IS NOT NULL
                        THEN averageconsumedwatts * intervalinmin / 60 * 0.000001 END) AS observed
        FROM power_readings GROUP BY 1, 2"""
    stretched = "d.acw * 1440 / 60 / 1000000 AS bup"
    assert stretched in CTES["actual_energy"]
    actual = CTES["actual_energy"].replace(stretched, "d.observed AS bup")
    rest = ["unmetered_servers", "rated_energy", "server_energy", "vm_weights", "cluster_totals",
            "vm_energy", "dc_power_split", "bottom_up_by_type", "overhead_pools", "carbon_report"]
    parts = [("daily_power", daily), ("actual_energy", actual)] + [(n, CTES[n]) for n in rest]
    body = "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in parts) + "\nSELECT * FROM carbon_report"
    return rounded_select(body, REPORT_COLS)


INTERVAL_CARBON_REPORT_SQL = _interval_report_sql()


def single_pool_carbon_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carbon report with one overhead pool per data-centre day and type.

    Where a type's servers in one data centre carry more than one location
    name, the carbon report forms a pool per location and repeats each of
    the type's workloads against every one of them. Here the pool takes all
    of the type's bottom-up energy and the location holding most of it, so
    each workload appears once and the data centre's rows add up to its
    meters even on such inventory. On inventory with one location per data
    centre and type the result equals the carbon report.
    """
    t = tables_for(spark, data_dir)
    return rounded(carbon_report(ReportInputs.from_tables(t), one_location_per_pool=True))


def _single_pool_report_sql() -> str:
    from energy_ledger.plans.sql_parts import CTES

    by_pool = """
        SELECT period, datacenter, type, locationname, bup FROM (
            SELECT period, datacenter, type, locationname,
                   SUM(bup) OVER (PARTITION BY period, datacenter, type) AS bup,
                   ROW_NUMBER() OVER (PARTITION BY period, datacenter, type
                                      ORDER BY locationname IS NULL, bup DESC NULLS LAST,
                                               locationname ASC NULLS LAST) AS rn
            FROM (SELECT period, datacenter, type, locationname, SUM(bup) AS bup
                  FROM server_energy GROUP BY 1, 2, 3, 4) g
        ) r WHERE rn = 1"""
    names = ["daily_power", "actual_energy", "unmetered_servers", "rated_energy", "server_energy",
             "vm_weights", "cluster_totals", "vm_energy", "dc_power_split"]
    parts = [(n, CTES[n]) for n in names] + [("bottom_up_by_type", by_pool)]
    parts += [(n, CTES[n]) for n in ("overhead_pools", "carbon_report")]
    body = "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in parts) + "\nSELECT * FROM carbon_report"
    return rounded_select(body, REPORT_COLS)


SINGLE_POOL_CARBON_REPORT_SQL = _single_pool_report_sql()


def data_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered IT energy minus the bottom-up estimate, with coverage, per data-centre day."""
    t = tables_for(spark, data_dir)
    return rounded(overheads.data_gap(t.dc_meters, bottom_up_energy(t)))


DATA_GAP_SQL = rounded_select(
    with_ctes(["server_energy"], """
    SELECT m.period, m.datacenter, m.it_energy, COALESCE(b.bu, 0) AS bottom_up,
           m.it_energy - COALESCE(b.bu, 0) AS gap,
           COALESCE(b.bu, 0) / NULLIF(m.it_energy, 0) AS coverage
    FROM dc_meters m
    LEFT JOIN (SELECT period, datacenter, SUM(bup) AS bu FROM server_energy GROUP BY 1, 2) b
      ON b.period = m.period AND b.datacenter = m.datacenter"""),
    [("period", "date"), ("datacenter", "string"), ("it_energy", "double"), ("bottom_up", "double"),
     ("gap", "double"), ("coverage", "double")],
)


def overheads_by_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data-centre day's IT gap and building energy spread by category fractions."""
    t = tables_for(spark, data_dir)
    return rounded(overheads.overheads_by_fractions(overheads.data_gap_detail(t.dc_meters, bottom_up_energy(t))))


def _fractions_values() -> str:
    return ", ".join(f"('{k}', CAST({v!r} AS DOUBLE))" for k, v in overheads.DEFAULT_FRACTIONS.items())


OVERHEADS_BY_FRACTIONS_SQL = rounded_select(
    with_ctes(["server_energy"], f"""
    SELECT m.period, m.datacenter, f.category, f.fraction,
           (m.it_energy - COALESCE(b.bu, 0)) * f.fraction AS it_oh,
           m.building_energy * f.fraction AS b_oh
    FROM dc_meters m
    LEFT JOIN (SELECT period, datacenter, SUM(bup) AS bu FROM server_energy GROUP BY 1, 2) b
      ON b.period = m.period AND b.datacenter = m.datacenter
    JOIN (VALUES {_fractions_values()}) AS f(category, fraction) ON TRUE"""),
    [("period", "date"), ("datacenter", "string"), ("category", "string"), ("fraction", "double"),
     ("it_oh", "double"), ("b_oh", "double")],
)


def overheads_by_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data-centre day's IT gap and building energy apportioned by instance counts."""
    t = tables_for(spark, data_dir)
    gap = overheads.data_gap_detail(t.dc_meters, bottom_up_energy(t))
    placement = overheads.workload_placement(t.server_inventory, t.vm_inventory)
    return rounded(overheads.overheads_by_instances(gap, placement, t.app_instances))


PLACED_INSTANCES_SQL = """
    SELECT DISTINCT w.period, w.datacenter, a.app_name, a.instance_id
    FROM (SELECT DISTINCT period, datacenter, servername AS workload FROM server_inventory
          WHERE servername IS NOT NULL
          UNION
          SELECT DISTINCT v.period, h.datacenter, v.vm_name
          FROM vm_inventory v JOIN server_inventory h
            ON h.period = v.period AND h.servername = v.servername
          WHERE v.vm_name IS NOT NULL) w
    JOIN app_instances a ON a.servername = w.workload"""

GAP_SQL = """
    SELECT m.period, m.datacenter, m.it_energy - COALESCE(b.bu, 0) AS gap, m.building_energy
    FROM dc_meters m
    LEFT JOIN (SELECT period, datacenter, SUM(bup) AS bu FROM server_energy GROUP BY 1, 2) b
      ON b.period = m.period AND b.datacenter = m.datacenter"""

OVERHEADS_BY_INSTANCES_SQL = rounded_select(
    with_ctes(["server_energy"], """
    SELECT p.period, p.datacenter, p.app_name, p.instances,
           CAST(p.instances AS DOUBLE) / t.total AS share,
           CAST(p.instances AS DOUBLE) / t.total * g.gap AS it_oh,
           CAST(p.instances AS DOUBLE) / t.total * g.building_energy AS b_oh
    FROM per_app p
    JOIN tot t ON t.period = p.period AND t.datacenter = p.datacenter
    JOIN gap g ON g.period = p.period AND g.datacenter = p.datacenter""", extra=[
        ("placed", PLACED_INSTANCES_SQL),
        ("per_app", "SELECT period, datacenter, app_name, COUNT(DISTINCT instance_id) AS instances "
                    "FROM placed GROUP BY 1, 2, 3"),
        ("tot", "SELECT period, datacenter, COUNT(DISTINCT instance_id) AS total FROM placed GROUP BY 1, 2"),
        ("gap", GAP_SQL),
    ]),
    [("period", "date"), ("datacenter", "string"), ("app_name", "string"), ("instances", "bigint"),
     ("share", "double"), ("it_oh", "double"), ("b_oh", "double")],
)
