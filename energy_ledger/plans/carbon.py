"""The carbon report: from the six inputs to daily energy and CO2e per workload.

Steps, all keyed by ``period`` so one plan covers any number of days:

1. bottom-up server energy (measured or rated),
2. cluster energy split over VMs,
3. rated-watt shares per data centre and type,
4. overhead pools from the facility meters,
5. overheads apportioned to workloads and converted to emissions.

:func:`carbon_report` composes these lazily. :func:`run_carbon_report`
writes each stage as a table partitioned by day (replacing only the days
computed) and reads it back, so the energy table that feeds three later
steps is computed once.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_ledger.operators import allocation, emissions, energy, mapping, overheads
from energy_ledger.session import scratch_path, shared_table, use_utc
from energy_ledger.sources.stages import materialise, read_stage
from energy_ledger.sources.tables import Tables


#: The tables by day that a stored report consists of.
STAGES = ("server_energy", "vm_energy", "dc_power_split", "overhead_pools", "carbon_report")


@dataclass
class ReportInputs:
    """The six tables the report reads."""

    readings: DataFrame
    servers: DataFrame
    utilisation: DataFrame
    vms: DataFrame
    dc_meters: DataFrame
    factors: DataFrame

    @classmethod
    def from_tables(cls, t: Tables) -> "ReportInputs":
        return cls(
            readings=t.power_readings,
            servers=t.server_inventory,
            utilisation=t.cpu_utilisation,
            vms=t.vm_inventory,
            dc_meters=t.dc_meters,
            factors=t.emission_factors,
        )

    def restricted(self, start: str | None, end: str | None) -> "ReportInputs":
        """Limit the daily tables to ``start <= period < end``; readings by raw ``ts``."""
        pcond = energy.period_range(F.col("period"), start, end)
        tcond = energy.utc_day_range(F.col("ts"), start, end)
        if pcond is None:
            return self
        return ReportInputs(
            readings=self.readings.filter(tcond),
            servers=self.servers.filter(pcond),
            utilisation=self.utilisation,
            vms=self.vms.filter(pcond),
            dc_meters=self.dc_meters.filter(pcond),
            factors=self.factors,
        )

    def on_days(self, days: list[dt.date]) -> "ReportInputs":
        """Limit the daily tables to some days; readings by the UTC day of ``ts``."""
        if not days:
            start = end = "1970-01-01"
        else:
            start, end = str(min(days)), str(max(days) + dt.timedelta(days=1))
        near, chosen = self.restricted(start, end), F.col("period").isin(days)
        return replace(
            near,
            readings=near.readings.filter(F.to_date("ts").isin(days)),
            servers=near.servers.filter(chosen),
            vms=near.vms.filter(chosen),
            dc_meters=near.dc_meters.filter(chosen),
        )


def report_from_stages(vm_energy: DataFrame, pools: DataFrame, factors: DataFrame, *more: str) -> DataFrame:
    """Apportion overheads to VM energy rows and add emissions; ``more`` are columns to keep besides the report's."""
    pools_f = emissions.attach_factors(pools, factors)
    apportioned = overheads.apportion_overheads(vm_energy, pools_f)
    return emissions.emissions(apportioned).select(*emissions.REPORT_COLUMNS, *more)


def carbon_report(
    inputs: ReportInputs,
    start: str | None = None,
    end: str | None = None,
    reuse_energy: bool = True,
    measured: str = "mean",
    one_location_per_pool: bool = False,
    bottom_up: DataFrame | None = None,
    with_factors: bool = False,
) -> DataFrame:
    """Daily energy and CO2e per VM or host.

    Bottom-up energy feeds the VM split (twice) and the overhead pools, so
    with ``reuse_energy`` it is computed once into a table in the shared
    checkpoint folder; the rest stays one lazy plan. Without it the whole
    report is lazy and the readings are aggregated once per branch.
    ``measured`` picks how metered servers' energy is taken (see
    :func:`energy_ledger.operators.energy.server_energy`).
    ``one_location_per_pool`` keys overhead pools by data centre and type
    only (see :func:`energy_ledger.operators.overheads.bottom_up_by_pool`).
    ``bottom_up`` is server energy that the caller has computed already.
    ``with_factors`` adds each row's emission factors, ``loc_m`` and ``mar_m``.
    """
    i = inputs.restricted(start, end)
    e = bottom_up
    if e is None:
        e = energy.server_energy(i.servers, i.readings, i.utilisation, measured=measured)
        e = shared_table(e, "server-energy") if reuse_energy else e
    w = allocation.vm_weights(i.vms, i.utilisation, i.servers)
    v = allocation.allocate_to_vms(e, w)
    shares = overheads.rated_power_share(i.servers)
    by_type = overheads.bottom_up_by_pool(e) if one_location_per_pool else overheads.bottom_up_by_type(e)
    pools = overheads.overhead_pools(i.dc_meters, by_type, shares)
    return report_from_stages(v, pools, i.factors, *(("loc_m", "mar_m") if with_factors else ()))


def run_carbon_report(
    inputs: ReportInputs,
    out_dir: str,
    start: str | None = None,
    end: str | None = None,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Run the report with every stage written under ``out_dir``, partitioned by day.

    Writes ``server_energy``, ``vm_energy``, ``dc_power_split``,
    ``overhead_pools`` and ``carbon_report``. Rerunning a day replaces that
    day only. ``days`` lists single days in place of a range. Returns the
    report read back from storage.
    """
    if days is None:
        i, computed = inputs.restricted(start, end), energy.period_range(F.col("period"), start, end)
    else:
        i, computed = inputs.on_days(days), F.col("period").isin(days)

    def stage(df: DataFrame, name: str) -> DataFrame:
        return materialise(df, os.path.join(out_dir, name), where=computed)

    e = stage(energy.server_energy(i.servers, i.readings, i.utilisation), "server_energy")
    w = allocation.vm_weights(i.vms, i.utilisation, i.servers)
    v = stage(allocation.allocate_to_vms(e, w), "vm_energy")
    shares = stage(overheads.rated_power_share(i.servers), "dc_power_split")
    pools = stage(overheads.overhead_pools(i.dc_meters, overheads.bottom_up_by_type(e), shares), "overhead_pools")
    report = stage(report_from_stages(v, pools, i.factors), "carbon_report")
    return report if computed is None else read_stage(report.sparkSession, os.path.join(out_dir, "carbon_report"),
                                                   report.schema)


def carbon_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon report for every day of the inventory, stages written to the checkpoint folder."""
    use_utc(spark)
    inputs = ReportInputs.from_tables(Tables(spark, data_dir))
    return run_carbon_report(inputs, scratch_path(spark, "carbon-report"))


def methodology_report(inputs: ReportInputs, hardware: DataFrame, candidates: DataFrame) -> DataFrame:
    """The report as the written methodology describes it.

    Four substitutions on :func:`carbon_report`: rated watts come from the
    hardware inventory wherever watts are used (including the rated-power
    shares); missing utilisation is filled with the month's mean, hosts and
    VMs apart; unclustered hosts split their energy over their own VMs; and
    emission factors are resolved from candidates by tier hierarchy.
    """
    servers = mapping.servers_with_rated_power(inputs.servers, hardware)
    means = mapping.month_means(inputs.servers, inputs.vms, inputs.utilisation)
    e = shared_table(energy.server_energy(
        servers, inputs.readings, inputs.utilisation, fill=mapping.fill_for(means, "host")
    ), "server-energy")
    w = allocation.vm_weights(inputs.vms, inputs.utilisation, servers, fill=mapping.fill_for(means, "vm"))
    v = allocation.allocate_standalone_hosts(e, w)
    shares = overheads.rated_power_share(servers)
    pools = overheads.overhead_pools(inputs.dc_meters, overheads.bottom_up_by_type(e), shares)
    factors = emissions.resolve_emission_factors(candidates).select("country", "loc_m", "mar_m")
    return report_from_stages(v, pools, factors)
