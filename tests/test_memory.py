"""Snapshots are shuffled, not sent whole to every task, if their rows are large although their files are small."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from energy_ledger.operators import outages
from energy_ledger.plans import analysis_jobs, energy_jobs
from energy_ledger.session import FILE_FACTOR
from energy_ledger.sources.tables import SCHEMAS, load_table


def polling_outages(spark, folder):
    spans = outages.polled_spans(load_table(spark, "power_readings", folder))
    return outages.polling_outages(spans, load_table(spark, "server_inventory", folder))


JOBS = {
    "vm_energy": energy_jobs.vm_energy,
    "vm_weights": energy_jobs.vm_weights,
    "power_factor_check": analysis_jobs.power_factor_check,
    "unknown_reading_servers": analysis_jobs.unknown_reading_servers,
    "poll_completeness": analysis_jobs.poll_completeness,
    "overheads_by_instances": energy_jobs.overheads_by_instances,
    "energy_by_period": analysis_jobs.energy_by_period,
    "top_emitting_workloads": analysis_jobs.top_emitting_workloads,
    "service_energy_split": analysis_jobs.service_energy_split,
    "app_carbon_by_instances": analysis_jobs.app_carbon_by_instances,
    "app_energy_by_dc_fractions": analysis_jobs.app_energy_by_dc_fractions,
    "polling_outages": polling_outages,
}


@pytest.fixture(scope="module")
def estate(spark, tmp_path_factory):
    """Tables that all have a row for each of 3,000 hosts on each of 20 days."""
    folder = tmp_path_factory.mktemp("estate")
    days = F.explode(F.sequence(F.lit(dt.date(2025, 5, 1)), F.lit(dt.date(2025, 5, 20)))).alias("period")
    rows = spark.range(3000).select(days, F.format_string("host-%06d", "id").alias("servername"), F.format_string("vm-%06d", "id").alias("vm_name"))
    rows = rows.withColumn("ts", F.to_timestamp("period"))
    for table, schema in SCHEMAS.items():
        columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        rows.select(*columns).coalesce(1).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_snapshots_are_not_broadcast(spark, estate, capsys, job):
    before = {key: spark.conf.get(key, None) for key in (FILE_FACTOR, "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.unset(FILE_FACTOR)
    # The files have less than this and the rows have more.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "150k")
    try:
        JOBS[job](spark, estate).explain()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    plan = capsys.readouterr().out
    # Tables by country or data centre are small and may be broadcast.
    broadcast = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "servername#" in line]
    assert "SortMergeJoin" in plan and not broadcast
