"""Each job against its SQL statement, on the sf0.01 tables and the odd-rows copy."""

import os

import pytest

from energy_ledger.plans import analysis_jobs as aj
from energy_ledger.plans import energy_jobs as ej
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("power_factor_bands", ej.power_factor_bands, ej.POWER_FACTOR_BANDS_SQL),
    ("daily_power", ej.daily_power, ej.DAILY_POWER_SQL),
    ("actual_energy", ej.actual_energy, ej.ACTUAL_ENERGY_SQL),
    ("unmetered_servers", ej.unmetered_servers, ej.UNMETERED_SERVERS_SQL),
    ("utilisation_match", ej.utilisation_match, ej.UTILISATION_MATCH_SQL),
    ("rated_energy", ej.rated_energy, ej.RATED_ENERGY_SQL),
    ("server_energy", ej.server_energy, ej.SERVER_ENERGY_SQL),
    ("interval_energy", ej.interval_energy, ej.INTERVAL_ENERGY_SQL),
    ("vm_weights", ej.vm_weights, ej.VM_WEIGHTS_SQL),
    ("cluster_totals", ej.cluster_totals, ej.CLUSTER_TOTALS_SQL),
    ("vm_energy", ej.vm_energy, ej.VM_ENERGY_SQL),
    ("allocate_standalone_hosts", ej.allocate_standalone_hosts, ej.ALLOCATE_STANDALONE_HOSTS_SQL),
    ("dc_power_split", ej.dc_power_split, ej.DC_POWER_SPLIT_SQL),
    ("bottom_up_by_type", ej.bottom_up_by_type, ej.BOTTOM_UP_BY_TYPE_SQL),
    ("overhead_pools", ej.overhead_pools, ej.OVERHEAD_POOLS_SQL),
    ("carbon_report", ej.carbon_report_job, ej.CARBON_REPORT_SQL),
    ("data_gap", ej.data_gap, ej.DATA_GAP_SQL),
    ("overheads_by_fractions", ej.overheads_by_fractions, ej.OVERHEADS_BY_FRACTIONS_SQL),
    ("overheads_by_instances", ej.overheads_by_instances, ej.OVERHEADS_BY_INSTANCES_SQL),
    ("rated_power_lookup", aj.rated_power_lookup, aj.RATED_POWER_LOOKUP_SQL),
    ("impute_utilisation", aj.impute_utilisation, aj.IMPUTE_UTILISATION_SQL),
    ("drop_infrastructure_services", aj.drop_infrastructure_services, aj.DROP_INFRASTRUCTURE_SERVICES_SQL),
    ("estate_map", aj.estate_map, aj.ESTATE_MAP_SQL),
    ("resolve_emission_factors", aj.resolve_emission_factors, aj.RESOLVE_EMISSION_FACTORS_SQL),
    ("service_energy_split", aj.service_energy_split, aj.SERVICE_ENERGY_SPLIT_SQL),
    ("energy_by_period", aj.energy_by_period, aj.ENERGY_BY_PERIOD_SQL),
    ("emissions_by_dimension", aj.emissions_by_dimension, aj.EMISSIONS_BY_DIMENSION_SQL),
    ("top_emitting_workloads", aj.top_emitting_workloads, aj.TOP_EMITTING_WORKLOADS_SQL),
    ("app_carbon_report", aj.app_carbon_report, aj.APP_CARBON_REPORT_SQL),
    ("app_carbon_by_instances", aj.app_carbon_by_instances, aj.APP_CARBON_BY_INSTANCES_SQL),
    ("metering_coverage", aj.metering_coverage, aj.METERING_COVERAGE_SQL),
    ("dc_energy_balance", aj.dc_energy_balance, aj.DC_ENERGY_BALANCE_SQL),
    ("late_readings", aj.late_readings, aj.LATE_READINGS_SQL),
    ("poll_completeness", aj.poll_completeness, aj.POLL_COMPLETENESS_SQL),
    ("duplicate_readings", aj.duplicate_readings, aj.DUPLICATE_READINGS_SQL),
    ("unknown_reading_servers", aj.unknown_reading_servers, aj.UNKNOWN_READING_SERVERS_SQL),
    ("utilisation_quality", aj.utilisation_quality, aj.UTILISATION_QUALITY_SQL),
    ("server_churn", aj.server_churn, aj.SERVER_CHURN_SQL),
    ("vm_placement_conflicts", aj.vm_placement_conflicts, aj.VM_PLACEMENT_CONFLICTS_SQL),
    ("pool_precondition_violations", aj.pool_precondition_violations, aj.POOL_PRECONDITION_VIOLATIONS_SQL),
    ("emission_factor_coverage", aj.emission_factor_coverage, aj.EMISSION_FACTOR_COVERAGE_SQL),
    ("cluster_energy_balance", aj.cluster_energy_balance, aj.CLUSTER_ENERGY_BALANCE_SQL),
    ("power_factor_check", aj.power_factor_check, aj.POWER_FACTOR_CHECK_SQL),
    ("hourly_power_profile", aj.hourly_power_profile, aj.HOURLY_POWER_PROFILE_SQL),
    ("carbon_report_methodology", aj.carbon_report_methodology, aj.CARBON_REPORT_METHODOLOGY_SQL),
    ("energy_method_gap", aj.energy_method_gap, aj.ENERGY_METHOD_GAP_SQL),
    ("interval_carbon_report", ej.interval_carbon_report, ej.INTERVAL_CARBON_REPORT_SQL),
    ("single_pool_carbon_report", ej.single_pool_carbon_report, ej.SINGLE_POOL_CARBON_REPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
