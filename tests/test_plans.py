"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest

from energy_ledger.operators import energy, profiles
from energy_ledger.plans.carbon import ReportInputs, carbon_report
from energy_ledger.sources.tables import Tables


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_day_range_reaches_the_readings_scan(tables):
    df = energy.server_energy(tables.server_inventory, tables.power_readings, tables.cpu_utilisation,
                              "2024-03-01", "2024-03-02")
    p = plan(df)
    assert "GreaterThanOrEqual(ts,2024-03-01" in p and "LessThan(ts,2024-03-02" in p
    assert "GreaterThanOrEqual(period,2024-03-01)" in p
    assert "ReadSchema: struct<ts:timestamp,servername:string,averageconsumedwatts:double,intervalinmin:double>" in p


def test_report_reads_only_needed_columns(tables):
    p = plan(carbon_report(ReportInputs.from_tables(tables), reuse_energy=False))
    assert "minconsumedwatts" not in p and "maxconsumedwatts" not in p


def test_sketches_are_built_before_the_shuffle(tables):
    p = plan(profiles.approx_power_percentiles(tables.power_readings, tables.server_inventory), mode="simple")
    assert "partial_kll_sketch_agg_double" in p
    q = plan(profiles.approx_reporting_servers(tables.power_readings), mode="simple")
    assert "partial_approx_count_distinct" in q
