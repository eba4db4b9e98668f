"""Approximate profiles checked against exact brute-force answers within their stated error."""

import math
import os
from collections import defaultdict

import pytest

from energy_ledger.plans import analysis_jobs as aj
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_percentiles_within_rank_error(spark, data_dir):
    got = {(r.period, r.datacenter, r.type): r for r in aj.approx_power_percentiles(spark, data_dir).collect()}
    sql = f"""
        WITH attr AS ({aj.SERVER_ATTRIBUTION_SQL})
        SELECT a.period, a.datacenter, a.type, r.averageconsumedwatts AS w
        FROM power_readings r
        JOIN attr a ON a.period = CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AND a.servername = r.servername
        WHERE r.averageconsumedwatts IS NOT NULL"""
    _, rows = duckdb_rows(data_dir, sql)
    groups = defaultdict(list)
    for period, dc, typ, w in rows:
        groups[(period, dc, typ)].append(w)
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        r = got[k]
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in values
            exact = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            slack = max(1, math.ceil(0.01 * n))
            assert lo - slack <= exact <= hi + slack, (k, q, v, exact, lo, hi)


def test_reporting_servers_within_error(spark, data_dir):
    got = {r.hour: r for r in aj.approx_reporting_servers(spark, data_dir).collect()}
    sql = """
        SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, COUNT(*) AS n,
               COUNT(DISTINCT servername) AS d
        FROM power_readings GROUP BY 1"""
    _, rows = duckdb_rows(data_dir, sql)
    assert len(got) == len(rows)
    close = 0
    for hour, n, d in rows:
        r = got[hour]
        assert r.readings == n
        err = abs(r.servers - d) / max(d, 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(rows)
