"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "power_readings", "server_inventory", "vm_inventory", "cpu_utilisation", "dc_meters",
    "emission_factors", "factor_candidates", "inventory_pages", "device_responses",
    "poll_responses", "hardware_inventory", "app_instances", "reading_landings",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    return (type(v).__name__, v)


def key(row) -> tuple:
    return tuple(_norm(v) for v in row)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-6) -> None:
    """Multiset equality, doubles compared to ``tol``."""
    a = sorted(spark_rows, key=key)
    b = sorted(sql_rows, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, (ra, rb)
                assert math.isclose(float(va), float(vb), rel_tol=1e-9, abs_tol=tol), (ra, rb)
            else:
                assert _norm(va) == _norm(vb), (ra, rb)
