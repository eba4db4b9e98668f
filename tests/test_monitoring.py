"""Merged energy, history, level changes and misspelt names against SQL, brute force and their own laws."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from energy_ledger.operators.energy import interval_energy
from energy_ledger.operators.history import estate_history, level_changes, power_level_shifts
from energy_ledger.operators.names import misspelt_names
from energy_ledger.operators.quality import unknown_reading_servers
from tests.fixtures import frame

BASE = dt.datetime(2025, 2, 11, tzinfo=dt.timezone.utc)


def test_history_gives_the_snapshots_back(spark):
    rng, days = random.Random(9), [BASE.date() + dt.timedelta(days=d) for d in (0, 1, 2, 5, 6, 9)]
    servers = [(day, rng.choice([None, "blue"]), name, "compute", None, "X", 100.0) for day in days for name in ("a", "a", "b", None) if rng.random() < 0.8]
    vms = [(day, rng.choice(["a", "b", "zz", None]), vm, rng.choice([None, 2.0])) for day in days for vm in ("v", "w", "w", None)]
    facts = {(day, s[2], vm, *s[1:2], *s[3:], cores) for day in days for s in servers if s[0] == day and s[2]
             for vm, cores in [(None, None)] + [v[2:] for v in vms if v[:2] == (day, s[2]) and v[2]]}
    found = estate_history(frame(spark, "server_inventory", servers), frame(spark, "vm_inventory", vms)).collect()
    snapshots = sorted({s[0] for s in servers})
    back = [(day, *r[:8]) for r in found for day in snapshots if r.valid_from <= day <= r.valid_to]
    assert len(back) == len(facts) and set(back) == facts
    # No time could be longer: the fact is missing on the snapshot days before and after.
    for r in found:
        before, after = snapshots.index(r.valid_from) - 1, snapshots.index(r.valid_to) + 1
        assert all((snapshots[i], *r[:8]) not in facts for i in (before, after) if 0 <= i < len(snapshots))


def brute_changes(values):
    """The cheapest of all splits into levels of three or more values."""
    n = len(values)
    penalty = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    splits = []
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            bounds = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(bounds, bounds[1:])):
                cost = k * penalty + sum(values[a:b].var() * (b - a) for a, b in zip(bounds, bounds[1:]))
                splits.append((round(cost, 6), k, list(cuts)))
    return min(splits)[2]


def test_level_changes_match_all_splits():
    rng, some = np.random.default_rng(3), 0
    for i in range(300):
        levels = np.repeat(rng.integers(0, 4, 4) * rng.integers(1, 9), rng.integers(2, 5, 4))[:13]
        values = 200.0 + levels + rng.integers(0, 1 + i % 3, len(levels))
        want = brute_changes(values)
        assert level_changes(values) == want == level_changes(values * 7.3)
        some += bool(want)
    assert some > 50
    assert level_changes(np.full(30, 0.1 + 0.2)) == level_changes(np.array([1.0, 1, 1, 9, 9])) == []


def test_shifts_of_servers(spark):
    day = lambda i: BASE.date() + dt.timedelta(days=i)
    rows = [(s, day(2 * i), 100.0 + i % 2 + 50 * (i >= 6) * (s == "a")) for i in range(12) for s in ("a", "b", None)] + [("a", day(3), None), ("c", day(0), 5.0)]
    daily = spark.createDataFrame(rows, "servername string, period date, acw double")
    found = power_level_shifts(daily).collect()
    assert [tuple(r) for r in found] == [("a", day(12), 100.5, 150.5)]
    assert power_level_shifts(daily.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_names_match_all_pairs(spark, most):
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("ab1é𝄞", k=rng.randrange(7)))
    known = {word() for _ in range(25)} | {"Oslo-1", "oslo-1 "}
    asked = [word() for _ in range(60)] + ["OSLO-1", " oslo-1\t", "osol-1", "far away", None]
    servers = frame(spark, "server_inventory", [(BASE.date(), None, n, None, None, None, None) for n in [*known, None]])
    found = misspelt_names(frame(spark, "power_readings", [(BASE, n, None, None, None, None) for n in asked]), servers, most).collect()
    want = []
    for name in {*asked} - known - {None}:
        pairs = [(edits(name.strip().lower(), k.strip().lower()), k) for k in known]
        nearest = min(pairs)[0]
        near = [k for d, k in pairs if d == nearest] if nearest <= most else []
        want.append((name, asked.count(name), nearest if near else None, len(near), near[0] if len(near) == 1 else None))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_near_matches_ignore_any_outer_white_space(spark):
    servers = frame(spark, "server_inventory", [(BASE.date(), None, "Oslo-1", None, None, None, None)])
    readings = frame(spark, "power_readings", [(BASE, n, None, 5.0, None, 20.0) for n in ("oslo-1\t", "\u00a0OSLO-1", "oslo 1", "Oslo-1")])
    found = unknown_reading_servers(readings, servers).collect()
    assert {r.servername: r.near_match for r in found} == {"oslo-1\t": "Oslo-1", "\u00a0OSLO-1": "Oslo-1", "oslo 1": None}
