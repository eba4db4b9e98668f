"""Property tests against plain-Python models, on small made-up inputs that hypothesis builds."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from energy_ledger.functions.power_factor import PF_BANDS, power_factor
from energy_ledger.operators import allocation, energy
from energy_ledger.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DAY = dt.date(2024, 3, 5)


def pf_model(u):
    if u is None:
        return 0.0
    for bound, pf in PF_BANDS:
        if u <= bound:
            return pf
    return 0.0


edge_values = st.sampled_from([b for b, _ in PF_BANDS] + [b + 1e-9 for b, _ in PF_BANDS] + [-5.0, 0.0, 1e9])
utils = st.lists(st.one_of(st.none(), edge_values, st.floats(-50, 150, allow_nan=False)), min_size=1, max_size=40)


@SETTINGS
@given(values=utils)
def test_power_factor_matches_the_table(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u double")
    got = [r.pf for r in df.select(power_factor("u").alias("pf")).collect()]
    assert got == [pf_model(v) for v in values]


reading = st.tuples(
    st.integers(0, 2 * 24 * 60 - 1),
    st.sampled_from(["A", "B", "a", "A ", None]),
    st.one_of(st.none(), st.integers(0, 900).map(float)),
    st.one_of(st.none(), st.sampled_from([0.0, 20.0, 40.0])),
)


@SETTINGS
@given(rows=st.lists(reading, min_size=1, max_size=60))
def test_daily_power_matches_model(spark, rows):
    base = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    data = [(base + dt.timedelta(minutes=m), s, 1.0, w, 2.0, i) for m, s, w, i in rows]
    data += data[:3]
    got = {(r.period, r.servername): r for r in energy.daily_power(
        spark.createDataFrame(data, SCHEMAS["power_readings"])).collect()}
    groups = defaultdict(list)
    for ts, s, _, w, _, i in data:
        groups[(ts.date(), s)].append((w, i))
    assert set(got) == set(groups)
    for k, vals in groups.items():
        ws = [w for w, _ in vals if w is not None]
        ms = [i for _, i in vals if i is not None]
        r = got[k]
        assert r.n_readings == len(vals)
        assert (r.acw is None) == (not ws) and (not ws or math.isclose(r.acw, sum(ws) / len(ws)))
        assert (r.mm is None) == (not ms) and (not ms or math.isclose(r.mm, sum(ms)))


cluster = st.lists(
    st.tuples(st.integers(100, 900).map(float), st.lists(st.tuples(st.integers(1, 16), st.integers(0, 100)),
                                                         min_size=1, max_size=4)),
    min_size=1, max_size=5,
)


@SETTINGS
@given(hosts=cluster)
def test_cluster_energy_is_conserved(spark, hosts):
    servers, vms, util = [], [], []
    for h, (watts, guests) in enumerate(hosts):
        servers.append((DAY, "C1", f"H{h}", "compute", "dc", "X", watts))
        util.append((dt.date(2024, 3, 1), f"H{h}", 50.0))
        for g, (cores, u) in enumerate(guests):
            vms.append((DAY, f"H{h}", f"V{h}-{g}", float(cores)))
            util.append((dt.date(2024, 3, 1), f"V{h}-{g}", float(u)))
    s = spark.createDataFrame(servers, SCHEMAS["server_inventory"])
    v = spark.createDataFrame(vms, SCHEMAS["vm_inventory"])
    u = spark.createDataFrame(util, SCHEMAS["cpu_utilisation"])
    r = spark.createDataFrame([], SCHEMAS["power_readings"])
    e = energy.server_energy(s, r, u)
    rows = allocation.allocate_to_vms(e, allocation.vm_weights(v, u, s)).collect()
    total = sum(0.61 * w * 1440 / 60 / 1e6 for w, _ in hosts)
    assert math.isclose(sum(x.bup for x in rows), total, rel_tol=1e-9)
    assert len(rows) == len(vms)
