"""Stage tables replace only the days they hold; shared tables cut lineage in the checkpoint folder."""

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from energy_ledger.plans.carbon import run_carbon_report
from energy_ledger.session import checkpoint_root, scratch_path, shared_table
from tests import fixtures


def test_shared_table_lives_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "x").startswith(root)
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    t = shared_table(df, "squares")
    assert sorted(r.sq for r in t.collect()) == [i * i for i in range(10)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        t.explain()
    assert "Scan parquet" in out.getvalue() and "Range" not in out.getvalue()


def test_rerun_of_a_day_leaves_no_outdated_figures(spark, scratch_dir):
    day, before = fixtures.DAY, fixtures.DAY - dt.timedelta(days=1)
    both = lambda rows: rows + [(before, *row[1:]) for row in rows]
    inputs = dict(servers=both(fixtures.SERVERS), vms=both(fixtures.VMS), meters=both(fixtures.METERS))
    run_carbon_report(fixtures.worked_inputs(spark, **inputs), scratch_dir)
    inputs["meters"] = [m for m in inputs["meters"] if m[0] != day]
    report = run_carbon_report(fixtures.worked_inputs(spark, **inputs), scratch_dir, str(day), str(day + dt.timedelta(days=1))).collect()
    energy = {d: [r.tot_energy is not None for r in report if r.period == d] for d in (day, before)}
    assert energy[day] and not any(energy[day]) and any(energy[before])
