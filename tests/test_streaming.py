"""Streams equal their batch twins, across a stop and restart, with late rows kept apart."""

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from energy_ledger.operators import energy
from energy_ledger.operators.outages import polled_spans, polling_outages
from energy_ledger.sources.tables import SCHEMAS
from energy_ledger.streaming import readings_stream as rs
from energy_ledger.streaming.day_store import DayResults, late_rows, start_day_stream

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def land(spark, rows, table, landing, index):
    df = spark.createDataFrame(rows, SCHEMAS[table])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"c{index:06d}"))


def made_up_readings():
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        ts = BASE + dt.timedelta(minutes=20 * i)
        for s in ("A", "B", None):
            rows.append((ts, s, 1.0, float(rnd.randint(100, 200)), 3.0, 20.0))
    rows.insert(10, rows[5])
    return rows


def sorted_rows(df):
    return sorted(map(repr, df.select(*(F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes)).collect()))


def run(spark, results, folder, lateness):
    stream = rs.landed_stream(spark, os.path.join(folder, "in"), "power_readings")
    return start_day_stream(stream, results, os.path.join(folder, "sink"), os.path.join(folder, "checkpoint"), lateness).awaitTermination()


def test_daily_stream_with_restarts_folds_closed_days(spark, scratch_dir):
    rows, day = made_up_readings(), dt.timedelta(days=1)
    late_row = (BASE + dt.timedelta(hours=1), "A", 1.0, 999.0, 3.0, 20.0)
    landing, sink = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "sink")
    assert rs.daily_power_from_sink(spark, sink).count() == 0
    for i in range(0, len(rows), 200):
        land(spark, rows[i:i + 200], "power_readings", landing, i)
        # The stream stops after each landing and goes on from its checkpoint.
        run(spark, rs.DAILY_POWER, scratch_dir, day)
        so_far = energy.daily_power(spark.createDataFrame(rows[:i + 200], SCHEMAS["power_readings"]))
        assert sorted_rows(rs.daily_power_from_sink(spark, sink, lateness=day)) == sorted_rows(so_far)
    land(spark, [late_row], "power_readings", landing, len(rows))
    run(spark, rs.DAILY_POWER, scratch_dir, day)
    found = rs.daily_power_from_sink(spark, sink, lateness=day)
    assert sorted_rows(found) == sorted_rows(so_far)
    assert [r.averageconsumedwatts for r in late_rows(spark, sink, SCHEMAS["power_readings"]).collect()] == [999.0]
    # Only the open days are read from what single batches wrote.
    parts = {f.split("period=")[1][:10] for f in found.inputFiles() if "/partials/" in f}
    assert parts == {str(max(r[0] for r in rows).date() - i * day) for i in (0, 1)}


def test_a_half_written_batch_runs_again(spark, scratch_dir):
    rows = made_up_readings()
    frame = spark.createDataFrame(rows, SCHEMAS["power_readings"])
    broken = []

    def partial(some):
        if some.filter("ts >= '2024-03-04'").count() and not broken:
            # The first try leaves a part of the batch behind and fails.
            broken.append(rs.DAILY_POWER.partial(some.limit(3)).withColumn("batch_id", F.lit(1)))
            broken[0].write.partitionBy("period", "batch_id").mode("append").parquet(os.path.join(scratch_dir, "sink", "partials"))
            raise RuntimeError("made-up failure")
        return rs.DAILY_POWER.partial(some)

    failing = DayResults(partial, rs.DAILY_POWER.combine)
    land(spark, rows[:600], "power_readings", os.path.join(scratch_dir, "in"), 0)
    run(spark, failing, scratch_dir, dt.timedelta(days=3))
    land(spark, rows[600:], "power_readings", os.path.join(scratch_dir, "in"), 1)
    with pytest.raises(StreamingQueryException):
        run(spark, failing, scratch_dir, dt.timedelta(days=3))
    run(spark, failing, scratch_dir, dt.timedelta(days=3))
    assert sorted_rows(rs.daily_power_from_sink(spark, os.path.join(scratch_dir, "sink"))) == sorted_rows(energy.daily_power(frame))


def test_hourly_stream_with_restarts_equals_batch(spark, scratch_dir):
    rows = made_up_readings()
    for i in range(0, len(rows), 300):
        land(spark, rows[i:i + 300], "power_readings", os.path.join(scratch_dir, "in"), i)
        run(spark, rs.HOURLY_POWER, scratch_dir, dt.timedelta(days=3))
    df = spark.createDataFrame(rows, SCHEMAS["power_readings"])
    batch = df.groupBy(F.date_trunc("hour", "ts").alias("hour"), "servername").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("averageconsumedwatts").alias("avg_watts"),
        F.sum("intervalinmin").alias("minutes"))
    assert sorted_rows(rs.hourly_power_from_sink(spark, os.path.join(scratch_dir, "sink"))) == sorted_rows(batch)


def test_late_readings_correct_outages(spark, scratch_dir):
    at = lambda minutes: BASE + dt.timedelta(minutes=minutes)
    days = [BASE.date(), BASE.date() + dt.timedelta(days=1)]
    servers = [(days[0], None, s, None, None, None, None) for s in ("A", "B", "C")] + [(days[1], None, "A", None, None, None, None)]
    servers = spark.createDataFrame(servers, SCHEMAS["server_inventory"])

    def outages_after(polls, i):
        rows = [(at(m), s, None, None, None, None) for s, m in polls]
        land(spark, rows, "power_readings", os.path.join(scratch_dir, "in"), i)
        run(spark, rs.POLLED_SPANS, scratch_dir, dt.timedelta(days=3))
        found = rs.outages_from_sink(spark, os.path.join(scratch_dir, "sink"), servers).collect()
        return sorted((r.servername, r.last_before.astimezone(dt.timezone.utc), r.first_after and r.minutes) for r in found), found

    # Polls of A lie exactly the longest time apart at first; those of B and the unknown D end early.
    polls = [("A", 0), ("A", 50), ("A", 300), ("A", 300), ("B", 10), ("D", 20), (None, 0)]
    assert outages_after(polls, 0)[0] == [("A", at(50), 250.0)]
    assert outages_after([("A", 200), ("A", 240)], 1)[0] == [("A", at(50), 150.0), ("A", at(240), 60.0)]
    # A day later only A is still in the inventory, and B's last polls don't count any more.
    found, rows = outages_after([("A", 250), ("A", 1430), ("B", 1500)], 2)
    assert found == [("A", at(50), 150.0), ("A", at(300), 1130.0)]
    assert outages_after([("C", 0)], 3)[0] == found


def test_a_server_that_is_still_silent(spark):
    at = lambda minutes: BASE + dt.timedelta(minutes=minutes)
    readings = spark.createDataFrame([(at(m), s, None, None, None, None) for s, m in [("A", 0), ("B", 50), ("C", 100), ("D", 0)]], SCHEMAS["power_readings"])
    day = lambda i, s: (BASE.date() + dt.timedelta(days=i), None, s, None, None, None, None)
    servers = spark.createDataFrame([day(0, s) for s in "ABCD"] + [day(1, s) for s in "ABC"], SCHEMAS["server_inventory"])
    found = polling_outages(polled_spans(readings), servers).collect()
    assert [(r.servername, r.first_after, r.minutes) for r in found] == [("A", None, 100.0)]
    assert polling_outages(polled_spans(readings.limit(0)), servers).count() == 0
