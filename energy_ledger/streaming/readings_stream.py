"""Streams of power data: poll collection, and daily power, hourly power and polling outages kept up to date.

* :func:`start_poll_stream` turns landed power-API responses into readings
  and failures, keeping only hosts in that day's inventory (reloaded every
  batch, since the host list changes daily). Each batch has folders of its own
  that a replay overwrites, so a stop and restart neither loses nor repeats rows.
* :data:`DAILY_POWER`, :data:`HOURLY_POWER` and :data:`POLLED_SPANS` are results
  by day for :func:`energy_ledger.streaming.day_store.start_day_stream`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from energy_ledger.operators import outages, telemetry
from energy_ledger.sources.stages import read_if_there
from energy_ledger.sources.tables import SCHEMAS, load_table
from energy_ledger.streaming.day_store import DayResults, day_results, run_stream


def landed_stream(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """Read Parquet files landing in ``landing_dir`` as a stream of ``table`` rows."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _batch_dir(root: str, part: str, batch_id: int) -> str:
    return os.path.join(root, part, f"batch_id={batch_id}")


# --- poll collection ------------------------------------------------------------------


def start_poll_stream(
    responses: DataFrame,
    inventory_dir: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "20 minutes",
) -> StreamingQuery:
    """Continuously turn landed responses into readings and failures for known hosts.

    A response counts only if its hostname is a server of the inventory
    snapshot for the UTC day it was polled; the inventory is read afresh in
    every batch. The parsed responses of the latest batch stay in ``parsed``
    until the next one replaces them.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.agg(F.min(F.to_date("polled_at")).alias("lo"), F.max(F.to_date("polled_at")).alias("hi"))
        lo, hi = days.collect()[0]
        if lo is None:
            return
        # Only the snapshots of the days this batch covers; the range reaches the inventory scan.
        hosts = load_table(spark, "server_inventory", inventory_dir).filter(
            F.col("servername").isNotNull() & F.col("period").between(F.lit(lo), F.lit(hi))
        ).select(F.col("period").alias("_period"), F.col("servername").alias("_host")).distinct()
        cond = [F.to_date(batch["polled_at"]) == hosts["_period"], batch["hostname"] == hosts["_host"]]
        counted = batch.join(hosts, cond, "left_semi")
        parsed, path = telemetry.parse_polls(counted), os.path.join(sink, "parsed")
        parsed.write.mode("overwrite").parquet(path)
        polls = spark.read.schema(parsed.schema).parquet(path)
        telemetry.extract_power_metrics(polls).write.mode("overwrite").parquet(_batch_dir(sink, "readings", batch_id))
        telemetry.poll_failures(polls).write.mode("overwrite").parquet(_batch_dir(sink, "failures", batch_id))

    return run_stream(responses, handle, checkpoint, available_now, interval)


def poll_stream_readings(spark: SparkSession, sink: str) -> DataFrame:
    """The readings written by :func:`start_poll_stream` so far."""
    schema = SCHEMAS["power_readings"]
    return read_if_there(spark, os.path.join(sink, "readings"), schema).select(*schema.fieldNames())


def poll_stream_failures(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The failures written by :func:`start_poll_stream` so far."""
    return read_if_there(spark, os.path.join(sink, "failures"), schema).select(*schema.fieldNames())


# --- results by day ---------------------------------------------------------------------


def _power_sums(*keys: str) -> DayResults:
    """Sums of watts and minutes by some keys."""
    sums = ("watts", "measured", "minutes", "readings")

    def partial(rows: DataFrame) -> DataFrame:
        return rows.withColumn("hour", F.date_trunc("hour", "ts")).groupBy(*keys).agg(
            F.sum("averageconsumedwatts").alias("watts"), F.count("averageconsumedwatts").alias("measured"),
            F.sum("intervalinmin").alias("minutes"), F.count("*").alias("readings"),
        )

    return DayResults(partial, lambda parts: parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums)))


DAILY_POWER = _power_sums("period", "servername")
HOURLY_POWER = _power_sums("period", "hour", "servername")
POLLED_SPANS = DayResults(outages.polled_spans, outages.merge_spans)


def daily_power_from_sink(spark: SparkSession, sink: str, **options) -> DataFrame:
    """Daily power per server and day so far; ``options`` are those of ``day_results``."""
    found = day_results(spark, sink, DAILY_POWER, SCHEMAS["power_readings"], **options)
    acw = F.try_divide("watts", "measured").alias("acw")
    return found.select("period", "servername", acw, F.col("minutes").alias("mm"), F.col("readings").alias("n_readings"))


def hourly_power_from_sink(spark: SparkSession, sink: str, **options) -> DataFrame:
    """Power per server and UTC hour so far."""
    found = day_results(spark, sink, HOURLY_POWER, SCHEMAS["power_readings"], **options)
    return found.select("hour", "servername", "readings", F.try_divide("watts", "measured").alias("avg_watts"), "minutes")


def outages_from_sink(spark: SparkSession, sink: str, servers: DataFrame, **options) -> DataFrame:
    """Polling outages so far, with those that still last."""
    return outages.polling_outages(day_results(spark, sink, POLLED_SPANS, SCHEMAS["power_readings"], **options), servers)
