"""Scope 2 statements: all purchased energy and its emissions, by month and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from energy_ledger.operators.names import trimmed


def main_country(servers: DataFrame) -> DataFrame:
    """The country that most inventory rows of each data centre name, the first by name if several."""
    named = servers.dropna(subset=["datacenter", "locationname"])
    counts = named.groupBy("datacenter", trimmed(F.col("locationname")).alias("country")).count()
    return counts.groupBy("datacenter").agg(F.min_by("country", F.struct(-F.col("count"), "country")).alias("country"))


def metered_or_estimated(meters: DataFrame, servers: DataFrame, energy: DataFrame) -> DataFrame:
    """The energy of every data centre and day, read from its meters or estimated.

    A day without both meter readings gets the bottom-up energy of its servers,
    times what the data centre's meters show for each unit of bottom-up energy
    on days that have both. Where that can't be had either, ``energy`` is NULL.
    """
    nothing = F.lit(None).cast("double")
    key = ["period", "datacenter"]
    # Only a day's meters have a value here, so any aggregate of ``metered`` returns that.
    parts = (
        meters.select(*key, F.expr("it_energy + building_energy").alias("metered"), nothing.alias("bup"))
        .union(servers.select(*key, nothing, nothing))
        .union(energy.select(*key, nothing, "bup"))
    )
    days = parts.dropna(subset=["datacenter"]).groupBy(*key).agg(F.max("metered").alias("metered"), F.sum("bup").alias("bup"))
    comparable = F.expr("metered IS NOT NULL AND bup > 0")
    # One row a day: a data centre's whole history is a small window.
    over = Window.partitionBy("datacenter")
    ratio = F.sum(F.when(comparable, F.col("metered"))).over(over) / F.sum(F.when(comparable, F.col("bup"))).over(over)
    return days.withColumn("ratio", ratio).select(
        *key, F.expr("coalesce(metered, bup * ratio)").alias("energy"), F.col("metered").isNull().alias("estimated")
    )


def scope2_statement(meters: DataFrame, servers: DataFrame, energy: DataFrame, factors: DataFrame) -> DataFrame:
    """Energy and emissions of each month and country, with what was estimated and the days that are missing.

    ``energy`` is bottom-up server energy, ``factors`` has one row per country.
    Data centres whose inventory names no country share a row without one.
    """
    days = metered_or_estimated(meters, servers, energy).join(main_country(servers), "datacenter", "left")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    months = days.groupBy(F.to_date(F.trunc("period", "month")).alias("month"), "country").agg(
        total(F.col("energy")).alias("energy"),
        total(F.when(F.col("estimated"), F.col("energy"))).alias("estimated_energy"),
        F.count_if(F.col("energy").isNull()).alias("missing_days"),
    )
    return months.join(factors.select("country", "loc_m", "mar_m"), "country", "left").select(
        "month", "country", "energy", "estimated_energy", "missing_days",
        F.expr("energy * loc_m").alias("loc"), F.expr("energy * mar_m").alias("mar"),
    )
