"""Power profiles from raw readings: hourly draw, percentiles and reporting servers.

Readings are the largest table and one server can hold a large share of
them, so every profile first reduces readings per server and hour (or day)
with partial aggregates -- including mergeable sketches for percentiles --
and only then joins the much smaller result to the inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# KLL sketch size. The normalised rank error of a KLL sketch with k = 2000
# is about 0.15 %, well inside a 1 % rank tolerance.
KLL_K = 2000
# Relative standard deviation asked of the HyperLogLog++ distinct counts.
HLL_RSD = 0.01


def server_attribution(servers: DataFrame) -> DataFrame:
    """One (datacenter, type) per server and day: the first by datacenter, then type (NULLs last)."""
    order = F.struct(
        F.col("datacenter").isNull(), F.col("datacenter"), F.col("type").isNull(), F.col("type")
    )
    g = servers.filter(F.col("servername").isNotNull()).groupBy("period", "servername").agg(
        F.min_by(F.struct("datacenter", "type"), order).alias("_a")
    )
    return g.select("period", "servername", F.col("_a.datacenter").alias("datacenter"),
                    F.col("_a.type").alias("type"))


def hourly_power_profile(readings: DataFrame, servers: DataFrame) -> DataFrame:
    """Hourly power per data centre and type from readings of inventory servers."""
    hourly = readings.filter(F.col("servername").isNotNull()).groupBy(
        F.date_trunc("hour", "ts").alias("hour"), F.to_date("ts").alias("period"), "servername"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("averageconsumedwatts").alias("_sum"),
        F.count("averageconsumedwatts").alias("_cnt"),
        F.max("maxconsumedwatts").alias("_max"),
    )
    j = hourly.join(server_attribution(servers), ["period", "servername"], "inner")
    g = j.groupBy("hour", "datacenter", "type").agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("servers"),
        F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("avg_watts"),
        F.max("_max").alias("max_watts"),
    )
    return g.select("hour", "datacenter", "type", "readings", "servers", "avg_watts", "max_watts")


def approx_power_percentiles(readings: DataFrame, servers: DataFrame, k: int = KLL_K) -> DataFrame:
    """Approximate median and 95th percentile of average watts per data centre, type and day.

    Readings are folded into one KLL sketch per server and day (a partial
    aggregate, so a heavily polled server is sketched inside each task), the
    sketches are joined to the inventory one row per server-day, and merged
    per data centre, type and day. Quantiles of a KLL sketch are values that
    occur in the data.
    """
    w = F.col("averageconsumedwatts")
    per_server = readings.filter(F.col("servername").isNotNull() & w.isNotNull()).groupBy(
        F.to_date("ts").alias("period"), "servername"
    ).agg(F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double(w, F.lit(k)).alias("_sk"))
    j = per_server.join(server_attribution(servers), ["period", "servername"], "inner")
    g = j.groupBy("period", "datacenter", "type").agg(
        F.sum("_n").alias("readings"), F.kll_merge_agg_double("_sk", F.lit(k)).alias("_sk")
    )
    return g.select(
        "period", "datacenter", "type", "readings",
        F.kll_sketch_get_quantile_double("_sk", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_sk", F.lit(0.95)).alias("p95"),
    )


def approx_reporting_servers(readings: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Approximate distinct servers reporting in each UTC hour (spellings kept apart)."""
    g = readings.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("servername", rsd).alias("servers"),
    )
    return g.select("hour", "readings", "servers")
