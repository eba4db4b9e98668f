"""Bottom-up server energy: measured where readings exist, rated otherwise.

A server's measured daily energy is its mean reported average watts
stretched to 24 hours. A server without readings that day is estimated from
its rated watts scaled by the power factor of its same-month CPU
utilisation. Every step is keyed by ``period`` so one plan handles any
number of days; nothing loops over days on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.functions.power_factor import power_factor

ENERGY_COLUMNS = [
    "period", "origin", "datacenter", "type", "clustername", "servername",
    "locationname", "acw", "mm", "bup",
]


def mwh_per_day(watts: Column) -> Column:
    """Watts held for a whole day, in MWh (minutes per day / 60 / 1e6).

    The multiplication order is kept as written so doubles agree with a
    plain SQL evaluation of the same formula.
    """
    return watts * F.lit(1440.0) / F.lit(60.0) / F.lit(1000000.0)


def observed_mwh() -> Column:
    """One reading's observed energy in MWh (watts x interval minutes / 60 / 1e6).

    NULL unless both the average watts and the interval are present, so sums
    over a day count only readings that carry both.
    """
    both = F.col("averageconsumedwatts").isNotNull() & F.col("intervalinmin").isNotNull()
    return F.when(both, F.col("averageconsumedwatts") * F.col("intervalinmin") / F.lit(60.0) * F.lit(0.000001))


def utc_day_range(ts: Column, start: str | None, end: str | None) -> Column | None:
    """A range predicate on the raw timestamp: ``start <= ts < end`` (UTC days).

    Written against ``ts`` itself (not ``to_date(ts)``) so that Parquet can
    skip row groups by their min/max statistics.
    """
    cond = None
    if start is not None:
        cond = ts >= F.to_timestamp(F.lit(start))
    if end is not None:
        upper = ts < F.to_timestamp(F.lit(end))
        cond = upper if cond is None else cond & upper
    return cond


def period_range(period: Column, start: str | None, end: str | None) -> Column | None:
    """``start <= period < end`` on a date column; None when unbounded."""
    cond = None
    if start is not None:
        cond = period >= F.to_date(F.lit(start))
    if end is not None:
        upper = period < F.to_date(F.lit(end))
        cond = upper if cond is None else cond & upper
    return cond


def daily_power(readings: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per server and UTC day: mean average watts, minutes measured, reading count.

    ``acw`` is the unweighted mean of the reported average watts, ``mm`` the
    sum of the polling intervals. Repeated readings count each time and a
    zero counts in the mean. All three aggregates are partial (map-side)
    aggregates, so a server polled by many collectors is combined in each
    task before the shuffle and never lands in a single task whole.
    """
    cond = utc_day_range(F.col("ts"), start, end)
    if cond is not None:
        readings = readings.filter(cond)
    return readings.groupBy(
        F.to_date("ts").alias("period"), F.col("servername")
    ).agg(
        F.avg("averageconsumedwatts").alias("acw"),
        F.sum("intervalinmin").alias("mm"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def _named_servers(servers: DataFrame, start: str | None, end: str | None) -> DataFrame:
    cond = period_range(F.col("period"), start, end)
    servers = servers.filter(F.col("servername").isNotNull())
    return servers if cond is None else servers.filter(cond)


def _metered_days(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("acw").isNotNull()).select("period", "servername", "acw", "mm")


def _metered_days_observed(readings: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Metered server days with the report's mean and the observed interval energy.

    One partial aggregation of the readings gives both, so choosing the
    interval method costs no extra scan or shuffle.
    """
    cond = utc_day_range(F.col("ts"), start, end)
    if cond is not None:
        readings = readings.filter(cond)
    daily = readings.groupBy(F.to_date("ts").alias("period"), F.col("servername")).agg(
        F.avg("averageconsumedwatts").alias("acw"),
        F.sum("intervalinmin").alias("mm"),
        F.sum(observed_mwh()).alias("observed"),
    )
    return daily.filter(F.col("acw").isNotNull())


def actual_energy(servers: DataFrame, daily: DataFrame) -> DataFrame:
    """Inventory rows that have a measured mean for their day, with its energy.

    Names match exactly. A reading for a server missing from that day's
    inventory gives nothing; a repeated inventory row repeats the output.
    """
    s = servers.filter(F.col("servername").isNotNull())
    joined = s.join(_metered_days(daily), ["period", "servername"], "inner")
    return joined.select(
        "period",
        F.lit("actual").alias("origin"),
        "datacenter", "type", "clustername", "servername", "locationname",
        "acw", "mm",
        mwh_per_day(F.col("acw")).alias("bup"),
    )


def unmetered_servers(servers: DataFrame, daily: DataFrame) -> DataFrame:
    """Named inventory rows of each day with no measured energy.

    Written as an anti join, which keeps the plan a plain hash/sort-merge
    join rather than a null-aware ``NOT IN``. Rows with a NULL name are
    always dropped.
    """
    s = servers.filter(F.col("servername").isNotNull())
    metered = _metered_days(daily).select("period", "servername")
    return s.join(metered, ["period", "servername"], "left_anti").select(
        "period", "clustername", "servername", "type", "datacenter", "locationname", "watts"
    )


def utilisation_by_month(utilisation: DataFrame) -> DataFrame:
    """Utilisation keyed by name and calendar month."""
    return utilisation.select(
        F.col("servername").alias("_u_name"),
        F.trunc("period", "month").alias("_u_month"),
        F.col("cpu_util"),
    )


def attach_utilisation(df: DataFrame, utilisation: DataFrame, name_col: str) -> DataFrame:
    """Add ``cpu_util`` from the same calendar month, matching ``name_col`` exactly.

    A left equi-join on (name, month): no match gives NULL (an earlier month
    never counts) and two rows in a month give two rows.
    """
    u = utilisation_by_month(utilisation)
    cond = [F.col(name_col) == u["_u_name"], F.trunc(df["period"], "month") == u["_u_month"]]
    return df.join(u, cond, "left").drop("_u_name", "_u_month")


def utilisation_match(servers: DataFrame, vms: DataFrame, utilisation: DataFrame) -> DataFrame:
    """Same-month CPU utilisation for every host and VM row of the daily snapshots."""
    hosts = servers.select("period", F.lit("host").alias("kind"), F.col("servername").alias("name"))
    guests = vms.select("period", F.lit("vm").alias("kind"), F.col("vm_name").alias("name"))
    matched = attach_utilisation(hosts.unionByName(guests), utilisation, "name")
    return matched.select("period", "kind", "name", "cpu_util")


def rated_energy(unmetered: DataFrame, utilisation: DataFrame) -> DataFrame:
    """Estimate unmetered servers from rated watts scaled by the power factor.

    ``acw`` carries the nameplate watts (not the scaled watts) and ``mm`` is
    0. A missing utilisation gives power factor 0 and so zero energy.
    """
    withu = attach_utilisation(unmetered, utilisation, "servername")
    return withu.select(
        "period",
        F.lit("rated").alias("origin"),
        "datacenter", "type", "clustername", "servername", "locationname",
        F.col("watts").alias("acw"),
        F.lit(0.0).alias("mm"),
        mwh_per_day(power_factor("cpu_util") * F.col("watts")).alias("bup"),
    )


def server_energy(
    servers: DataFrame,
    readings: DataFrame,
    utilisation: DataFrame,
    start: str | None = None,
    end: str | None = None,
    fill: DataFrame | None = None,
    measured: str = "mean",
) -> DataFrame:
    """Bottom-up daily energy of every named inventory server.

    Equal to ``actual_energy`` rows plus ``rated_energy`` rows, but fused so
    the readings are aggregated once and the inventory is read once: the
    inventory is left-joined to the daily means, and utilisation is joined
    only onto rows without a mean (the join condition itself carries
    ``acw IS NULL``, so metered rows pass through unmultiplied).

    ``fill`` optionally supplies a utilisation per month (``fill_month``,
    ``fill_util``) used where a rated server has none of its own.

    ``measured`` picks the energy of metered rows: ``"mean"`` stretches the
    day's mean average watts to 24 hours; ``"interval"`` sums watts x
    interval over the readings received, so missing polls lower the figure
    (NULL when no reading that day carries both values). Which rows count as
    metered is the same either way.
    """
    if measured not in ("mean", "interval"):
        raise ValueError(f"measured must be 'mean' or 'interval', not {measured!r}")
    s = _named_servers(servers, start, end)
    if measured == "interval":
        daily = _metered_days_observed(readings, start, end)
        measured_bup = F.col("observed")
    else:
        daily = _metered_days(daily_power(readings, start, end))
        measured_bup = mwh_per_day(F.col("acw"))
    base = s.join(daily, ["period", "servername"], "left")
    u = utilisation_by_month(utilisation)
    cond = [
        base["servername"] == u["_u_name"],
        F.trunc(base["period"], "month") == u["_u_month"],
        base["acw"].isNull(),
    ]
    joined = base.join(u, cond, "left")
    if fill is not None:
        joined = joined.join(fill, F.trunc(joined["period"], "month") == fill["fill_month"], "left")
        joined = joined.withColumn("cpu_util", F.coalesce(F.col("cpu_util"), F.col("fill_util")))
    metered = F.col("acw").isNotNull()
    return joined.select(
        "period",
        F.when(metered, F.lit("actual")).otherwise(F.lit("rated")).alias("origin"),
        "datacenter", "type", "clustername", "servername", "locationname",
        F.when(metered, F.col("acw")).otherwise(F.col("watts")).alias("acw"),
        F.when(metered, F.col("mm")).otherwise(F.lit(0.0)).alias("mm"),
        F.when(metered, measured_bup)
        .otherwise(mwh_per_day(power_factor("cpu_util") * F.col("watts")))
        .alias("bup"),
    )


def interval_energy(readings: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Energy actually observed per server and UTC day: watts x interval, summed.

    Unlike :func:`daily_power`, a gap in polling lowers the energy and extra
    polls raise it. Only readings with both values present count.
    """
    cond = utc_day_range(F.col("ts"), start, end)
    if cond is not None:
        readings = readings.filter(cond)
    both = F.col("averageconsumedwatts").isNotNull() & F.col("intervalinmin").isNotNull()
    return readings.groupBy(F.to_date("ts").alias("period"), F.col("servername")).agg(
        F.sum(observed_mwh()).alias("energy"),
        F.sum(F.when(both, F.col("intervalinmin"))).alias("minutes"),
    )


def measured_energy_methods(servers: DataFrame, readings: DataFrame) -> DataFrame:
    """Per metered inventory server and day: the report's energy against observed energy.

    The report stretches the mean reported watts to 24 hours; observed
    energy sums watts x interval over the readings actually received. Their
    difference shows how much missing polls (which the mean hides) or extra
    polls (which the mean ignores) move the figure. Both come from one
    aggregation of the readings. ``datacenter`` is the smallest of the
    server's snapshot rows that day.
    """
    both = F.col("averageconsumedwatts").isNotNull() & F.col("intervalinmin").isNotNull()
    g = readings.filter(F.col("servername").isNotNull()).groupBy(
        F.to_date("ts").alias("period"), "servername"
    ).agg(
        F.avg("averageconsumedwatts").alias("acw"),
        F.sum(observed_mwh()).alias("observed"),
        F.sum(F.when(both, F.col("intervalinmin"))).alias("minutes"),
    ).filter(F.col("acw").isNotNull())
    inv = servers.filter(F.col("servername").isNotNull()).groupBy("period", "servername").agg(
        F.min("datacenter").alias("datacenter")
    )
    j = g.join(inv, ["period", "servername"], "inner")
    bup = mwh_per_day(F.col("acw"))
    return j.select(
        "period", "servername", "datacenter",
        bup.alias("bup"),
        "observed", "minutes",
        (bup - F.col("observed")).alias("difference"),
        F.try_divide(F.col("observed"), bup).alias("ratio"),
    )
