"""Emissions: turn energy into tCO2e with location- and market-based factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


REPORT_COLUMNS = [
    "period", "datacenter", "type", "clustername", "servername", "locationname", "vm_name",
    "bup", "perc", "it_oh", "b_oh", "tot_energy", "loc", "mar",
]

# Tier preference per method, best first, as the published hierarchy orders them.
LOCATION_TIERS: tuple[str, ...] = ("regional", "national")
MARKET_TIERS: tuple[str, ...] = (
    "certificate", "contract", "supplier", "residual_mix", "grid_average", "agency_default",
)


def attach_factors(pools: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``loc_m`` and ``mar_m`` to overhead pools by exact country = pool location.

    Joined on the pools (a few rows per data-centre day) rather than on the
    workload rows. The factor table has one row per country, so it is small
    enough to broadcast whatever the estate's size.
    """
    f = F.broadcast(factors.select(F.col("country").alias("_f_country"), "loc_m", "mar_m"))
    return pools.join(f, pools["locationname"] == f["_f_country"], "left").drop("_f_country")


def emissions(apportioned: DataFrame, factors: DataFrame | None = None) -> DataFrame:
    """Location-based ``loc`` and market-based ``mar`` emissions of each row.

    ``apportioned`` carries ``tot_energy`` and either the pool's
    ``loc_m``/``mar_m`` (see :func:`attach_factors`, the cheaper way: it joins
    the few pool rows) or, with ``factors`` given, ``pool_location`` to look
    the factors up here. A missing factor gives NULL emissions.
    """
    if factors is not None:
        f = F.broadcast(factors.select(F.col("country").alias("_f_country"), "loc_m", "mar_m"))
        apportioned = apportioned.join(f, apportioned["pool_location"] == f["_f_country"], "left").drop(
            "_f_country"
        )
    return apportioned.withColumn("loc", F.col("loc_m") * F.col("tot_energy")).withColumn(
        "mar", F.col("mar_m") * F.col("tot_energy")
    )


def resolve_emission_factors(
    candidates: DataFrame,
    location_order: tuple[str, ...] = LOCATION_TIERS,
    market_order: tuple[str, ...] = MARKET_TIERS,
) -> DataFrame:
    """Best location- and market-based factor per country by tier hierarchy.

    For each country and method the first tier present wins; within it the
    latest ``published`` row, then the smallest factor. Rows with a NULL
    factor or a tier outside the order are ignored. One aggregation picks the
    winner with ``min_by`` over an ordering struct, a second folds the two
    methods into columns.
    """
    ranks = [("location", t, i) for i, t in enumerate(location_order)] + [
        ("market", t, i) for i, t in enumerate(market_order)
    ]
    rank = None
    for m, t, i in ranks:
        cond = (F.col("method") == F.lit(m)) & (F.col("tier") == F.lit(t))
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    c = candidates.filter(F.col("factor").isNotNull()).withColumn("_rank", rank)
    c = c.filter(F.col("_rank").isNotNull())
    order = F.struct(
        F.col("_rank"), (-F.unix_date(F.col("published"))).alias("_newest"), F.col("factor")
    )
    best = c.groupBy("country", "method").agg(
        F.min_by(F.struct("factor", "tier"), order).alias("best")
    )
    is_loc = F.col("method") == F.lit("location")
    is_mar = F.col("method") == F.lit("market")
    return best.groupBy("country").agg(
        F.max(F.when(is_loc, F.col("best.factor"))).alias("loc_m"),
        F.max(F.when(is_loc, F.col("best.tier"))).alias("loc_tier"),
        F.max(F.when(is_mar, F.col("best.factor"))).alias("mar_m"),
        F.max(F.when(is_mar, F.col("best.tier"))).alias("mar_tier"),
    )
