"""How much power servers draw, learned from the metered ones.

A server draws some part of its rated watts. That part is learned for each
server type and utilisation band, and pulled towards the part that all servers
draw where a band has few. A server's own readings never enter its estimate, so
estimates of metered servers show how good those of unmetered ones are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.operators.energy import daily_power, mwh_per_day, utilisation_by_month
from energy_ledger.operators.joins import join_to_few
from energy_ledger.operators.mapping import attach_rated_power
from energy_ledger.session import shared_table

#: Rated watts of the servers, about forty, that outweigh what all servers have in common.
PRIOR_WATTS = 30_000
#: Percentage points of utilisation in a band.
BAND = 10

GROUP = ["kind", "band"]
SUMS = ["rated", "drawn", "measured_watts", "cells"]


def _exact(column: str) -> Column:
    """Sum without rounding errors, so that one server's part can be taken out again."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def learned_power(servers: DataFrame, readings: DataFrame, utilisation: DataFrame, hardware: DataFrame) -> DataFrame:
    """Measured and estimated average watts, and energy, of every named snapshot row.

    ``estimated_watts`` is finite and never negative. Without rated watts it is
    the mean draw of the other metered servers, and NULL if there are none.
    ``bup`` is the day's energy in MWh, from measured watts where there are any.
    """
    named = attach_rated_power(servers.filter(F.col("servername").isNotNull()), hardware)
    drawn = daily_power(readings).select("period", "servername", F.col("acw").alias("measured_watts"))
    used = utilisation_by_month(utilisation).filter(F.col("cpu_util").between(0, 100))
    used = used.groupBy(F.col("_u_month").alias("month"), F.col("_u_name").alias("servername")).agg(F.avg("cpu_util").alias("used"))
    rows = named.join(drawn, ["period", "servername"], "left").withColumn("month", F.trunc("period", "month"))
    rows = shared_table(rows.join(used, ["month", "servername"], "left").select(
        "period", "datacenter", "type", "servername", "watts", "measured_watts",
        F.coalesce("type", F.lit("")).alias("kind"),
        F.coalesce(F.floor(F.col("used") / BAND), F.lit(-1)).alias("band"),
        F.when(F.coalesce("watts", "max_watts") > 0, F.coalesce("watts", "max_watts")).alias("rated"),
    ), "measured-servers")

    metered = rows.filter(F.col("measured_watts").isNotNull())
    metered = metered.withColumn("drawn", F.when(F.col("rated").isNotNull(), F.col("measured_watts")))
    # A server's days are much alike, so each server counts once in a band, by its means.
    mean = lambda column: F.avg(column).cast("decimal(24,6)").alias(column)
    cells = metered.groupBy("servername", *GROUP).agg(
        mean("rated"), mean("drawn"), mean("measured_watts"), F.lit(1).alias("cells")
    )
    own = cells.groupBy("servername").agg(*map(_exact, SUMS))
    total = own.agg(*map(_exact, SUMS)).first()
    own = own.select("servername", *(F.col(c).alias(f"own_{c}") for c in SUMS))
    groups = cells.groupBy(F.col("kind").alias("_kind"), F.col("band").alias("_band")).agg(
        F.sum("rated").alias("group_rated"), F.sum("drawn").alias("group_drawn")
    )
    cells = cells.select("servername", *GROUP, F.col("rated").alias("cell_rated"), F.col("drawn").alias("cell_drawn"))
    joined = rows.join(own, "servername", "left").join(cells, ["servername", *GROUP], "left")
    joined = join_to_few(joined, groups, {"kind": "_kind", "band": "_band"}, deal_by=["servername"])

    number = lambda column: F.coalesce(F.col(column), F.lit(0))
    others = lambda column: (F.lit(total[column]) - number(f"own_{column}")).cast("double")
    group = lambda column: (number(f"group_{column}") - number(f"cell_{column}")).cast("double")
    common = F.try_divide(others("drawn"), others("rated"))
    part = (group("drawn") + PRIOR_WATTS * common) / (group("rated") + PRIOR_WATTS)
    estimate = F.coalesce(part * F.col("rated"), F.try_divide(others("measured_watts"), others("cells")))
    result = joined.withColumn("estimated_watts", F.when(estimate.isNotNull(), F.greatest(estimate, F.lit(0.0))))
    return result.select(
        "period", "datacenter", "type", "servername", "watts", "measured_watts", "estimated_watts",
        mwh_per_day(F.coalesce("measured_watts", "estimated_watts")).alias("bup"),
    )
