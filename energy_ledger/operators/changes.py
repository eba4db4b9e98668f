"""Why the energy and emissions of a data centre differ between two ranges of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.session import shared_table

#: First and last day of a range, both included.
Days = tuple[dt.date, dt.date]
PARTS = {"total": "tot_energy", "draw": "bup", "overheads": "it_oh + b_oh"}


def change_drivers(report: DataFrame, earlier: Days, later: Days) -> DataFrame:
    """Mean daily energy and emissions in both ranges, by what may have changed them.

    ``report`` has the columns of the carbon report and ``loc_m``. Each data
    centre with rows in both ranges gets four rows: servers that are there only
    in the later range (``added``) or only in the earlier one (``removed``), and
    for all others their own energy (``draw``) and their ``overheads``. These
    add up to the mean daily energy of the data centre. Rows without a data
    centre or total energy don't count.
    """
    ranges = {"earlier": F.col("period").between(*earlier), "later": F.col("period").between(*later)}
    rows = report.dropna(subset=["datacenter", "tot_energy"]).where(ranges["earlier"] | ranges["later"])
    figures = {f"{part}_energy": F.expr(energy) for part, energy in PARTS.items()}
    figures |= {f"{part}_loc": F.expr(f"({energy}) * coalesce(loc_m, 0)") for part, energy in PARTS.items()}
    sums = [F.sum(figure).alias(name) for name, figure in figures.items()]
    daily = shared_table(rows.groupBy("datacenter", "servername", "period").agg(*sums), "server-days")

    days = daily.groupBy("datacenter").agg(
        *(F.count_distinct(F.when(inside, F.col("period"))).alias(f"{name}_days") for name, inside in ranges.items())
    )
    servers = daily.groupBy("datacenter", "servername").agg(
        *(F.max(inside).alias(name) for name, inside in ranges.items()),
        *(F.sum(F.when(inside, F.col(f))).alias(f"{name}_{f}") for name, inside in ranges.items() for f in figures),
    )
    drivers = {
        "added": ("later AND NOT earlier", "total"),
        "removed": ("earlier AND NOT later", "total"),
        "draw": ("earlier AND later", "draw"),
        "overheads": ("earlier AND later", "overheads"),
    }
    columns = [(name, unit) for unit in ("energy", "loc") for name in ranges]
    totals = servers.groupBy("datacenter").agg(*(
        F.coalesce(F.sum(F.when(F.expr(which), F.col(f"{name}_{part}_{unit}"))), F.lit(0.0)).alias(f"{driver}_{name}_{unit}")
        for driver, (which, part) in drivers.items() for name, unit in columns
    ))
    per_day = [
        F.struct(F.lit(driver).alias("driver"), *(
            (F.col(f"{driver}_{name}_{unit}") / F.col(f"{name}_days")).alias(f"{name}_{unit}") for name, unit in columns
        ))
        for driver in drivers
    ]
    both = totals.join(days.where("earlier_days > 0 AND later_days > 0"), "datacenter")
    return both.select("datacenter", F.inline(F.array(*per_day)))
