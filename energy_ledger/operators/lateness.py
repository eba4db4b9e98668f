"""Late readings: rows that landed after their day had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days after which the daily stream closes a day, counted from the midnight that ends it.
ALLOWANCE_DAYS = 3


def late_readings(landings: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """Per UTC day of ``ts`` and server: readings, how many landed late, and their share.

    A reading is late if ``landed_at`` is at or after the close of its day.
    Names count as written, NULL is a group of its own, and groups without
    late readings have 0.
    """
    day = F.to_date("ts")
    closes = F.to_timestamp(F.date_add(day, 1 + allowance_days))
    late = F.count_if(F.col("landed_at") >= closes)
    found = landings.groupBy(day.alias("period"), "servername").agg(F.count("*").alias("readings"), late.alias("late"))
    return found.withColumn("late_share", F.col("late") / F.col("readings"))
