"""The power factor: the fraction of rated power a server draws at a CPU load.

The step table is part of the methodology and must stay exactly as below:
each band's upper bound is inclusive, a negative load falls in the first
band, and a load above 100 % or a missing load gives 0 (so a server with no
utilisation is estimated to use no energy).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# (inclusive upper bound of CPU utilisation %, power factor), in band order.
PF_BANDS: tuple[tuple[float, float], ...] = (
    (5.0, 0.30),
    (15.0, 0.42),
    (25.0, 0.46),
    (35.0, 0.51),
    (45.0, 0.56),
    (55.0, 0.61),
    (65.0, 0.68),
    (75.0, 0.74),
    (85.0, 0.82),
    (95.0, 0.91),
    (100.0, 1.00),
)


def power_factor(util: Column | str) -> Column:
    """Power factor of a utilisation column, as a chained ``CASE WHEN``.

    Built from native expressions only, so it stays inside whole-stage
    code generation.
    """
    u = F.col(util) if isinstance(util, str) else util
    expr = None
    for bound, pf in PF_BANDS:
        cond = u <= F.lit(bound)
        expr = F.when(cond, F.lit(pf)) if expr is None else expr.when(cond, F.lit(pf))
    return expr.otherwise(F.lit(0.0))


def pf_case_sql(arg: str) -> str:
    """The same table as a SQL ``CASE`` over ``arg`` (doubles, not decimals)."""
    arms = " ".join(f"WHEN {arg} <= {bound!r} THEN {pf!r}" for bound, pf in PF_BANDS)
    return f"CASE {arms} ELSE 0.0 END"


def register_pf_function(spark: SparkSession, name: str = "pf") -> None:
    """Register ``pf(u)`` as a temporary SQL function for ``spark.sql`` users."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(u DOUBLE) RETURNS DOUBLE "
        f"RETURN {pf_case_sql('u')}"
    )
