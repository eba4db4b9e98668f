"""Helpers shared by the job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Results are rounded to this many decimals. Rated energy in MWh has up to 8
# decimals, so 9 keeps every exact value and hides only the last-bit noise
# of summing doubles in a different order.
DIGITS = 9


def rounded(df: DataFrame, digits: int = DIGITS) -> DataFrame:
    """Round every double column of ``df``, keeping names and order."""
    return df.select(*[
        F.round(F.col(f.name), digits).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ])
