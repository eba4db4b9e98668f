"""Joins whose keys have few values, each of which may match a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are dealt.
PARTS = 32


def join_to_few(rows: DataFrame, few: DataFrame, keys: dict[str, str], deal_by: list[str]) -> DataFrame:
    """Left join ``rows`` to ``few``, a table with one or a few rows for each key.

    ``keys`` maps columns of ``rows`` to those of ``few``, which are dropped. If
    Spark has to shuffle, rows of one key are dealt over ``PARTS`` tasks by
    their ``deal_by`` columns and each task gets a copy of the few. Names make
    good ``deal_by`` columns; computed doubles don't, since a task that runs
    again may compute another last digit.
    """
    part = F.pmod(F.xxhash64(*deal_by), F.lit(PARTS)).cast("int")
    dealt = rows.withColumn("_part", part)
    copies = few.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = [dealt[left] == copies[right] for left, right in keys.items()]
    return dealt.join(copies, [*same, dealt["_part"] == copies["_copy"]], "left").drop("_part", "_copy", *keys.values())
