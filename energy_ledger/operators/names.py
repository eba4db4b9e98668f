"""Names with typing errors, matched to the names that were meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.session import shared_table


def trimmed(name: Column | str) -> Column:
    """A name without white space of any kind at its ends."""
    return F.regexp_replace(name, r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def plain_name(name: Column | str) -> Column:
    """A name without white space of any kind at its ends, in lower case."""
    return F.lower(trimmed(name))


def shortened(name: Column, deletions: int) -> Column:
    """The name and all that is left of it after up to so many deletions of one character."""
    places = lambda text: F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = lambda text: F.transform(places(text), lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))
    found = reached = F.array(name)
    for _ in range(deletions):
        reached = F.array_distinct(F.flatten(F.transform(reached, without)))
        found = F.concat(found, reached)
    return F.array_distinct(found)


def misspelt_names(readings: DataFrame, servers: DataFrame, max_distance: int = 2) -> DataFrame:
    """The inventory server that each unknown name of the readings may mean.

    Returns ``servername, readings, distance, candidates, suggestion``. The
    distance is the number of characters to insert, delete or replace, with
    case and outer white space ignored. ``candidates`` counts the inventory
    names that are nearest, and only a single one is suggested.

    Two names at distance ``d`` have a common text after up to ``d`` deletions
    each, so names meet by an equal key and never in all pairs. Names found at
    a smaller distance take no part in the search for greater ones.
    """
    known = servers.select(F.col("servername").alias("meant")).dropna().distinct()
    counts = readings.filter("servername IS NOT NULL").groupBy("servername").agg(F.count("*").alias("readings"))
    unknown = shared_table(counts.join(known, counts["servername"] == known["meant"], "left_anti"), "unknown-names")
    known, left, found = known.withColumn("known", plain_name("meant")), unknown.select("servername", plain_name("servername").alias("name")), None
    for distance in range(max_distance + 1):
        key = lambda name: F.explode(F.transform(shortened(F.col(name), distance), lambda text: F.xxhash64(text))).alias("key")
        pairs = left.select("*", key("name")).join(known.select("*", key("known")), "key")
        near = pairs.filter(F.levenshtein("name", "known") == distance).select("servername", "meant").distinct()
        near = near.groupBy("servername").agg(F.count("*").alias("candidates"), F.min("meant").alias("suggestion"))
        near = shared_table(near.withColumn("distance", F.lit(distance)), "near-names")
        left = left.join(near, "servername", "left_anti")
        found = near if found is None else found.union(near)
    single = F.when(F.col("candidates") == 1, F.col("suggestion")).alias("suggestion")
    return unknown.join(found, "servername", "left").select(
        "servername", "readings", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"), single
    )
