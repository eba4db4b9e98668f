"""Times in which the power polling of a server fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Two polls missed in a row, at one every 20 minutes.
GAP = dt.timedelta(minutes=50)


def polled_spans(readings: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """First and last poll of each server in cells as long as ``gap``: ``period, servername, cell, first, last``.

    Two polls in one cell are less than ``gap`` apart, so no outage lies
    between them, and minima and maxima are all that has to be kept.
    """
    cell = F.floor(F.unix_micros("ts") / (gap // dt.timedelta(microseconds=1)))
    named = readings.filter("servername IS NOT NULL")
    keys = [F.to_date("ts").alias("period"), "servername", cell.alias("cell")]
    return named.groupBy(*keys).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Combine spans that several readers or batches have of the same cells."""
    return spans.groupBy("period", "servername", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def polling_outages(spans: DataFrame, servers: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Times of more than ``gap`` between two polls of a server: ``servername, last_before, first_after, minutes``.

    ``spans`` come from :func:`polled_spans` with the same ``gap``. A poll
    counts if the server is in that day's inventory. A server of the latest
    inventory that is silent at the end has no ``first_after``, and its minutes
    count up to the latest poll of any server.
    """
    hosts = servers.select("period", "servername")
    known = spans.join(hosts, ["period", "servername"], "left_semi")
    minutes = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 60e6
    longer = lambda start, end: F.unix_micros(end) - F.unix_micros(start) > gap // dt.timedelta(microseconds=1)
    in_order = Window.partitionBy("servername").orderBy("first")
    pairs = known.select("servername", F.lag("last").over(in_order).alias("last_before"), F.col("first").alias("first_after"))
    over = pairs.filter(longer("last_before", "first_after"))

    latest, day = known.agg(F.max(F.unix_micros("last"))).first()[0], servers.agg(F.max("period")).first()[0]
    now = F.timestamp_micros(F.lit(latest).cast("long"))
    ends = known.groupBy("servername").agg(F.max("last").alias("last_before"))
    silent = ends.filter(longer("last_before", now)).join(hosts.filter(F.col("period") == F.lit(day)), "servername", "left_semi")
    return over.select("*", minutes("last_before", "first_after").alias("minutes")).union(
        silent.select("servername", "last_before", F.lit(None).cast("timestamp"), minutes("last_before", now))
    )
