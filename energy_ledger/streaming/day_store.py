"""Results by day that a stream keeps up to date, however long it has been running.

Each micro-batch adds partial results under ``partials/period=.../batch_id=...``.
A day closes once readings have gone on for long enough after it. Its partial
results are then combined into one folder under ``days``, so reading a result
takes the closed days as they are and combines only the few open ones.

A batch that runs again after a failure writes to the same folders as before
and so changes nothing. Rows that arrive for a closed day are kept apart.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from energy_ledger.sources.stages import read_if_there

#: ``latest`` is the greatest ``ts`` so far, in microseconds since 1970.
PROGRESS = "batch_id long, latest long"


@dataclass(frozen=True)
class DayResults:
    """How rows become results of days.

    ``partial`` aggregates rows that have ``ts`` and its UTC day ``period``;
    its result has ``period`` too. ``combine`` merges partial results of the
    same keys and keeps their columns.
    """

    partial: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handler``: once for all that is there, or at every interval."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def start_day_stream(
    readings: DataFrame,
    results: DayResults,
    sink: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(days=3),
    available_now: bool = True,
    interval: str = "20 minutes",
) -> StreamingQuery:
    """Keep ``results`` of a stream of rows with ``ts`` up to date under ``sink``.

    A day closes when earlier batches have a ``ts`` more than ``lateness``
    after its end. Later rows for it, and rows without ``ts``, go to ``late``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _progress(spark, sink, batch_id - 1)
        closed = _last_closed(before, lateness)
        rows = batch.withColumn("period", F.to_date("ts"))
        late = F.col("ts").isNull() if closed is None else F.col("ts").isNull() | (F.col("period") <= F.lit(closed))
        # The batch feeds three outputs.
        rows = rows.withColumn("_late", late).persist()
        try:
            _write(rows.filter("_late").drop("_late", "period"), os.path.join(sink, "late"), batch_id)
            partial = results.partial(rows.filter("NOT _late").drop("_late"))
            _write(partial, os.path.join(sink, "partials"), batch_id, "period")
            latest = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
        finally:
            rows.unpersist()
        latest = max((x for x in (latest, before and before.latest) if x is not None), default=None)
        after = Row(batch_id=batch_id, latest=latest)
        newly_closed = _last_closed(after, lateness)
        if newly_closed != closed:
            days = _partials(spark, sink, partial.schema, closed, newly_closed)
            _overwrite(results.combine(days), os.path.join(sink, "days"), "period")
        # Two folders take turns, so one is whole at any time.
        spark.createDataFrame([after], PROGRESS).coalesce(1).write.mode("overwrite").parquet(_turn(sink, batch_id))

    return run_stream(readings, handle, checkpoint, available_now, interval)


def day_results(spark: SparkSession, sink: str, results: DayResults, schema: StructType, lateness: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """The results so far; ``schema`` is that of the stream's rows and ``lateness`` that of the stream."""
    empty = spark.createDataFrame([], schema).withColumn("period", F.to_date("ts"))
    schema = results.combine(results.partial(empty)).schema
    progress = max(filter(None, (_progress(spark, sink, turn, any_batch=True) for turn in (0, 1))), default=None)
    if progress is None or progress.latest is None:
        return spark.createDataFrame([], schema)
    closed = _last_closed(progress, lateness)
    days = read_if_there(spark, os.path.join(sink, "days"), schema).filter(F.col("period") <= F.lit(closed))
    still_open = _partials(spark, sink, schema, closed, _utc(progress.latest).date())
    return days.select(*schema.names).union(results.combine(still_open).select(*schema.names))


def late_rows(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Rows that arrived for a day that had closed."""
    return read_if_there(spark, os.path.join(sink, "late"), schema).select(*schema.names)


def _write(rows: DataFrame, path: str, batch_id: int, *keys: str) -> None:
    _overwrite(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, *keys, "batch_id")


def _overwrite(rows: DataFrame, path: str, *keys: str) -> None:
    """Replace only those partitions that ``rows`` has."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _turn(sink: str, batch_id: int) -> str:
    return os.path.join(sink, "progress", f"turn={batch_id % 2}")


def _progress(spark: SparkSession, sink: str, batch_id: int, any_batch: bool = False) -> Row | None:
    """What a batch recorded, or with ``any_batch`` the one that last took the same turn."""
    if batch_id < 0:
        return None
    row = read_if_there(spark, _turn(sink, batch_id), PROGRESS).first()
    if not any_batch and (row is None or row.batch_id != batch_id):
        raise RuntimeError(f"{sink} has no progress of batch {batch_id}; sink and checkpoint don't belong together")
    return row


def _utc(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _last_closed(progress: Row | None, lateness: dt.timedelta) -> dt.date | None:
    if progress is None or progress.latest is None:
        return None
    return (_utc(progress.latest) - lateness).date() - dt.timedelta(days=1)


def _partials(spark: SparkSession, sink: str, schema: StructType, after: dt.date | None, until: dt.date) -> DataFrame:
    """Partial results of the days from the one following ``after`` to ``until``, listing only their folders."""
    root = os.path.join(sink, "partials")
    folders = root
    if after is not None:
        days = [after + dt.timedelta(days=i + 1) for i in range((until - after).days)]
        folders = os.path.join(root, f"period={{{','.join(map(str, days))}}}")
    return read_if_there(spark, folders, schema, root).filter(F.col("period") <= F.lit(until))
