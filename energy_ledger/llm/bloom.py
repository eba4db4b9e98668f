"""Bloom filters of a column of hashes, filled by tasks and merged bit by bit.

A filter has at most ``MAX_BITS`` bits, however many rows there are. Beyond
about a tenth as many rows it lets more and more through that it should hold
back, but never holds back what it should let through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import mix

#: Bits of the largest filter: 32 MB, held by the driver and once by each Python worker.
MAX_BITS = 1 << 28
SEGMENT_BITS = 1 << 20
BITS_PER_ROW = 16
#: Bits that each hash sets.
PROBES = 2


def hash_filter(hashes: DataFrame, rows: int, repeated: bool = False) -> np.ndarray:
    """The bits that a column ``hash`` of longs sets, or those it sets more than once.

    Each task fills a filter of its own, and filters are merged segment by
    segment: a bit is set more than once if it was in a task, or in two tasks.
    """
    bits = min(MAX_BITS, max(SEGMENT_BITS, 1 << (BITS_PER_ROW * rows).bit_length()))
    segments, width = bits // SEGMENT_BITS, SEGMENT_BITS // 8
    schema = "segment int, once binary, more binary"

    def pack(number: int, once: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
        row = [[number], [zlib.compress(once, 1)], [zlib.compress(more, 1)]]
        types = (pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], ["segment", "once", "more"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            places, counts = np.unique(probes(batch["hash"], bits), return_counts=True)
            seen = once[places >> 3] >> (places & 7).astype(np.uint8) & 1
            set_bits(once, places)
            set_bits(more, places[(counts > 1) | (seen > 0)])
        for i in range(segments):
            part = slice(i * width, (i + 1) * width)
            if once[part].any():
                yield pack(i, once[part], more[part])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, more = (np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "more"))
                if row["segment"] in merged:
                    a, b = merged[row["segment"]]
                    once, more = a | once, b | more | a & once
                merged[row["segment"]] = once, more
        for i, (once, more) in merged.items():
            yield pack(i, once, more)

    filled = hashes.select("hash").mapInArrow(fill, schema)
    found = filled.repartition("segment").mapInArrow(merge, schema).select("segment", "more" if repeated else "once").collect()
    bitmap = np.zeros(bits // 8, np.uint8)
    for segment, part in found:
        bitmap[segment * width :][:width] = np.frombuffer(zlib.decompress(part), np.uint8)
    return bitmap


def probes(hashes: pa.Array, bits: int) -> np.ndarray:
    """The first bit of every hash, then the second of every hash."""
    first = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
    return (np.concatenate([mix(first + np.uint64(i)) for i in range(PROBES)]) % np.uint64(bits)).astype(np.int64)


def set_bits(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> 3, (1 << (places & 7)).astype(np.uint8))


def has_all_bits(bitmap: np.ndarray, hashes: np.ndarray | pa.Array) -> np.ndarray:
    """Whether all bits of each hash are set."""
    places = probes(pa.array(hashes), len(bitmap) * 8)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).reshape(PROBES, -1).all(axis=0)


def may_be_in(frame: DataFrame, bitmap: np.ndarray, hashes: Column) -> Column:
    """Whether a hash may be among those that set the filter's bits; none of them is missed."""
    shared = frame.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def check(column: pa.Array) -> pa.Array:
        return pa.array(has_all_bits(shared.value, column))

    return check(hashes)
