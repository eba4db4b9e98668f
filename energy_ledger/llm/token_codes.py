"""Token files that give any token of a corpus without decoding a block.

Ids are stored as directly addressable codes. An id is cut into chunks of
eight bits. The lowest chunks of all ids form level 0; a bitmap marks the ids
that need more chunks, and only those have an entry in level 1, and so on. How
many marks stand before a position says where its next chunk lies, and a
directory of running counts answers that in constant time. Frequent tokens
have small ids in most vocabularies, so they cost little over one byte.

A file is a Parquet table of segments. Each holds about a million tokens of
consecutive documents with their ids and ends, so a reader opens one segment
and slices. Segments are numbered within shards, and shards in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from energy_ledger.llm.text import portions, whole_texts
from energy_ledger.llm.tokenizing import append_id, text_encoder

SEGMENT_TOKENS = 1 << 20
#: Positions that one entry of the rank directory covers.
RANK_STEP = 512

LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
SEGMENT_SCHEMA = (
    "shard int, segment int, start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


class Level(NamedTuple):
    """One chunk of some ids, a mark for those that have more, and counts of the marks."""

    chunks: np.ndarray
    more: np.ndarray
    ranks: np.ndarray


class DirectCodes:
    """A sequence of token ids with constant-time access to any of them."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        """Split ids into levels; the last level has no marks."""
        levels, ids = [], ids.astype(np.uint32)
        while len(ids) or not levels:
            more = ids > 0xFF
            marks = np.packbits(more, bitorder="little")
            counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else more
            ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
            levels.append(Level(ids.astype(np.uint8), marks, ranks))
            ids = ids[more] >> 8
        return cls(levels)

    @classmethod
    def from_rows(cls, rows: list[dict]) -> DirectCodes:
        """Open stored levels; the arrays are views of the stored bytes."""
        read = lambda row: Level(*(np.frombuffer(row[k], t) for k, t in zip(Level._fields, ("u1", "u1", "<u4"))))
        return cls([read(row) for row in rows])

    def rows(self) -> list[dict]:
        """The levels as bytes, for storing."""
        return [{k: v.tobytes() for k, v in level._asdict().items()} for level in self.levels]

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``; reads one chunk and one mark a level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, level in enumerate(self.levels):
            value |= int(level.chunks[i]) << 8 * shift
            if not level.more[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(level, i)
        return value

    def slice(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """The ids from ``start`` to before ``stop``: one slice of each level."""
        level = self.levels[depth]
        ids = level.chunks[start:stop].astype(np.uint32)
        bits = np.unpackbits(level.more[start >> 3 : (stop + 7) >> 3], bitorder="little")
        more = np.flatnonzero(bits[start & 7 :][: stop - start])
        if len(more):
            first = self._rank(level, start)
            ids[more] |= self.slice(first, first + len(more), depth + 1) << 8
        return ids

    @staticmethod
    def _rank(level: Level, i: int) -> int:
        """How many marks stand before position ``i``."""
        block = i // RANK_STEP
        marks = int.from_bytes(level.more[block * RANK_STEP >> 3 : (i >> 3) + 1].tobytes(), "little")
        return int(level.ranks[block]) + (marks & (1 << i - block * RANK_STEP) - 1).bit_count()


def write_token_codes(documents: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order.

    A missing text is the empty text and has the end id alone. Rows without a
    ``doc_id`` come first. Rows that share one are all written, one after
    another. An empty table gives an empty file. Other columns are not read.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number, start = text_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in portions(batches):
            ids, starts = append_id(*encoder.encode(whole_texts(batch["text"])), end_id)
            # A segment ends with the document that brings it to its size.
            cuts = np.flatnonzero(np.diff(starts[1:] // SEGMENT_TOKENS)) + 2
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if a == b:
                    continue
                part = ids[starts[a] : starts[b]]
                row = {
                    "shard": shard, "segment": number, "start": start, "n_tokens": len(part),
                    "doc_ids": batch["doc_id"][a:b].to_pylist(), "doc_ends": starts[a + 1 : b + 1] - starts[a],
                    "levels": DirectCodes.of(part).rows(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)
                number, start = number + 1, start + len(part)

    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.parquet(path)
    )


SEGMENT_ARROW = pa.schema(
    [("shard", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("levels", LEVELS)]
)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a token file, ``start`` counted from the beginning of the corpus.

    Running totals are taken over shards, not documents. There are as many
    shards as write tasks, so their totals are small enough to broadcast.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col("shard_tokens")
    shards = shards.select("shard", before.alias("before"))
    return segments.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_digests(segments: DataFrame) -> DataFrame:
    """Each stored document's place, length and checksum, decoded from its segment.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (over little-endian 32-bit ids).
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = DirectCodes.from_rows(row["levels"]).slice(0, row["n_tokens"]).astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts)]
                    + [pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = segments.select("start", "n_tokens", "doc_ids", "doc_ends", "levels")
    return columns.mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
