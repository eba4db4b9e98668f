"""Packing documents into training sequences of a fixed length with little padding.

Texts become pieces of at most one sequence. Pieces are dealt at random to
groups of bounded size, and each group is packed on its own: best fit gives a
first solution, then bin completion tries to save sequences. Bin completion
fills one sequence after another around the largest piece left. It tries only
undominated fillings, those of which no piece or set of pieces can be traded
for a larger piece that fits, and gives up a branch once its padding exceeds
what a better solution may have.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import portions, whole_texts
from energy_ledger.llm.tokenizing import append_id, text_encoder
from energy_ledger.session import shared_table

#: Pieces that are packed together; more pieces make more groups.
GROUP_PIECES = 50_000
#: Fillings that bin completion tries in a group before it keeps what it has.
SEARCH_STEPS = 20_000
#: Further fillings for each bin with padding, since every solution takes one step a bin.
BIN_STEPS = 4

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, sequence_tokens: int, end_id: int) -> DataFrame:
    """Cut each text's ids, with ``end_id`` last, into pieces of at most ``sequence_tokens``.

    A missing text counts as empty and gives one piece with the end id alone.
    Repeated rows give repeated pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in portions(batches):
            ids, starts = append_id(*encoder.encode(whole_texts(batch["text"])), end_id)
            ids = ids.astype("<u4")
            lengths = np.diff(starts)
            counts = -(-lengths // sequence_tokens)
            docs = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = piece * sequence_tokens
            length = np.minimum(lengths[docs] - begin, sequence_tokens)
            at = starts[docs] + begin
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(docs)), pa.array(piece, pa.int32()), pa.array(begin), pa.array(length)]
                + [pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(
    documents: DataFrame, tokenizer: str, sequence_tokens: int = 2048, end_id: int = 0, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign every piece of every text to a place in a training sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    The pieces of a sequence follow one another from offset 0 without gaps.
    Pieces of full length fill a sequence alone. An empty table gives no rows.
    Other columns are not read.
    """
    pieces = token_pieces(documents, tokenizer, sequence_tokens, end_id)
    pieces = shared_table(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def place(table: pa.Table) -> pa.Table:
        # Row order in a group depends on the shuffle; sorted, a rerun packs alike.
        table = table.sort_by("row")
        bins, offsets = pack(table["length"].to_numpy(), sequence_tokens)
        group = table["group"].to_numpy().astype(np.int64) << 32
        table = table.drop_columns(["group", "row"])
        return table.append_column("sequence_id", pa.array(group + bins)).append_column("offset", pa.array(offsets))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece; no bin holds more than ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    bins = best_fit(lengths[order].tolist(), capacity)
    contents: dict[int, list[int]] = defaultdict(list)
    for item, number in zip(order.tolist(), bins):
        contents[number].append(item)
    contents = improve(list(contents.values()), lengths.tolist(), capacity)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(contents):
        number[items] = b
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return number, offset


def best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Put each length into the fullest bin that has room for it, else into a new bin."""
    bins, rooms, used = [], defaultdict(list), 0
    free = 0  # bit r is set if some bin has room r
    for length in lengths:
        fits = free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, number, used = capacity, used, used + 1
        bins.append(number)
        rooms[room - length].append(number)
        free |= 1 << room - length
    return bins


def improve(contents: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Repack the bins that have padding into fewer, if bin completion finds a way.

    Full bins stay: their pieces can't be packed better. Without a whole
    bin's worth of padding no packing is shorter, and the search is skipped.
    """
    full = [x for x in contents if sum(lengths[i] for i in x) == capacity]
    open_bins = [x for x in contents if sum(lengths[i] for i in x) < capacity]
    items = defaultdict(list)
    for i in (i for x in open_bins for i in x):
        items[lengths[i]].append(i)
    counts = {length: len(x) for length, x in items.items()}
    better = complete_bins(counts, capacity, len(open_bins))
    if better is None:
        return contents
    return full + [[items[length].pop() for length in x] for x in better]


def complete_bins(counts: dict[int, int], capacity: int, incumbent: int) -> list[list[int]] | None:
    """Pack so many pieces of each length into fewer bins than ``incumbent``, or None.

    Depth-first branch and bound. A level of the search is one bin; its
    branches are the fillings around the largest piece left, least padding
    first. The number of fillings tried is bounded in proportion to the bins,
    so the best known solution may stand although a better one exists.
    """
    steps = SEARCH_STEPS + BIN_STEPS * incumbent
    total, best = sum(length * n for length, n in counts.items()), None
    left = dict(counts)
    while incumbent > -(-total // capacity):
        allowed = (incumbent - 1) * capacity - total
        packed, branches, padding = [], [_fillings(left, capacity)], [0]
        while branches and steps > 0:
            steps -= 1
            filling = next(branches[-1], None)
            if filling is None or padding[-1] + capacity - sum(filling) > allowed:
                # Fillings come with growing padding, so no later one fits either.
                branches.pop()
                padding.pop()
                if packed:
                    for length in packed.pop():
                        left[length] = left.get(length, 0) + 1
                continue
            for length in filling:
                left[length] -= 1
                if not left[length]:
                    del left[length]
            packed.append(filling)
            if not left:
                break
            padding.append(padding[-1] + capacity - sum(filling))
            branches.append(_fillings(left, capacity))
        if left or not packed:
            return best
        best, incumbent, left = packed, len(packed), dict(counts)
    return best


def _fillings(counts: dict[int, int], capacity: int, most: int = 64) -> Iterator[list[int]]:
    """Undominated fillings of a bin around the largest length, least padding first.

    The first ``most`` found are sorted; larger pieces are tried first. The
    search goes down one step for each length in the bin, with all its copies.
    """
    largest = max(counts)
    lengths = sorted(counts)
    there = sum(1 << length for length in lengths)
    smaller = dict(zip(lengths, accumulate((length * counts[length] for length in lengths), initial=0)))

    def copies(length: int, room: int) -> range:
        # Room for one more copy must be taken by smaller pieces, as far as there are any.
        top = min(counts[length], room // length)
        least = -((length + smaller[length] - room - 1) // length)
        return range(top, max(1, min(top, least)) - 1, -1)

    def extend(chosen: dict[int, int], room: int, below: int) -> Iterator[dict[int, int] | None]:
        fits = there & (1 << min(room + 1, below)) - 1
        if not fits:
            yield None if _dominated(chosen, room, there, counts, largest) else chosen
        while fits:
            length = fits.bit_length() - 1
            fits ^= 1 << length
            for n in copies(length, room):
                yield from extend({**chosen, length: n}, room - n * length, length)

    tried = (x for n in copies(largest, capacity) for x in extend({largest: n}, capacity - n * largest, largest))
    found = islice(filter(None, islice(tried, 4 * most)), most)
    full = lambda chosen: sum(length * n for length, n in chosen.items())
    for chosen in sorted(found, key=full, reverse=True):
        yield [length for length, n in chosen.items() for _ in range(n)]


def _dominated(chosen: dict[int, int], room: int, there: int, counts: dict[int, int], largest: int) -> bool:
    """Whether a piece left out fits in, or could take the place of smaller ones around the largest."""
    sums = 1  # bit s is set if some of the pieces add up to s
    for length, n in chosen.items():
        if n == counts[length]:
            there ^= 1 << length
        n, some = n - (length == largest), 1
        while n > 0:
            some = min(some, n)
            sums |= sums << some * length
            n, some = n - some, 2 * some
    # A piece is longer than what it replaces, by no more than the room.
    longer, reach = sums << 1, 1
    while reach < room:
        step = min(reach, room - reach)
        longer |= longer << step
        reach += step
    return room > 0 and longer & there != 0
