"""Stretches of a text that say the same words again and again, found and cut down to one round.

A run repeats its first ``period`` words at least four times in all. The words
of a run equal those one period later, so every run shares a piece of known
least length with itself at that distance. Such pieces are indexed for growing
classes of periods. Each occurrence is paired with the next one in the same
document, and a pair is extended word by word to the whole run, unless a run
with the same distance already covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import mix, portions, split_words, whole_texts

#: Least words and least rounds of a run. With fewer than four rounds, the next occurrence
#: of a piece need not be one period away.
LEAST_WORDS, LEAST_ROUNDS = 6, 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def period_classes(longest: int) -> Iterator[tuple[int, int, int]]:
    """Classes of periods for texts of at most ``longest`` words: first and last period, and words in a piece.

    A piece with two periods whose sum is at most its length (and their common
    divisor) also has that divisor as a period. So in a class whose last period
    is about half a piece, the next occurrence is one true period away.
    """
    overlap = lambda q: max(LEAST_WORDS - q, (LEAST_ROUNDS - 1) * q)
    first = 1
    while first * LEAST_ROUNDS <= longest:
        piece = min(overlap(first), overlap(first + 1))
        last = (piece + 2) // 2
        yield first, last, piece
        first = last + 1


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs in texts of numbered words: rows of text, start in the text, length and period."""
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.repeat(offsets[1:], sizes)
    hashes, size = mix(words.astype(np.uint64)), 1
    places, found = np.arange(len(words)), []
    for first, last, piece in period_classes(int(sizes.max(initial=0))):
        places = places[places + piece <= ends[places]]
        # A piece is hashed as shorter pieces that cover it; all of them must occur twice too.
        joined, whole = text[places].astype(np.uint64), np.ones(len(places), bool)
        for at in [*range(0, piece - size, size), piece - size]:
            part = hashes[places + at]
            joined, whole = mix(joined + part), whole & (part != 0)
        places, joined = places[whole], joined[whole]
        places, following, repeated = _next_places(places, joined)
        if not len(repeated):
            break
        lag = following - places
        seeds = (lag >= first) & (lag <= last)
        found += _extend(words, offsets, text, places[seeds], lag[seeds], piece)
        places, order = np.unique(repeated["place"], return_index=True)
        hashes = np.zeros(len(words), np.uint64)
        hashes[places] = repeated["hash"][order]
        size = piece
    runs = np.array(found, np.int64).reshape(-1, 4)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _next_places(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places with the next place of the same hash, and all places whose hash occurs again or before."""
    # Most pieces occur once; a table of short hashes drops most of them before sorting.
    bits = max(10, int(len(hashes)).bit_length() + 2)
    short = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    some = np.bincount(short, minlength=1 << bits)[short] > 1
    places, hashes = places[some], hashes[some]
    order = np.argsort(hashes, kind="stable")
    places, hashes = places[order], hashes[order]
    same = hashes[1:] == hashes[:-1]
    again = np.append(same, False) | np.append(False, same) if len(hashes) else np.zeros(0, bool)
    repeated = np.zeros(np.count_nonzero(again), [("place", np.int64), ("hash", np.uint64)])
    repeated["place"], repeated["hash"] = places[again], hashes[again]
    return places[:-1][same], places[1:][same], repeated


def _extend(
    words: np.ndarray, offsets: np.ndarray, text: np.ndarray, places: np.ndarray, lags: np.ndarray, piece: int
) -> list[tuple[int, int, int, int]]:
    """Extend pairs of equal pieces to whole runs, each run once."""
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    # Pairs one word apart belong together; too few of them can't make a run.
    apart = (np.diff(places) != 1) | (np.diff(lags) != 0)
    heads = np.flatnonzero(np.append(True, apart)[: len(places)])
    lengths = np.diff(np.append(heads, len(places))) + piece - 1 + lags[heads]
    heads = heads[lengths >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * lags[heads])]
    found, covered = [], {}
    for place, lag in zip(places[heads].tolist(), lags[heads].tolist()):
        if place < covered.get(lag, 0):
            continue
        low, high = offsets[text[place]], offsets[text[place] + 1]
        end = place + _equal(words[place : high - lag], words[place + lag : high])
        start = place - _equal(words[low:place][::-1], words[low + lag : place + lag][::-1])
        covered[lag] = end
        if end + lag - start >= max(LEAST_WORDS, LEAST_ROUNDS * lag):
            found.append((int(text[place]), int(start - low), int(end + lag - start), lag))
    return found


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their beginning."""
    at, step = 0, 64
    while at < len(a):
        other = a[at : at + step] != b[at : at + step]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 2
    return len(a)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """All runs of every text, and the text with one round of each: ``doc_id, n_words, runs, text``.

    Runs have ``start`` (a word number from 0), ``length`` and the smallest
    ``period``, in words, and are ordered by start, then period. ``text`` has
    the words that no run repeats, joined by single spaces. A missing text
    counts as empty. Repeated rows are all returned; other columns are not read.
    """
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = split_words(whole_texts(batch["text"]))
            runs = find_runs(words.codes, words.offsets)
            keep = np.ones(len(words.codes), bool)
            for text, start, length, period in runs.tolist():
                begin = words.offsets[text] + start
                keep[begin + period : begin + length] = False
            bounds = np.searchsorted(runs[:, 0], np.arange(len(batch) + 1))
            structs = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(RUN))
            left = words.vocabulary.take(pa.array(words.codes[keep]))
            ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left), " ")
            columns = [batch["doc_id"], pa.array(np.diff(words.offsets)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)]
            yield pa.RecordBatch.from_arrays([*columns, texts], ["doc_id", "n_words", "runs", "text"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)
