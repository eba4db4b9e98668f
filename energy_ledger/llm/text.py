"""Helpers for whole batches of texts inside Arrow tasks: word splitting and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


#: Bytes of text that a task works on at a time; a longer text is taken whole.
PORTION = 2 << 20


class Words(NamedTuple):
    """The words of a batch of texts.

    Text ``i`` holds the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def whole_texts(column: pa.Array) -> pa.Array:
    """The texts of a column, a missing one as the empty text."""
    return pc.fill_null(column.cast(pa.string()), "")


def portions(batches: Iterable[pa.RecordBatch], size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column ``text`` has about ``size`` bytes in each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, end - start)
        # Workers live on between tasks; what they don't need goes back to the system.
        pa.default_memory_pool().release_unused()


def by_portion(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a function of whole texts to a column, a portion at a time."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.concat_arrays([function(whole_texts(part["text"])) for part in portions([batch])])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space, keeping each distinct word once.

    ``lower`` turns A-Z into a-z first; other letters keep their case.
    """
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if blank >= 0:
        # White space at either end of a text gives an empty word there.
        keep = codes != blank
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return Words(encoded.dictionary, codes, offsets.astype(np.int64))


def take_ragged(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[r]:offsets[r + 1]]`` for each ``r`` in ``rows``.

    Returns the values and where each row's part starts, with the end last.
    """
    starts = offsets[:-1][rows]
    lengths = offsets[1:][rows] - starts
    out = np.zeros(len(rows) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    index = np.repeat((starts - out[:-1]).astype(np.int32 if out[-1] < 2**31 else np.int64), lengths)
    index += np.arange(out[-1], dtype=index.dtype)
    return values[index], out


def hash_words(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same on every machine."""
    data = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(vocabulary.buffers()[1], np.int32)[vocabulary.offset :][: len(vocabulary) + 1]
    if len(vocabulary) == 0:
        return np.zeros(0, np.uint64)
    lengths = np.diff(offsets)
    place = np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], lengths)
    terms = mix(data[offsets[0] : offsets[-1]].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    ends = offsets - offsets[0]
    return mix(sums[ends[1:]] - sums[ends[:-1]] + np.uint64(seed) + lengths.astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (the SplitMix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
