"""Log-probabilities of texts under an n-gram model of the corpus they belong to.

The probability of a word after a context is

    (count of both + weight * probability of the word) / (count of the context + weight)

Its numerator needs only n-grams that end in the word, and its denominator only
n-grams that end in the word before. So a corpus can be dealt out by word: the
part that has all occurrences of a word counts what stands before it, builds a
trie of that, looks every occurrence up in it and adds the logarithms up by
text. No part needs another's counts, and no task needs the whole model.

A word that would fill much of a part is dealt out by the word before it as
well. Its own count is then known from a first pass over all words.

A text's score mixes models of one, two and three words with equal chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.ngram_trie import build_level, context_logs, look_up, word_logs
from energy_ledger.llm.text import hash_words, mix, portions, split_words, whole_texts
from energy_ledger.session import shared_table

#: Occurrences of words in a part, about.
PART_TOKENS = 1_500_000
#: Texts that are dealt out together; their numbers fit in 15 bits.
BLOCK_TEXTS = 10_000
#: Bytes of text that are dealt out together; each block names its words once.
BLOCK_BYTES = 4 << 20
#: Further occurrences that follow the word's own probability, after one and two words.
PAIR_WEIGHT, TRIPLE_WEIGHT = 300.0, 30.0
#: Added to each word's count.
EXTRA = 0.1
START, END = np.uint64(1), np.uint64(2)
HELD_OUT = 1 << 15

PIECES = "part int, block long, words binary, runs binary, before binary, earlier binary, texts binary"
ABOUT = "doc_ids array<long>, lengths array<long>"
SUMS = "block long, texts binary, sums binary, " + ABOUT


def text_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words between a start and an end, where texts start, and their lengths."""
    words = split_words(texts, lower=True)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + 2 * np.arange(len(texts))
    sequence = np.empty(len(words.codes) + 2 * len(texts), np.uint64)
    inside = np.ones(len(sequence), bool)
    inside[starts] = inside[starts + lengths + 1] = False
    sequence[inside] = hash_words(words.vocabulary)[words.codes]
    sequence[starts], sequence[starts + lengths + 1] = START, END
    return sequence, starts, lengths


def text_scores(documents: DataFrame) -> DataFrame:
    """Score every text with a model of those that are not ``held_out``.

    ``documents`` has ``doc_id``, ``text`` and a boolean ``held_out``. Returns
    ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of those, in the
    training texts), ``train_tokens``, ``base_score`` (by single words) and
    ``score``, both as log10 probabilities. A missing text counts as empty and
    has its end alone. Repeated rows are all learned from and returned. Without
    training texts every word is as likely as any other. Other columns are not read.
    """
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = shared_table(columns.where(~F.col("held_out")).mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    learned = F.max(F.when(F.col("word") == int(END), F.col("n")))
    total, distinct, learned = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(learned, F.lit(0))).first()
    parts = max(1, total // PART_TOKENS)
    # Fewer than four words a part can be so frequent.
    often = counts.where(F.col("n") > total / parts / 4).orderBy("word").toPandas()
    hot = often["word"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64)
    order = np.argsort(hot[0])
    shared = documents.sparkSession.sparkContext.broadcast((hot[0][order], hot[1][order]))
    mass = total + EXTRA * (distinct + 1)

    dealt = columns.mapInArrow(lambda batches: _deal(batches, parts, shared.value[0]), f"{PIECES}, {ABOUT}")
    summed = dealt.groupBy("part").applyInArrow(lambda table: _score(table, mass, *shared.value), SUMS)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = summed.groupBy("block").applyInArrow(lambda table: _merge(table, learned), schema)
    return scores.withColumn("train_tokens", F.lit(total).cast("long"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        sequence, _, _ = text_sequences(whole_texts(batch["text"]))
        words, n = np.unique(sequence[sequence != START], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _deal(batches: Iterator[pa.RecordBatch], parts: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for whole in portions(batches, BLOCK_BYTES):
        for at in range(0, len(whole), BLOCK_TEXTS):
            batch = whole.slice(at, BLOCK_TEXTS)
            number += 1
            word, starts, lengths = text_sequences(whole_texts(batch["text"]))
            text = np.arange(len(batch)) + HELD_OUT * batch["held_out"].to_numpy(zero_copy_only=False)
            text = np.repeat(text.astype(np.uint16), lengths + 2)
            # Contexts are the upper halves of hashes; a text starts with two starts.
            short = (np.where(word == START, START << np.uint64(32), word) >> np.uint64(32)).astype(np.uint32)
            before, earlier = np.roll(short, 1), np.roll(short, 2)
            before[starts] = earlier[starts] = earlier[starts + 1] = START
            # Starts are contexts only, and add the same to every text in the end.
            inside = word != START
            word, before, earlier, text = word[inside], before[inside], earlier[inside], text[inside]
            route = mix(word)
            often = np.isin(word, hot)
            route[often] = mix(route[often] + before[often])
            order = np.argsort(route)
            part = (route[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            word, before, earlier, text = word[order], before[order], earlier[order], text[order]
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a == b and i:
                    continue
                runs = np.flatnonzero(np.concatenate([[True], word[a + 1 : b] != word[a : b - 1]])) if b > a else np.zeros(0, int)
                row = {
                    "part": i, "block": number, "words": word[a:b][runs].tobytes(),
                    "runs": np.diff(runs, append=b - a).astype(np.uint32).tobytes(),
                    "before": before[a:b].tobytes(), "earlier": earlier[a:b].tobytes(), "texts": text[a:b].tobytes(),
                    # The first part also takes along what the texts are.
                    "doc_ids": None if i else batch["doc_id"].to_pylist(), "lengths": None if i else lengths + 1,
                }
                yield pa.RecordBatch.from_pylist([row], schema=DEALT)


ABOUT_ARROW = [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
DEALT = pa.schema(
    [("part", pa.int32()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("words", "runs", "before", "earlier", "texts")]
    + ABOUT_ARROW
)
SUMMED = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary()), *ABOUT_ARROW])


def _score(table: pa.Table, mass: float, hot: np.ndarray, hot_counts: np.ndarray) -> pa.Table:
    """Build the trie of a part's words, look all occurrences up, and add up by text."""
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
    texts = read("texts", np.uint16)
    sizes = np.array([len(x) for x in texts])
    text = np.concatenate(texts).astype(np.int64)
    before, earlier = np.concatenate(read("before", np.uint32)), np.concatenate(read("earlier", np.uint32))
    words, word = np.unique(np.concatenate(read("words", np.uint64)), return_inverse=True)
    word = np.repeat(word, np.concatenate(read("runs", np.uint32)))
    learn = text < HELD_OUT
    text = np.repeat(np.arange(len(sizes)), sizes) * HELD_OUT + text % HELD_OUT

    counts = np.bincount(word[learn], minlength=len(words))
    place = np.searchsorted(hot, words)
    often = np.isin(words, hot)
    counts[often] = hot_counts[place[often]]
    prior = (counts + EXTRA) / mass
    pairs = build_level(len(words), word[learn], before[learn], prior, PAIR_WEIGHT, TRIPLE_WEIGHT)
    pair = look_up(pairs, word, before)
    above = pairs.parents()
    triples = build_level(len(above), pair[learn], earlier[learn], prior[above], TRIPLE_WEIGHT, TRIPLE_WEIGHT)
    triple = look_up(triples, pair, earlier)

    # An end is no context.
    is_context, own = (words != END)[word], prior[word]
    sums = [
        (counts > 0)[word],
        np.log10(own),
        word_logs(pairs, pair, own, PAIR_WEIGHT) - np.log10(counts + PAIR_WEIGHT)[word] * is_context,
        word_logs(triples, triple, own, TRIPLE_WEIGHT) - context_logs(pairs, pair, TRIPLE_WEIGHT) * is_context,
    ]
    found, text = np.unique(text, return_inverse=True)
    sums = np.stack([np.bincount(text, x, minlength=len(found)) for x in sums], axis=1)
    cuts = np.searchsorted(found, np.arange(len(sizes) + 1) * HELD_OUT)
    rows = {
        "block": table["block"], "doc_ids": table["doc_ids"], "lengths": table["lengths"],
        "texts": [(found[a:b] % HELD_OUT).astype(np.uint16).tobytes() for a, b in zip(cuts, cuts[1:])],
        "sums": [sums[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
    }
    return pa.table({name: rows[name] for name in SUMMED.names}, schema=SUMMED)


def _merge(table: pa.Table, learned: int) -> pa.Table:
    """Add up what the parts found for the texts of a block; ``learned`` texts began with a start."""
    about = next(row for row in table.select(["doc_ids", "lengths"]).to_pylist() if row["doc_ids"] is not None)
    total = np.zeros((len(about["doc_ids"]), 4))
    for texts, sums in zip(table["texts"], table["sums"]):
        total[np.frombuffer(texts.as_buffer(), np.uint16)] += np.frombuffer(sums.as_buffer()).reshape(-1, 4)
    known, base, pairs, triples = total.T
    pairs, triples = pairs - np.log10(learned + PAIR_WEIGHT), triples - np.log10(learned + TRIPLE_WEIGHT)
    best = np.maximum(np.maximum(base, pairs), triples)
    score = best + np.log10(sum(10 ** np.maximum(x - best, -300) for x in (base, pairs, triples)) / 3)
    columns = [about["doc_ids"], about["lengths"], known.round().astype(np.int64), base, score]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)
