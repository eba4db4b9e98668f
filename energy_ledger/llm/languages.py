"""Which languages a text mixes, and how much of each.

Every language has a distribution of letter trigrams, counted over all labelled
texts. A word's likelihood in a language follows from its trigrams. For each
text, expectation-maximisation shares its words out among the languages. It
starts with all of them and drops the weakest as long as that costs less
likelihood than a penalty for each language, which leaves the text's own set.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import by_portion, mix, portions, split_words, whole_texts

#: Trigrams are counted by hash in so many buckets.
BUCKETS = 1 << 16
#: Neighbouring trigrams share letters, so each counts as this part of an observation.
WEIGHT = 1 / 3
ROUNDS = 8
NONE = "und"


class LanguageModel(NamedTuple):
    """Names of the languages, and log-likelihoods of trigrams: a row for each language."""

    names: list[str]
    trigrams: np.ndarray


def word_trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and the bucket of one of its trigrams; words end in a space on both sides."""
    points = np.frombuffer((" " + " ".join(vocabulary.to_pylist()) + " ").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    inside = np.flatnonzero(points != 32)
    inside = inside[(inside > 0) & (inside < len(points) - 1)]
    word = np.cumsum(points == 32)[inside] - 1
    joined = points[inside - 1] << np.uint64(42) | points[inside] << np.uint64(21) | points[inside + 1]
    return word, (mix(joined) % np.uint64(BUCKETS)).astype(np.int64)


def letter_words(texts: pa.Array):
    """Words that have a letter, in lower case; the others are left out."""
    words = split_words(pc.utf8_lower(texts))
    letters = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)
    keep = letters[words.codes]
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    return words.vocabulary, words.codes[keep], offsets


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Count the trigrams of each ``lang`` over all texts that have one.

    The counts come to the driver: at most ``BUCKETS`` for each language.
    Other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            langs = batch["lang"].dictionary_encode()
            vocabulary, codes, offsets = letter_words(whole_texts(batch["text"]))
            lang = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            word, bucket = word_trigrams(vocabulary)
            for i, name in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(codes[lang == i], minlength=len(vocabulary))
                counts = np.bincount(bucket, times[word], minlength=BUCKETS).astype(np.int64)
                there = np.flatnonzero(counts)
                names = pa.array([name]).take(pa.array(np.zeros(len(there), np.int64)))
                yield pa.RecordBatch.from_arrays([names, pa.array(there), pa.array(counts[there])], ["lang", "bucket", "n"])

    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    found = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = found.toPandas()
    names = sorted(found["lang"].unique())
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[np.searchsorted(names, found["lang"].to_numpy()) if len(found) else [], found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def mixtures(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """The share of each language in each text; a row of zeros for a text without letters."""
    vocabulary, codes, offsets = letter_words(texts)
    word, bucket = word_trigrams(vocabulary)
    scores = np.stack([np.bincount(word, row[bucket], minlength=len(vocabulary)) for row in model.trigrams], axis=1) * WEIGHT
    top = scores.max(axis=1, keepdims=True)
    chances, top = np.exp(scores - top), top[:, 0]
    # Each distinct word of a text once, with its count.
    docs = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs, times = np.unique(docs * np.int64(len(vocabulary) + 1) + codes, return_counts=True)
    docs, chances = pairs // (len(vocabulary) + 1), chances[pairs % (len(vocabulary) + 1)]
    length = np.bincount(docs, times, minlength=len(texts))
    penalty = 0.5 * np.log(np.maximum(length, 2))

    count = len(model.names)
    best, likely = share_out(docs, chances, times, np.ones((len(texts), count)))
    alone = np.stack([np.bincount(docs, np.log(np.maximum(c, 1e-300)) * times, minlength=len(texts)) for c in chances.T], axis=1)
    # No set explains a text better than all languages do, so where one language
    # comes within a penalty of that, no larger set can win.
    single = alone.max(axis=1) >= likely - penalty
    best[single] = np.eye(count)[alone[single].argmax(axis=1)]
    rest = np.flatnonzero(~single & (length > 0))
    allowed, score = np.ones((len(rest), count)), likely[rest] - count * penalty[rest]
    some = np.isin(docs, rest)
    docs, chances, times = np.searchsorted(rest, docs[some]), chances[some], times[some]
    for _ in range(count - 1 if len(rest) else 0):
        fewer = allowed.copy()
        fewer[np.arange(len(rest)), np.where(allowed > 0, best[rest], np.inf).argmin(axis=1)] = 0
        share, likely = share_out(docs, chances, times, fewer)
        now = likely - fewer.sum(axis=1) * penalty[rest]
        better = (now >= score) & (fewer.sum(axis=1) > 0)
        allowed[better], best[rest[better]], score[better] = fewer[better], share[better], now[better]
    return best * (length > 0)[:, None]


def share_out(docs: np.ndarray, chances: np.ndarray, times: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's shares of its allowed languages; returns them and the text's log-likelihood.

    ``chances`` has a row for each word of a text and ``times`` its count.
    """
    share = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
    for _ in range(ROUNDS):
        parts = chances * share[docs]
        parts *= (times / np.maximum(parts.sum(axis=1), 1e-300))[:, None]
        share = np.stack([np.bincount(docs, p, minlength=len(allowed)) for p in parts.T], axis=1).astype(float)
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
    total = np.log(np.maximum((chances * share[docs]).sum(axis=1), 1e-300)) * times
    return share, np.bincount(docs, total, minlength=len(allowed))


def languages(model: LanguageModel, text: str = "text") -> Column:
    """A struct for each text: main language ``lang``, its share as ``score``, and all ``shares``.

    A missing text, or one without letters, has language ``und`` and score 0,
    and so has every text if no language was learned.
    """
    share = pa.struct([("lang", pa.string()), ("share", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        found = mixtures(model, texts) if model.names else np.zeros((len(texts), 1))
        main, score = found.argmax(axis=1), np.clip(found.max(axis=1), 0, 1)
        names = [model.names[i] if s > 0 else NONE for i, s in zip(main, score)]
        rows, columns = np.nonzero(found > 0.001)
        parts = pa.StructArray.from_arrays(
            [pa.array([model.names[i] for i in columns], pa.string()), pa.array(found[rows, columns], pa.float64())], fields=list(share)
        )
        starts = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        arrays = [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(starts, parts)]
        return pa.StructArray.from_arrays(arrays, names=["lang", "score", "shares"])

    @F.arrow_udf("lang string, score double, shares array<struct<lang: string, share: double>>")
    def mixture(texts: pa.Array) -> pa.Array:
        return by_portion(predict, texts)

    return mixture(F.col(text))
