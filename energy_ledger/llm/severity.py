"""How toxic a text is, by cumulative-link ordinal regression on the words it has.

One weight per word gives a text its position on a line, and ordered thresholds
cut the line into grades: P(grade <= k) = logistic(threshold k - position). All
thresholds share the weights, so few examples of a severe grade suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import by_portion, portions, split_words, whole_texts

#: Labelled documents that the model is fitted to, those with the smallest hashes of their ids.
TRAINING_ROWS = 20_000
#: Words with a weight: those that tell toxic from other texts best.
FEATURES = 2_000
#: Texts that must have a word before it gets a weight.
LEAST_TEXTS = 5
#: Standard errors by which a word's shares of toxic and of other texts must differ.
LEAST_APART = 4.0
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class SeverityModel(NamedTuple):
    """Weights by word, and the thresholds between grades."""

    words: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def positions(self, texts: pa.Array) -> np.ndarray:
        """The sum of the weights of each text's distinct words."""
        docs, terms = features(texts, self.words)
        return np.bincount(docs, self.weights[terms], minlength=len(texts))

    def grades(self, positions: np.ndarray) -> np.ndarray:
        """The probability of each grade, a row for each text."""
        below = 1 / (1 + np.exp(np.clip(positions[:, None] - self.thresholds, -500, 500)))
        bounds = np.hstack([np.zeros((len(positions), 1)), below, np.ones((len(positions), 1))])
        return np.diff(bounds, axis=1)


def plain_words(texts: pa.Array):
    """Words in lower case without punctuation around them, and where each text's words start."""
    words = split_words(texts, lower=True)
    bare = pc.utf8_trim(words.vocabulary, characters=MARKS).dictionary_encode()
    return bare.dictionary, bare.indices.to_numpy()[words.codes], words.offsets


def features(texts: pa.Array, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and a row of ``words`` that occurs in it, each once."""
    vocabulary, codes, offsets = plain_words(texts)
    row = pc.fill_null(pc.index_in(vocabulary, words), -1).to_numpy()[codes]
    docs = np.repeat(np.arange(len(texts)), np.diff(offsets))[row >= 0]
    pairs = np.unique(docs * np.int64(len(words) + 1) + row[row >= 0])
    return pairs // (len(words) + 1), pairs % (len(words) + 1)


def fit_severity(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``, an integer grade from 0. The model
    has as many grades as the labels: if they only tell toxic (1) from other
    texts (0), the expected grade is the probability of a toxic text. Rows
    without id or grade are skipped. Without both toxic and other examples
    every text gets grade 0. Other columns are not read.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("grade")).dropna().dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "grade")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            vocabulary, codes, offsets = plain_words(whole_texts(batch["text"]))
            docs = np.repeat(np.arange(len(batch)), np.diff(offsets))
            pairs = np.unique(docs * np.int64(len(vocabulary) + 1) + codes)
            toxic = batch["grade"].to_numpy()[pairs // (len(vocabulary) + 1)] > 0
            of = lambda x: pa.array(np.bincount(pairs[x] % (len(vocabulary) + 1), minlength=len(vocabulary)))
            yield pa.RecordBatch.from_arrays([vocabulary, of(toxic), of(~toxic)], ["word", "toxic", "other"])

    words = sample.mapInArrow(count, "word string, toxic long, other long").groupBy("word")
    words = words.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    total = sample.agg(F.sum((F.col("grade") > 0).cast("int")).alias("toxic"), F.count("*").alias("all")).first()
    toxic, other = total["toxic"] or 0, total["all"] - (total["toxic"] or 0)
    nothing = SeverityModel(pa.array([""]), np.zeros(1), np.array([50.0]))
    if not toxic or not other:
        return nothing
    # How far apart the shares of toxic and other texts with the word are, in standard errors.
    share = (F.col("toxic") + F.col("other")) / (toxic + other)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / other)) + 1e-9
    apart = F.abs(F.col("toxic") / toxic - F.col("other") / other) / error
    often = words.where((F.col("toxic") + F.col("other") >= LEAST_TEXTS) & (apart >= LEAST_APART)).where("word != ''")
    best = often.orderBy(apart.desc(), "word").limit(FEATURES).toPandas()
    if best.empty:
        return nothing
    vocabulary = pa.array(best["word"].tolist(), pa.string())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            docs, terms = features(whole_texts(batch["text"]), vocabulary)
            starts = np.searchsorted(docs, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(starts, pa.array(terms, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["grade"], lists], ["grade", "terms"])

    table = sample.mapInArrow(rows, "grade int, terms array<int>").toArrow().combine_chunks()
    lists, grades = table["terms"].combine_chunks(), table["grade"].to_numpy()
    terms, docs = lists.flatten().to_numpy(), np.repeat(np.arange(len(grades)), lists.value_lengths().to_numpy())
    weights, thresholds = fit(docs, terms, grades, len(vocabulary))
    return SeverityModel(vocabulary, weights, thresholds)


def fit(docs: np.ndarray, terms: np.ndarray, grades: np.ndarray, words: int, rounds: int = 300, decay: float = 1e-4):
    """Maximum likelihood with a quadratic penalty on the weights, by gradient steps (Adam).

    The first threshold is free, and the logarithms of the gaps to the next
    ones are, so thresholds stay in order.
    """
    n, cuts = len(grades), int(grades.max())
    x = np.zeros(words + cuts)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, rounds + 1):
        gaps = np.exp(x[words + 1 :])
        thresholds = x[words] + np.concatenate([[0], np.cumsum(gaps)])
        position = np.bincount(docs, x[terms], minlength=n)
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        high = 1 / (1 + np.exp(np.clip(position - edge[grades + 1], -500, 500)))
        low = 1 / (1 + np.exp(np.clip(position - edge[grades], -500, 500)))
        there = np.maximum(high - low, 1e-12)
        up, down = high * (1 - high) / there, low * (1 - low) / there
        by_text = (up - down) / n
        by_cut = np.bincount(grades, -up / n, minlength=cuts + 1)[:cuts] + np.bincount(grades, down / n, minlength=cuts + 1)[1:]
        after = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(terms, by_text[docs], minlength=words) + decay * x[:words], after[:1], after[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return x[:words], x[words] + np.concatenate([[0], np.cumsum(np.exp(x[words + 1 :]))])


def severity(model: SeverityModel, text: str = "text") -> Column:
    """A struct for each text: ``expected`` grade, most likely ``grade``, and whether it is ``toxic``.

    A text is toxic if a grade above 0 is more likely than grade 0. A missing
    text counts as empty.
    """
    kind = pa.struct([("expected", pa.float64()), ("grade", pa.int32()), ("toxic", pa.bool_())])

    def predict(texts: pa.Array) -> pa.Array:
        chances = model.grades(model.positions(texts))
        expected = chances @ np.arange(chances.shape[1])
        parts = [expected, chances.argmax(axis=1).astype(np.int32), chances[:, 0] < 0.5]
        return pa.StructArray.from_arrays([pa.array(x) for x in parts], fields=list(kind))

    @F.arrow_udf("expected double, grade int, toxic boolean")
    def grade(texts: pa.Array) -> pa.Array:
        return by_portion(predict, texts)

    return grade(F.col(text))
