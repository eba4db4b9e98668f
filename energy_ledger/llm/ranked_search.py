"""Ranked search for whole questions, with sketches that say how well a document can match at best.

A document's impact of a term grows with the term's occurrences and shrinks
with the document's length. Each document folds its impacts into a short
array by a hash of the term, and of terms that meet in one place the largest
impact stays. Looking up a query's terms there gives an upper bound of the
document's score. Documents are then scored exactly in order of their bounds,
until the next bound is below the last score that still counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from energy_ledger.llm.text import Words, hash_words, portions, split_words, whole_texts

#: Distinct terms of the queries that are searched together; more make further passes.
BLOCK_TERMS = 20_000
#: Places of a sketch for each distinct term of its document, at least.
PLACES = 8
#: Documents times query terms that a task holds at a time.
CELLS = 4 << 20
#: Documents scored exactly before the bound is compared again.
STEP = 64

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


class Queries(NamedTuple):
    """Queries that are searched together: ``weights[t, q]`` is what term ``t`` adds to query ``q``."""

    ids: list[int | None]
    terms: pa.Array
    weights: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int


def split_terms(texts: pa.Array) -> Words:
    """Terms of texts: runs of ASCII letters, ASCII digits and characters beyond ASCII."""
    if texts.nbytes == 0 or len(texts) == 0:
        return split_words(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(TERM_BYTES[data]))
    return split_words(plain)


def search(documents: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` documents that match each query best: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are not read. Ranks begin with 1, equal scores are
    ordered by ``doc_id``, and only scores above 0 count. A missing text has no
    terms. Documents without an id can't be named and are no part of the search.
    Repeated documents each take a rank, repeated queries count once.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    found = [_search_block(documents, block, most) for block in _blocks(asked.toLocalIterator())]
    if not found:
        schema = "item_id long, rank int, doc_id long, score long"
        return documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found)


def _blocks(rows: Iterable[Row]) -> Iterator[list[tuple[int | None, Counter]]]:
    """Queries with their counted terms, in blocks of about ``BLOCK_TERMS`` terms."""
    block, size = [], 0
    for row in rows:
        words = split_terms(pa.array([row.text or ""]))
        terms = Counter(words.vocabulary.take(pa.array(words.codes)).to_pylist())
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((row.item_id, terms))
            size += len(terms)
    if block:
        yield block


def _search_block(documents: DataFrame, block: list[tuple[int | None, Counter]], most: int) -> DataFrame:
    number = dict(zip(sorted(set().union(*(terms for _, terms in block))), count()))
    terms = pa.array(list(number), pa.string())
    corpus, having = _corpus_counts(documents, terms)
    weights = np.zeros((len(terms), len(block)))
    for q, (_, counts) in enumerate(block):
        for term, n in counts.items():
            t = number[term]
            weights[t, q] = n * math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * having.get(t, 0) + 1)))
    shared = documents.sparkSession.sparkContext.broadcast(Queries([i for i, _ in block], terms, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, top = shared.value, None
        for batch in portions(batches):
            step = max(1, CELLS // len(queries.terms))
            for start in range(0, len(batch), step):
                top = _better(top, batch.slice(start, step), queries, corpus, most)
        if top is not None:
            query, place = np.nonzero(top[0])
            items = pa.array(queries.ids, pa.int64()).take(pa.array(query))
            columns = [pa.array(query, pa.int32()), items, pa.array(top[1][query, place]), pa.array(top[0][query, place])]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    found = documents.mapInArrow(best, "query int, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _corpus_counts(documents: DataFrame, terms: pa.Array) -> tuple[Corpus, dict[int, int]]:
    """Size of the corpus, and how many documents have each of the terms, by number."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, filled, total = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in portions(batches):
            words = split_terms(whole_texts(batch["text"]))
            filled += np.count_nonzero(np.diff(words.offsets))
            total += len(words.codes)
            asked = _numbers(words.vocabulary, shared.value)[words.codes]
            docs = np.repeat(np.arange(len(batch)), np.diff(words.offsets))[asked >= 0]
            pairs = np.unique(docs * len(having) + asked[asked >= 0])
            having += np.bincount(pairs % len(having), minlength=len(having))
        there = np.flatnonzero(having)
        number = np.concatenate([[-2, -1], there])
        columns = [pa.array(number, pa.int32()), pa.array(np.concatenate([[filled, total], having[there]]), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    rows = documents.select("text").mapInArrow(counts, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row.term: row.n for row in rows}
    return Corpus(found.pop(-2, 0), found.pop(-1, 0)), found


def _numbers(vocabulary: pa.Array, terms: pa.Array) -> np.ndarray:
    """The place of each word among the terms, or -1."""
    return pc.fill_null(pc.index_in(vocabulary, terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)


def _better(
    top: tuple[np.ndarray, np.ndarray] | None, batch: pa.RecordBatch, queries: Queries, corpus: Corpus, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best documents of each query so far, with those of a batch."""
    if top is None:
        top = np.zeros((len(queries.ids), most), np.int64), np.zeros((len(queries.ids), most), np.int64)
    words = split_terms(whole_texts(batch["text"]))
    sizes, ids = np.diff(words.offsets), batch["doc_id"].to_numpy()
    if not len(words.codes):
        return top
    pairs = np.repeat(np.arange(len(sizes)), sizes) * len(words.vocabulary) + words.codes
    pairs, times = np.unique(pairs, return_counts=True)
    docs, codes = np.divmod(pairs, len(words.vocabulary))
    length = 75 + 25 * sizes * corpus.documents // corpus.terms
    impacts = 1_000_000_000 * times // (1000 * times + 12 * length[docs])

    bounds = _sketched(docs, hash_words(words.vocabulary)[codes], impacts, len(sizes), hash_words(queries.terms)) @ queries.weights
    asked = _numbers(words.vocabulary, queries.terms)[codes]
    exact = np.zeros((len(sizes), len(queries.terms)))
    exact[docs[asked >= 0], asked[asked >= 0]] = impacts[asked >= 0]

    scores, names = top
    for q in np.flatnonzero(bounds.max(axis=0) >= np.maximum(scores[:, -1], 1)):
        hopeful = np.flatnonzero(bounds[:, q] >= max(scores[q, -1], 1))
        hopeful = hopeful[np.argsort(-bounds[hopeful, q])]
        terms = np.flatnonzero(queries.weights[:, q])
        for at in range(0, len(hopeful), STEP):
            # An equal bound may still win by a smaller id.
            if bounds[hopeful[at], q] < scores[q, -1]:
                break
            some = hopeful[at : at + STEP]
            score = exact[np.ix_(some, terms)] @ queries.weights[terms, q]
            score, name = np.append(scores[q], score.astype(np.int64)), np.append(names[q], ids[some])
            first = np.lexsort((name, -score))[:most]
            scores[q], names[q] = score[first], name[first]
    return top


def _sketched(docs: np.ndarray, hashes: np.ndarray, impacts: np.ndarray, n: int, asked: np.ndarray) -> np.ndarray:
    """The largest impact that each of ``n`` documents may have of the terms with the hashes ``asked``."""
    places = 1 << np.ceil(np.log2(np.maximum(np.bincount(docs, minlength=n) * PLACES, 1))).astype(np.int64)
    starts = np.cumsum(places) - places
    at = lambda doc, term: starts[doc] + (term & (places[doc] - 1).astype(np.uint64)).astype(np.int64)
    sketch = np.zeros(places.sum(), np.int32)
    np.maximum.at(sketch, at(docs, hashes), impacts.astype(np.int32))
    return sketch[at(np.arange(n)[:, None], asked)].astype(np.float64)
