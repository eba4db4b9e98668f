"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: a number, a name or a unit turns into a placeholder of
its type, and other words stay, in lower case. Windows of template words are
joined by hash. Where the windows of a question line up in a document, the
values in its placeholders must have been replaced consistently: one value of
the question always by the same value of the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.bloom import has_all_bits, hash_filter
from energy_ledger.llm.text import hash_words, mix, portions, split_words, whole_texts
from energy_ledger.session import shared_table

#: Template words in a window.
WINDOW = 5
#: Part of a question's windows that a document must have.
LEAST_SHARE = 0.5

MARKS = "!\"#&'()*+,-./:;<=>?@[\\]^_`{|}~"
NUMBER = r"^[$€£]?[0-9][0-9.,:/]*(%|[a-z]{1,3})?$|^(two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|twenty|hundred|thousand)$"
UNITS = (
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb pound pounds ounce "
    "ounces ml l liter liters litre litres gallon gallons s sec second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts"
).split()
PLACEHOLDERS = {"number": 1, "name": 2, "unit": 3}


def template_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of template words, of the values that placeholders stand for (else 0), and text offsets.

    A unit is a unit only after a number. A name is a capitalised word that
    does not begin a sentence.
    """
    words = split_words(texts)
    bare = pc.utf8_trim(words.vocabulary, characters=MARKS)
    lower = pc.utf8_lower(bare)
    value = hash_words(lower)
    flag = lambda x: x.to_numpy(zero_copy_only=False)
    number = flag(pc.match_substring_regex(lower, NUMBER))[words.codes]
    unit = flag(pc.is_in(lower, pa.array(UNITS)))[words.codes]
    capital = flag(pc.match_substring_regex(bare, r"^\p{Lu}\p{Ll}"))[words.codes]
    stop = flag(pc.match_substring_regex(words.vocabulary, r"[.!?:][\"')\]]*$"))[words.codes]
    first = np.zeros(len(words.codes) + 1, bool)
    first[words.offsets] = True
    first = first[:-1]
    before = lambda x: np.concatenate([[False], x[:-1]]) & ~first
    kind = np.zeros(len(words.codes), np.uint64)
    kind[capital & ~first & ~before(stop)] = PLACEHOLDERS["name"]
    kind[unit & before(number)] = PLACEHOLDERS["unit"]
    kind[number] = PLACEHOLDERS["number"]
    values = value[words.codes]
    return np.where(kind > 0, kind, values), np.where(kind > 0, values, 0).astype(np.uint64), words.offsets


def template_windows(texts: pa.Array, size: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, position, hash and values of each window; the values have one column for each word.

    Windows with placeholders only say nothing and are left out, and so are
    those whose hash the filter ``known`` lacks.
    """
    words, values, offsets = template_words(texts)
    n = len(words) - size + 1
    if n <= 0:
        return *(np.zeros(0, np.int64),) * 3, np.zeros((0, size), np.int64)
    hashes, literal = np.zeros(n, np.uint64), np.zeros(n, bool)
    for i in range(size):
        hashes = mix(hashes + words[i : i + n])
        literal |= values[i : i + n] == 0
    docs = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = np.flatnonzero((docs[:n] == docs[size - 1 :]) & literal)
    if known is not None:
        keep = keep[has_all_bits(known, hashes[keep].view(np.int64))]
    return docs[keep], keep - offsets[docs[keep]], hashes[keep].view(np.int64), sliding_window_view(values.view(np.int64), size)[keep]


def leaked_questions(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Documents that have a question of the benchmark: ``doc_id``, ``item_id``, ``share``, ``same_values``.

    ``share`` is the part of the question's windows found in their order, and
    ``same_values`` tells a plain copy from one with other values. Clean
    documents have no row. Questions shorter than a window, missing texts and
    rows without an id match nothing. Repeated rows count once. Other columns are not read.
    """
    schema = "id long, position int, hash long, values array<long>"

    def windows(known: Broadcast | None = None):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                docs, position, hashes, values = template_windows(whole_texts(batch["text"]), window, known and known.value)
                values = pa.ListArray.from_arrays(np.arange(len(docs) + 1, dtype=np.int32) * window, values.ravel())
                arrays = [batch["id"].take(pa.array(docs)), pa.array(position, pa.int32()), pa.array(hashes), values]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "position", "hash", "values"])

        return cut

    texts = lambda frame, key: frame.select(F.col(key).cast("long").alias("id"), "text").dropna()
    asked = shared_table(texts(benchmark, "item_id").mapInArrow(windows(), schema).distinct(), "benchmark-windows")
    # Only windows that may be in the benchmark leave their task.
    known = documents.sparkSession.sparkContext.broadcast(hash_filter(asked, asked.count()))
    found = texts(documents, "doc_id").mapInArrow(windows(known), schema)
    found = found.select(F.col("id").alias("doc_id"), F.col("position").alias("at"), "hash", F.col("values").alias("new"))
    items = asked.select(F.col("id").alias("item_id"), "position", "hash", F.col("values").alias("old"))
    # Windows of one occurrence lie equally far apart in the question and the document.
    aligned = found.join(items, "hash").groupBy("doc_id", "item_id", (F.col("at") - F.col("position")).alias("shift"))
    filled = F.filter(F.arrays_zip("old", "new"), lambda slot: slot["old"] != 0)
    slots = F.array_distinct(F.flatten(F.collect_set(filled))).alias("slots")
    aligned = aligned.agg(F.collect_set("position").alias("positions"), slots)
    consistent = F.size(F.array_distinct("slots.old")) == F.size("slots")
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("covered")
    same = F.every(F.forall("slots", lambda s: s["old"] == s["new"])).alias("same_values")
    matches = aligned.where(consistent).groupBy("doc_id", "item_id").agg(covered, same)
    sizes = items.groupBy("item_id").agg(F.countDistinct("position").alias("windows"))
    share = F.col("covered") / F.col("windows")
    matches = matches.join(sizes, "item_id").withColumn("share", share)
    return matches.where(F.col("share") >= least_share).select("doc_id", "item_id", "share", "same_values")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any question of the benchmark, with all their columns."""
    # Once the list is written, Spark knows its size and need not shuffle the texts for a short one.
    leaks = shared_table(leaked_questions(documents, benchmark).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)
