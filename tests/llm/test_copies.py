"""Exact copies, near copies and benchmark questions against brute force."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from energy_ledger.llm import simhash, templates
from energy_ledger.llm.components import connected_components
from energy_ledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from energy_ledger.llm.templates import drop_leaks, leaked_questions

SCHEMA = "doc_id long, text string, fingerprint string, last int"


def test_one_copy_of_each_text_stays(spark):
    rows = [(1, "a", "x", 1), (5, "a", None, 2), (5, "a", None, 2), (2, None, "x", 3), (9, "", "x", 4), (3, "b", "x", 5), (None, "c", "", 6), (None, "c", "", 6)]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    want = [(1, 5, 3, sha("a")), (5, 5, 3, sha("a")), (5, 5, 3, sha("a")), (2, 9, 2, sha("")), (9, 9, 2, sha("")), (3, 3, 1, sha("b"))]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found if r.doc_id) == sorted(want)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(map(sha, ["a", "", "b", "c"]))
    kept = drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.last) for r in kept) == [(0, 6), (3, 5), (5, 2), (9, 4)]
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert drop_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def brute_components(prints, ids):
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    labels = np.array(ids)
    while True:
        new = np.where(near, labels, labels.max()).min(axis=1)
        if (new == labels).all():
            return new
        labels = new


def test_near_copies_match_brute_force(spark):
    texts = ["One two THREE four five\x0bsix", "one  two three four five six", "other", "", None, "b c", "é É b"]
    rows = [(10 - i, t, "x", i) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = np.array([brute_fingerprint(r[1]) for r in rows], np.uint64)
    assert [found[r[0]].fingerprint for r in rows] == prints.view(np.int64).tolist()
    assert [found[r[0]].component_id for r in rows] == brute_components(prints, [r[0] for r in rows]).tolist()
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found.values()}
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_in_crowded_shards(spark, monkeypatch):
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds ^ np.uint64(1 << a | 1 << b) for a, b in rng.integers(0, 40, (12, 2)).tolist()]))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    want = brute_components(prints, range(len(prints)))
    for size in (20_000, 3):  # whole trees, and shards cut into many parts
        monkeypatch.setattr(simhash, "TREE_SIZE", size)
        found = dict(map(tuple, connected_components(simhash.near_links(frame)).collect()))
        labels = [found.get(int(x), int(x)) for x in prints.view(np.int64)]
        assert len({*zip(labels, want.tolist())}) == len(set(labels)) == len(set(want.tolist()))


def test_long_chains_are_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(900, 901), (950, 950)], "a long, b long"))).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(201)} | {(900, 900), (901, 900), (950, 950)}


def test_questions_are_found_with_other_values(spark):
    # Invented questions and documents.
    asked = [(1, "When Anna drives 40 km in 2 hours and Ben drives 40 km too, how far has Anna gone after the trip?"), (2, "too short"), (3, None)]
    same = "Intro words. " + asked[0][1] + " And then more."
    other = "When Mia drives 75 miles in 3 days and Tom drives 75 miles too, how far has Mia gone after the trip?"
    mixed = "When Mia drives 75 miles in 3 days and Tom drives 80 miles too, how far has Kim gone after the trip?"
    rows = [(1, same, "x", 1), (2, other, "x", 1), (3, mixed, "x", 1), (4, "When Anna drives home she is glad.", "x", 1), (5, None, None, None), (1, same, "x", 1)]
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(asked, "item_id long, text string")
    found = leaked_questions(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in found} == {(1, 1, True), (2, 1, False)}
    assert sorted(r.doc_id for r in drop_leaks(documents, benchmark).collect()) == [3, 4, 5]
    assert leaked_questions(documents, benchmark.limit(0)).count() == leaked_questions(documents.limit(0), benchmark).count() == 0


def brute_leaks(documents, questions):
    """Line up every question with every place of every document, word by word."""
    found = set()
    for doc_id, text in documents:
        for item_id, question in questions:
            (words, values, _), (asked, old, _) = (templates.template_words(pa.array([t])) for t in (text, question))
            windows = [i for i in range(len(asked) - 4) if (old[i : i + 5] == 0).any()]
            covered, same = set(), True
            for shift in range(-len(asked), len(words)):
                there = [i for i in windows if 0 <= i + shift <= len(words) - 5 and (asked[i : i + 5] == words[i + shift : i + shift + 5]).all()]
                slots = {(old[j], values[j + shift]) for i in there for j in range(i, i + 5) if old[j]}
                if there and len({a for a, _ in slots}) == len(slots):
                    covered |= {*there}
                    same &= all(a == b for a, b in slots)
            if windows and len(covered) >= len(windows) / 2:
                found.add((doc_id, item_id, same))
    return found


def test_leaks_match_brute_force(spark):
    # Invented questions; documents change some of their names, numbers and units.
    questions = [
        (1, "When Anna has 5 pens and Ben takes two of them, how many pens has Anna after 5 days"),
        (2, "A train goes 40 km in 2 hours and then it must wait for Anna"), (3, "How long does the trip of Anna take in all if Anna rests 5 days"),
    ]
    rng, names, documents = random.Random(11), ["Mia", "Kim", "Anna"], []
    for i in range(60):
        text = rng.choice(questions)[1]
        change = dict(zip(["Anna", "5", "days", "40"], [rng.choice(names), rng.choice(["5", "9"]), rng.choice(["days", "weeks"]), "75"]))
        words = [change.get(w, w) for w in text.split()]
        if rng.random() < 0.4:
            words[-1 if rng.random() < 0.5 else rng.randrange(len(words))] = rng.choice([*names, "7", "weeks", "so"])
        documents.append((i, "Well now, " + " ".join(words) + rng.choice(["", " or not"])))
    frame = spark.createDataFrame([(*d, "x", 1) for d in documents], SCHEMA)
    found = leaked_questions(frame, spark.createDataFrame(questions, "item_id long, text string")).collect()
    want = brute_leaks(documents, questions)
    assert {(r.doc_id, r.item_id, r.same_values) for r in found} == want and {same for _, _, same in want} == {True, False}
    ends = [(1, questions[0][1].replace("5 days", "9 days")), (2, questions[0][1].replace("5 days", "5 weeks")), (3, questions[0][1])]
    found = leaked_questions(spark.createDataFrame([(*d, "x", 1) for d in ends], SCHEMA), spark.createDataFrame(questions[:1], "item_id long, text string"))
    assert {(r.doc_id, r.same_values) for r in found.collect()} == {(2, False), (3, True)}
