"""Repeated runs and ranked search against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from energy_ledger.llm import ranked_search
from energy_ledger.llm.ranked_search import search
from energy_ledger.llm.repeated_runs import find_runs, repeated_runs

SCHEMA = "doc_id long, text string, runs string, rank int"


def brute_runs(words):
    """Every run by comparing all words at all distances."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_brute_force():
    rng = random.Random(5)
    texts = []
    for i in range(300):
        words = [rng.randrange(1 + i % 4) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            unit = [rng.randrange(2 + i % 5) for _ in range(rng.randrange(1, 40))]
            words += (unit * 6)[: rng.randrange(6 * len(unit))] + [rng.randrange(9)]
        texts.append(words)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = find_runs(np.concatenate(texts).astype(np.int64), offsets)
    assert len(runs) > 200
    for i, words in enumerate(texts):
        assert [tuple(r) for r in runs[runs[:, 0] == i][:, 1:].tolist()] == brute_runs(words)


def test_one_round_of_each_run_stays(spark):
    rows = [(1, "go  " * 9 + "home", "x", 1), (2, None, None, None), (2, None, None, None), (3, "", "x", 1), (None, "a b\tc", "x", 1),
            (4, "x " + "é b " * 4 + "b b b b b b", "x", 1), (5, "so " * 200_000, "x", 1)]
    found = repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found)
    assert found == [
        (0, 3, [], "a b c"), (1, 10, [(0, 9, 1)], "go home"), (2, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
        (4, 15, [(1, 8, 2), (8, 7, 1)], "x é b"), (5, 200_000, [(0, 200_000, 1)], "so"),
    ]
    assert repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_search(documents, queries, most):
    """Score every document for every query."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = [(i, split(t)) for i, t in documents if i is not None]
    n, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    having, found = Counter(w for _, t in texts for w in set(t)), []
    for item, query in {*queries}:
        scores = []
        for i, words in texts:
            times, score = Counter(words), 0
            for w in split(query):
                if times[w]:
                    m = 75 + 25 * len(words) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 12 * m))
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return found


@pytest.mark.parametrize("block_terms, places, cells", [(20_000, 8, 4 << 20), (9, 1, 50)])
def test_search_matches_brute_force(spark, monkeypatch, block_terms, places, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "PLACES", places)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "STEP", 2)
    rng = random.Random(6)
    words = ["The", "the", "É", "中文", "a_b", "x-1", "\x85", *(f"w{i}" for i in range(40))]
    text = lambda n: " ".join(rng.choice(words[: rng.randrange(1, len(words))]) for _ in range(n))
    documents = [(i, text(rng.choice([0, 3, 20, 300]))) for i in range(120)] + [(200, None), (201, "w1 w2"), (202, "w1 w2"), (None, "w1")]
    queries = [(i, text(6)) for i in range(12)] + [(20, None), (21, "?"), (22, "nowhere"), (23, "w1 w1 W2"), (23, "w1 w1 W2")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, search(frame, asked, 5).collect())) == sorted(brute_search(documents, queries, 5))
    assert search(frame.limit(0), asked).count() == search(frame, asked.limit(0)).count() == 0


def test_terms_of_a_slice():
    words = ranked_search.split_terms(pa.array(["no", "A1 b-É", ""])[1:])
    assert words.vocabulary.take(pa.array(words.codes)).to_pylist() == ["a1", "b", "É"] and words.offsets.tolist() == [0, 3, 3]
