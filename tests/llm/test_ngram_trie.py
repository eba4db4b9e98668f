"""The compact trie of n-grams against plain sorted lists and counts."""

from collections import Counter

import numpy as np
import pytest

from energy_ledger.llm.ngram_trie import EliasFano, build_level, look_up


@pytest.mark.parametrize("top, n", [(0, 1), (1, 500), (300, 300), (1 << 20, 1000), (1 << 60, 700), (1 << 63, 3)])
def test_values_and_successors(top, n):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, np.uint64, endpoint=True))
    numbers = EliasFano(values)
    assert (numbers.at(np.arange(n)) == values).all()
    others = np.array([0, top, top + 1, (1 << 64) - 1], np.uint64)
    wanted = np.concatenate([values, rng.integers(0, top, 300, np.uint64, endpoint=True), others])
    places, there = numbers.successors(wanted, np.zeros(len(wanted), np.int64), np.full(len(wanted), n))
    assert (there == np.isin(wanted, values)).all()
    assert (places[there] == np.searchsorted(values, wanted[there])).all()


def test_an_empty_sequence_has_no_value():
    numbers = EliasFano(np.zeros(0, np.uint64))
    assert numbers.at(np.zeros(0, np.int64)).size == 0


def test_nodes_of_a_level():
    rng = np.random.default_rng(5)
    # The last parent has one child, whose high bits are below those of others looked up.
    parent, child = np.append(rng.integers(0, 40, 3000), 40), np.append(rng.integers(0, 1 << 32, 3000) >> 26, 3).astype(np.uint32)
    level = build_level(42, parent, child, np.full(42, 0.5), 1.0, 1.0)
    counts = Counter(zip(parent.tolist(), child.tolist()))
    nodes = {pair: i for i, pair in enumerate(sorted(counts))}
    assert level.parents().tolist() == [p for p, _ in sorted(counts)]
    asked = [(p, c) for p in range(-1, 42) for c in [*range(70), (1 << 32) - 1]]
    parents, children = zip(*asked)
    found = look_up(level, np.array(parents), np.array(children, np.uint32))
    assert found.tolist() == [nodes.get(pair, -1) for pair in asked]
    nothing = build_level(42, parent[:0], child[:0], np.full(42, 0.5), 1.0, 1.0)
    assert look_up(nothing, parent, child).tolist() == [-1] * len(parent)
