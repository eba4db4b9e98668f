"""Secrets and guess costs; every password, key and token here is made up for the test."""

import math
import random

import pytest

from energy_ledger.llm.credentials import PART, find_secrets, guess_cost, secrets, word_costs

WORDS = {"required": 4.0, "summer": 4.5, "horse": 4.8, "battery": 4.9}


@pytest.mark.parametrize("text, want", [
    ("password: required now", ["assign:0:18"]), ("pwd: required now", []), ("pwd = x7Kp!2Qz9,", ["credential:6:15"]),
    ("Das Passwort lautet 9vK#q2LmX.", ["credential:20:29"]), ("the secret is indecipherable", []), ("Bearer e3Jx.99-kQwv", ["credential:7:19"]),
    ("TOKEN='abcd' token:abcdefgh", ["assign:13:27"]), ("AKIA0123456789AB AKIA012", ["access:0:16"]),
    ("key " + "0f" * 16 + " " + "0f" * 15, ["hex:4:36"]), ("Token = " + "0f" * 16, ["assign:0:40", "hex:8:40"]), ("toKen: abcdefghi", []), ("", []),
])
def test_secrets_in_context(text, want):
    assert [f"{s.kind}:{s.start}:{s.end}" for s in find_secrets(text, WORDS)] == want


def test_costs_put_cheap_values_first():
    values = ["required", "Summer2024", "x7Kp!2Qz9"]
    assert sorted(values, key=lambda v: guess_cost(v, WORDS)) == values
    assert max(guess_cost(v, {}) for v in ("qwertyuiop", "aaaaaaaaaaaa", "abcdefgh", "12.04.1985", "19850412", "987654321")) < 6
    assert guess_cost("HORSEbattery", WORDS) == pytest.approx(2 * PART + 4.8 + 4.9 + math.log10(2))
    assert guess_cost("b4tt3ry", WORDS) < guess_cost("b4ttxry", WORDS)
    assert guess_cost("", WORDS) == 0


def test_costs_match_all_segmentations():
    # These letters are no neighbours on the keyboard or in the alphabet.
    rng = random.Random(4)
    words = {"".join(rng.choices("qmfz", k=rng.randrange(3, 6))): rng.uniform(1, 6) for _ in range(30)}

    def cheapest(text):
        loose = lambda part: len(part) * math.log10(26)
        return min((min(loose(text[:i]), words.get(text[:i], 99)) + PART + cheapest(text[i:]) for i in range(1, len(text) + 1)), default=0)

    for _ in range(200):
        text = "".join(rng.choices("qmfz", k=9))
        if all(text[i : i + n] != text[i + n : i + 2 * n] for n in range(1, 5) for i in range(9)):
            assert guess_cost(text, words) == pytest.approx(cheapest(text))


def test_long_values_take_linear_time():
    assert len(find_secrets("token: " * 30_000, {})) == 15_000
    assert len(find_secrets("pwd: " + "a9" * 10_000 + " pwd" * 50_000, {})) == 1


def test_secrets_of_documents(spark):
    rows = [(1, "pwd: winter " * 50, "x", 1), (2, None, None, None), (2, None, None, None), (None, "pwd: 8kQ!vv3Lm", "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string, word int")
    words = word_costs(frame)
    assert words["winter"] == pytest.approx(math.log10(102 / 50)) and "8kq!vv3lm" not in words
    found = secrets(frame, words).collect()
    assert sorted((r.doc_id or 0, [s.text for s in r.spans]) for r in found) == [(0, ["8kQ!vv3Lm"]), (1, []), (2, []), (2, [])]
    assert secrets(frame.limit(0), word_costs(frame.limit(0))).count() == 0
