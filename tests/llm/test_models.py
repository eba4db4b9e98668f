"""Personal data, languages, toxicity, text scores and quotations on small invented texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from energy_ledger.llm import quotations, text_scores
from energy_ledger.llm.languages import languages, learn_languages
from energy_ledger.llm.personal_data import find_spans, personal_data
from energy_ledger.llm.quotations import reply_order
from energy_ledger.llm.severity import fit_severity, severity


# All personal data here is invented; numbers with right check digits are published examples.
@pytest.mark.parametrize("text, want", [
    ("mail a.b@c.d@e.fg now", ["email:5:12"]), ("1.2.3.4.5 and 300.1.1.1", ["ip:0:7"]), ("4111 1111-1111 1111", ["card:0:19"]),
    ("4111 1111 1111 1112", []), ("+1 (974) 555-3436 x", ["phone:0:17"]), ("GB82 WEST 1234 5698 7654 32", ["iban:0:27"]),
    ("0" * 5000 + ".1.1.1", ["ip:0:5006"]), ("9" * 5000 + ".1.1.1", []), ("0.0.0.0", ["ip:0:7"]), ("GB83 WEST 1234 5698 7654 32", []), ("phone 974 555 3436", ["local_phone:6:18"]), ("total 974 555 3436", []), ("", []),
])
def test_spans(text, want):
    assert [f"{s.kind}:{s.start}:{s.end}" for s in find_spans(text)] == want


@pytest.mark.parametrize("after", [" Bank", " BIC COBADEFF", " 500 EUR", " 12", ", BIC X", " DE89 3704 0044 0532 0130 00"])
@pytest.mark.parametrize("before", ["", "REF AB12 "])
@pytest.mark.parametrize("account", ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"])
def test_accounts_end_where_their_country_says(account, before, after):
    # The accounts are published examples.
    found = [s for s in find_spans(before + account + after) if s.kind == "iban"]
    assert (found[0].start, found[0].end) == (len(before), len(before + account))
    assert len(found) == 1 + after.startswith(" DE")


@pytest.mark.parametrize("text, kind", [
    ("Telefon 030 123 4567", "local_phone"), ("Handynummer: 0171 1234567", "local_phone"), ("téléphone 01 23 45 67 89", "local_phone"),
    ("Tél. 01.23.45.67.89", "local_phone"), ("teléfono 912 345 678", "local_phone"), ("móvil 612 34 56 78", "local_phone"),
    ("Sozialversicherungsnummer 123-45-6789", "national_id"), ("numéro de sécurité sociale 123-45-6789", "national_id"),
    ("documento de identidad 123-45-6789", "national_id"),
])
def test_context_in_other_languages(text, kind):
    # The numbers are made up.
    assert [(s.kind, s.end) for s in find_spans(text)] [-1:] == [(kind, len(text))]


def test_accounts_of_unlisted_countries_have_any_length():
    # A made-up account: the check digits are right for a country code that is not in use.
    assert [(s.start, s.end) for s in find_spans("XX57 1234 5678 9012 345 Bank") if s.kind == "iban"] == [(0, 23)]


def test_long_runs_take_linear_time(spark):
    assert find_spans("AA11 " * 100_000) == []
    assert find_spans("1" * 300_000 + "a" * 300_000 + "@" + "+" * 300_000 + "1" * 300_000) == []
    frame = spark.createDataFrame([(1, None), (1, None), (None, "a@b.cd")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in personal_data(frame).collect()) == [0, 0, 1]


def sentence(rng, words, n=12):
    return " ".join(rng.choice(words) for _ in range(n))


WORDS = {"en": "the thing which with that weather".split(), "de": "der schnee und zwischen nicht wirklich".split()}


def test_languages_and_their_shares(spark):
    rng = random.Random(1)
    known = [(lang, sentence(rng, words)) for lang, words in WORDS.items() for _ in range(40)] + [(None, "x"), ("en", None)]
    model = learn_languages(spark.createDataFrame(known, "lang string, text string"))
    mixed = sentence(rng, WORDS["en"], 30) + " " + sentence(rng, WORDS["de"], 10)
    texts = [("en", sentence(rng, WORDS["en"])), ("de", sentence(rng, WORDS["de"]).upper()), ("en", mixed), ("und", None), ("und", "12 %")]
    frame = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, want string, text string")
    found = sorted(frame.select("i", "want", languages(model).alias("f")).collect())
    assert [r.f.lang for r in found] == [r.want for r in found]
    assert [len(r.f.shares) for r in found] == [1, 1, 2, 0, 0] and 0.6 < found[2].f.score < 0.9 and found[4].f.score == 0
    nothing = learn_languages(frame.select(F.lit(None).cast("string").alias("lang"), "text"))
    assert {r.f.lang for r in frame.select(languages(nothing).alias("f")).collect()} == {"und"}


def test_severity_of_held_out_texts(spark):
    rng, plain, bad = random.Random(2), [f"word{i}" for i in range(50)], [f"insult{i}" for i in range(6)]
    make = lambda grade: sentence(rng, plain, 20) + "".join(f" {w}!" for w in rng.sample(bad, 2 * grade))
    rows = [(i, make(i % 3), i % 3) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, want int")
    labels = frame.where("doc_id < 400").select("doc_id", F.col("want").alias("toxic")).union(spark.createDataFrame([(None, 1), (5, None)], "a long, b int"))
    model = fit_severity(frame, labels)
    found = frame.where("doc_id >= 400").select("want", severity(model).alias("s")).collect()
    assert sum(r.s.grade == r.want for r in found) > 0.95 * len(found) and all(r.s.toxic == (r.want > 0) for r in found)
    assert list(model.thresholds) == sorted(model.thresholds)
    untrained = fit_severity(frame, labels.limit(0))
    assert not any(r.s.toxic for r in frame.select(severity(untrained).alias("s")).collect())


@pytest.mark.parametrize("part_tokens", [1_500_000, 100])
def test_text_scores_match_plain_counts(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(text_scores, "PART_TOKENS", part_tokens)
    rng = random.Random(3)
    rows = [(i, sentence(rng, ["The", "the", "a", "b", "c,", "É", f"w{i % 9}"], i % 17), i % 4 == 0) for i in range(90)] + [(900, None, False), (900, None, True), (None, "new a", True)]
    sequences = [["<s>", "<s>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("T", "t")), "</s>"] for _, t, _ in rows]
    one, two, three, before, pairs = Counter(), Counter(), Counter(), Counter(), Counter()
    for words, (_, _, held_out) in zip(sequences, rows):
        for a, b, c in zip(words, words[1:], words[2:]) if not held_out else ():
            one[c] += 1
            two[b, c] += 1
            three[a, b, c] += 1
            before[b] += 1
            pairs[a, b] += 1
    total, want = sum(one.values()), []
    for words, (doc_id, _, _) in zip(sequences, rows):
        sums = [0.0, 0.0, 0.0]
        for a, b, c in zip(words, words[1:], words[2:]):
            p = (one[c] + 0.1) / (total + 0.1 * (len(one) + 1))
            sums[0] += math.log10(p)
            sums[1] += math.log10((two[b, c] + text_scores.PAIR_WEIGHT * p) / (before[b] + text_scores.PAIR_WEIGHT))
            sums[2] += math.log10((three[a, b, c] + text_scores.TRIPLE_WEIGHT * p) / (pairs[a, b] + text_scores.TRIPLE_WEIGHT))
        score = math.log10(sum(10**s for s in sums) / 3)
        want.append((doc_id or -1, len(words) - 2, sum(one[w] > 0 for w in words[2:]), total, sums[0], score))
    found = text_scores.text_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found)
    for got, expected in zip(found, sorted(want), strict=True):
        assert got[:4] == expected[:4] and got[4] == pytest.approx(expected[4]) and got[5] == pytest.approx(expected[5], abs=0.02)


def test_replies_follow_quotes(spark):
    # An invented exchange of messages.
    rows = [
        (1, 0, "user", "Shall we meet on Friday?\nOr later?"), (1, 1, "user", "A new matter: the roof leaks."),
        (1, 2, "assistant", "On Monday X wrote:\n> Shall we meet on\n> Friday? Or later?\n\nFriday is fine."),
        (1, 3, "user", "> > Shall we meet on Friday?\n> Friday is fine.\nGood, see you."), (1, 4, "user", "> the ROOF leaks\n> A new matter: the roof leaks.\nI call someone."),
        (2, 5, "user", "> Friday is fine.\nWho said that?"), (None, 1, None, None), (2, None, "user", "> x"),
    ]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.reply_to, r.thread) for r in found if r.conv_id == 1] == [(0, None, 0), (2, 0, 0), (3, 2, 0), (1, None, 1), (4, 1, 1)]
    assert [r.text for r in found if r.conv_id == 1][1:3] == ["Friday is fine.", "Good, see you."]
    assert len(found) == len(rows) and all(r.reply_to is None for r in found if r.conv_id != 1)


def test_long_chains_of_replies_are_one_thread(spark):
    # Made-up messages: each quotes the one before, and turn 40 begins anew.
    said = lambda turn: f"Remark number {turn} of this talk"
    rows = [(1, t, "user", said(t) if t in (0, 40) else f"> {said(t - 1)}\n{said(t)}") for t in range(60)]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.thread) for r in found] == [(t, 0 if t < 40 else 40) for t in range(60)]
    assert [r.reply_to for r in found] == [None if t in (0, 40) else t - 1 for t in range(60)]


def test_deeper_quotes_place_replies_to_messages_not_found(spark):
    # Made-up messages: turn 2 has no text of its own, and what turn 5 quotes at the first level was never said here.
    rows = [
        (1, 0, "user", "Shall we meet on Friday?"), (1, 1, "user", "Who has the key?"), (1, 2, "user", "> Shall we meet on Friday?"),
        (1, 3, "user", "> > Shall we meet on Friday?\nFriday is fine."), (1, 4, "user", "> > Who has the key?\n> Friday is fine.\nGood."),
        (1, 5, "user", "> > > Who has the key?\n> > Good.\n> Said elsewhere.\nSee you."),
    ]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.reply_to, r.thread) for r in found] == [(0, None, 0), (2, 0, 0), (3, 0, 0), (4, 3, 0), (5, 4, 0), (1, None, 1)]


@pytest.mark.parametrize("span_turns", [1000, 2])
def test_repeated_passages_belong_to_the_latest_before(spark, monkeypatch, span_turns):
    monkeypatch.setattr(quotations, "SPAN_TURNS", span_turns)
    # Made-up messages: "ok" is said at turns 1, 7 and 10, and at turn 3 with another line.
    rows = [(1, t, "user", f"Remark number {t}") for t in (0, 2, 4, 5, 6)] + [(1, t, "user", "Ok.") for t in (1, 7, 10)] + [
        (1, 3, "user", "Ok.\nFriday is fine."), (1, 8, "user", "> Ok.\nGood."), (1, 9, "user", "> Ok.\n> Friday is fine.\nSee you."),
        (1, 11, "user", "> ok\nBye."),
    ]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in found if r.reply_to is not None} == {8: 7, 9: 3, 11: 10}
