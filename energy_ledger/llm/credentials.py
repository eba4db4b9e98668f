"""Secrets in texts: fixed patterns for known forms, and guess costs for values called a credential.

A value that a text calls a password, key or token is a secret if it is hard
to guess. Its cost is that of the cheapest way to put it together from words
of the corpus, dates, repeats, keyboard walks and loose characters. Words
like "required" or "unknown" after "password:" are cheap and left alone.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.text import portions, split_words, whole_texts
from energy_ledger.session import shared_table

#: Kinds found by fixed patterns, in the order that breaks ties between spans.
BASE_KINDS = ("assign", "access", "hex")
#: All kinds; a credential is known by its context and guess cost.
KINDS = (*BASE_KINDS, "credential")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
# What credentials are called in English, German, French and Spanish, and a value after a sign or a verb.
NAMES = (
    r"(?:pass(?:word|wd|phrase|code|wort)?|pwd|kennwort|zugangscode|mot de passe|contraseña|clave|secret|token|credentials?"
    r"|(?:api|access|private|secret|account)[ _-]?key)[\"']?"
)
VALUE = r"[\"'(]?([^\s\"'<>]{4,}+)"
SIGNED = re.compile(rf"{NAMES}\s{{0,3}}(?:=>|:=|[:=])\s{{0,3}}{VALUE}", re.I)
SAID = re.compile(rf"(?:{NAMES}\s{{1,3}}(?:is|ist|lautet|est|es)|\bbearer)\s{{1,3}}{VALUE}", re.I)
TRAILING = ".,;:!?)]}"
#: Texts without any of these have no secrets.
LIKELY = r"(?i:pass|pwd|kennwort|zugangscode|contraseña|clave|secret|token|credential|key|bearer|akia)|[0-9a-f]{32}"

#: Guesses, as a power of ten, from which a value counts as a secret: more than an online attack can try.
SECRET_COST = 6.0
#: Part of all words of the corpus that a word must make up to be guessed as a word.
LEAST_SHARE = 1e-5
#: Letters of a word that is guessed as a word.
WORD_LETTERS = range(3, 25)
#: Passwords that attackers try first.
POPULAR = (
    "password passwort qwerty letmein welcome admin login master monkey dragon football baseball sunshine princess iloveyou "
    "shadow superman batman trustno secret test guest root changeme default hello freedom whatever starwars hunter"
).split()
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("@4301$57", "aaeoisst")

#: Powers of ten: kinds of parts, ways to write something, days of a century, years, keys and their neighbours.
PART, STYLE, DAY, YEAR, KEY, TURN = map(math.log10, (5, 2, 36_525, 200, 47, 8))
DATE = re.compile(
    r"(?:(?:0?[1-9]|[12][0-9]|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\1(?:19|20)?[0-9]{2}"
    r"|(?:19|20)[0-9]{2}([-/._]?)(?:0[1-9]|1[0-2])\2(?:0[1-9]|[12][0-9]|3[01]))(?![0-9])"
)
YEARS = re.compile(r"(?:19|20)[0-9]{2}")
#: Keys by row and column, each with its shifted character.
KEYBOARD = ("`~1!2@3#4$5%6^7&8*9(0)-_=+", "  qQwWeErRtTyYuUiIoOpP[{]}", "  aAsSdDfFgGhHjJkKlL;:'\"", "  zZxXcCvVbBnNmM,<.>/?")
KEYS = {c: (row, i // 2) for row, keys in enumerate(KEYBOARD) for i, c in enumerate(keys) if c != " "}
#: Longest unit of a repeat.
UNIT = 8


class Secret(NamedTuple):
    """A find: code points ``start`` to before ``end``, and guesses for its value as a power of ten."""

    kind: str
    start: int
    end: int
    cost: float


def word_costs(documents: DataFrame, least_share: float = LEAST_SHARE) -> dict[str, float]:
    """Guess cost of each word that makes up at least ``least_share`` of all words of the corpus.

    An attacker who tries words by frequency reaches one with share ``s`` after
    at most ``1 / s`` guesses. No more than ``1 / least_share`` words have such
    a share, however large the corpus. Popular passwords are always included.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = split_words(whole_texts(batch["text"]))
            times = np.bincount(words.codes, minlength=len(words.vocabulary))
            bare = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"^\PL+|\PL+$", ""))
            yield pa.RecordBatch.from_arrays([bare, pa.array(times)], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = shared_table(counts, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    letters = F.length("word").between(WORD_LETTERS.start, WORD_LETTERS.stop - 1) & ~F.col("word").rlike(r"\PL")
    common = counts.where(letters & (F.col("n") >= least_share * total)).collect()
    costs = {row.word: math.log10(total / row.n) for row in common}
    return costs | {word: min(costs.get(word, 9.0), math.log10(len(POPULAR))) for word in POPULAR}


def guess_cost(value: str, words: Mapping[str, float]) -> float:
    """Guesses that an attacker needs for a value, as a power of ten.

    ``best[i]`` is the least cost of the first ``i`` characters. Words, dates
    and repeats are added whole; loose characters and keyboard walks grow by
    one character at a time. Time grows in proportion to the value.
    """
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    plain = lower.translate(DISGUISES)
    dates = _dates(value)
    same, best = [0] * (UNIT + 1), [0.0]
    loose = walk = math.inf
    ways: set = set()
    for i, c in enumerate(value):
        loose = min(loose, best[i] + PART) + _character_cost(c)
        steps = _steps(lower[i - 1], lower[i]) if i else set()
        begun = best[i - 1] + PART + KEY + TURN if steps else math.inf
        going = walk + TURN * (not ways & steps) if steps else math.inf
        ways = ways & steps if going <= begun and ways & steps else steps
        walk = min(begun, going)
        found = [loose, walk]
        for size in WORD_LETTERS:
            start = i + 1 - size
            if start < 0:
                break
            for text, disguised in ((lower, 0), (plain, STYLE)):
                cost = words.get(text[start : i + 1])
                if cost is not None:
                    found.append(best[start] + PART + cost + disguised + _case_cost(value[start : i + 1]))
        found += [best[start] + PART + cost for start, cost in dates.get(i + 1, ())]
        for unit in range(1, UNIT + 1):
            same[unit] = same[unit] + 1 if i >= unit and lower[i] == lower[i - unit] else 0
            times = same[unit] // unit + 1
            if times > 1:
                once = sum(map(_character_cost, value[i + 1 - unit : i + 1]))
                once = min(once, words.get(lower[i + 1 - unit : i + 1], once))
                found.append(best[i + 1 - unit * times] + PART + once + math.log10(times))
        best.append(min(found))
    return best[-1]


def _character_cost(c: str) -> float:
    size = 10 if c in "0123456789" else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000
    return math.log10(size)


def _case_cost(word: str) -> float:
    capitals = sum(map(str.isupper, word))
    if capitals in (0, len(word)) or capitals == 1 and word[0].isupper():
        return STYLE * (capitals > 0)
    return STYLE + math.log10(math.comb(len(word), capitals))


def _dates(value: str) -> dict[int, list[tuple[int, float]]]:
    """Where dates and years begin and what they cost, by where they end."""
    found = defaultdict(list)
    for i, c in enumerate(value):
        for pattern, cost in ((YEARS, YEAR), (DATE, DAY + STYLE)) if c.isdigit() else ():
            m = pattern.match(value, i)
            if m:
                found[m.end()].append((i, cost))
    return found


def _steps(a: str, b: str) -> set:
    """Ways in which ``b`` follows ``a``: in the alphabet, or as a neighbour on the keyboard."""
    ways = {ord(b) - ord(a)} & {1, -1}
    if a in KEYS and b in KEYS:
        down, right = KEYS[b][0] - KEYS[a][0], KEYS[b][1] - KEYS[a][1]
        if max(abs(down), abs(right)) == 1:
            ways.add((down, right))
    return ways


def find_secrets(text: str, words: Mapping[str, float]) -> list[Secret]:
    """All secrets by start, then kind. A match of a fixed pattern that is too short is not tried again."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(kind, *m.span(), m[0]) for kind, pattern in (("access", ACCESS), ("hex", HEX)) for m in pattern.finditer(text)]
    secrets = [Secret(kind, start, end, guess_cost(value, words)) for kind, start, end, value in found]
    taken = bytearray(len(text))
    for s in secrets:
        taken[s.start : s.end] = bytes([1]) * (s.end - s.start)
    for pattern in (SIGNED, SAID):
        for m in pattern.finditer(text):
            value, start = m[1].rstrip(TRAILING), m.start(1)
            end = start + len(value)
            # After a verb, a word is most likely just the next word of the sentence.
            if pattern is SAID and value.isalpha() or 1 in taken[start:end]:
                continue
            cost = guess_cost(value, words)
            if cost >= SECRET_COST:
                secrets.append(Secret("credential", start, end, cost))
                taken[start:end] = bytes([1]) * len(value)
    return sorted(secrets, key=lambda s: (s.start, KINDS.index(s.kind)))


def secrets(documents: DataFrame, words: Mapping[str, float]) -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end, cost, text) for every document.

    ``words`` are the guess costs from :func:`word_costs`. A missing text
    counts as empty and has no spans. Repeated rows are all returned; other
    columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dict(words))
    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int, cost: double, text: string>>"
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("cost", pa.float64()), ("text", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = whole_texts(batch["text"])
            texts = pc.if_else(pc.match_substring_regex(texts, LIKELY), texts, "")
            spans = [
                [s._asdict() | {"text": text[s.start : s.end]} for s in find_secrets(text, shared.value)]
                for text in (x.as_py() for x in texts)
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)
