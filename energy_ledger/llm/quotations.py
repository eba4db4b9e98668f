"""Conversations in reply order, from messages that quote one another.

A message quotes by putting ``>`` before each line, once more for each level.
Quoted passages are looked up by hash among what was said before in the same
conversation. A quote leads to the latest message that said the longest of its
passages found. The latest message that a first-level quote leads to is the one
replied to. If there is none, as when that message had no text of its own,
the quotes of the next level count, and so on. Replies make threads, and the
quotes themselves are taken out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from energy_ledger.llm.text import hash_words, whole_texts
from energy_ledger.session import shared_table

QUOTED = re.compile(r"(?:[ \t]*>)+")
#: The line that mail programs put above a quote.
ATTRIBUTION = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió) ?:\s*$")
NOISE = re.compile(r"[\W_]+")
#: Turns of a conversation that are searched together for a passage said again and again.
SPAN_TURNS = 1000


def parse_message(text: str) -> tuple[str, list[str], list[tuple[int, int, str]]]:
    """A message's own text, the passages it says, and those it quotes with their levels and the quote's number.

    Each line is a passage, and so are all lines of a quote, or of the own
    text, together. That finds quotes of single lines as well as quotes whose
    lines were broken anew.
    """
    own, blocks = [], []
    for line in text.split("\n"):
        mark = QUOTED.match(line)
        level = mark[0].count(">") if mark else 0
        if not level:
            own.append(line)
        elif blocks and blocks[-1][0] == level and blocks[-1][2] == len(own):
            blocks[-1][1].append(line[mark.end() :])
        else:
            if own and ATTRIBUTION.match(own[-1]):
                own.pop()
            blocks.append((level, [line[mark.end() :]], len(own)))
    lines = [line for line in own if line.strip()]
    quotes = [(level, i, p) for i, (level, quoted, _) in enumerate(blocks) for p in passages(quoted)]
    return "\n".join(own).strip("\n"), passages(lines), quotes


def passages(lines: list[str]) -> list[str]:
    """Lines, and all of them together, in lower case and without spaces or punctuation."""
    plain = [NOISE.sub("", line.lower()) for line in lines]
    return sorted({p for p in [*plain, "".join(plain)] if p})


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages without quotes, thread by thread, each after the one it replies to.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    these with ``reply_to``, the turn of the message replied to or else of the
    nearest one before it that the quotes lead to, and ``thread``, the turn of
    the first message of its thread, sorted by conversation, thread and turn.
    A message without a quote that was said before begins a thread. A passage said several times belongs to the latest before the quote.
    Rows that share a turn share its thread, that of their latest reply.
    A missing text counts as empty. Messages without a conversation or turn
    are returned and link to nothing. Repeated rows are all returned.
    Other columns are not read.
    """
    parsed = shared_table(_parse(messages), "messages")
    placed = parsed.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
    said = placed.select("conv_id", "turn", F.explode("said").alias("hash"))
    ends = said.groupBy("conv_id", "hash").agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
    quoted = placed.select("row", "conv_id", "turn", F.explode("quotes").alias("q"))
    quoted = quoted.select("row", "conv_id", "turn", "q.hash", (-F.col("q.level")).alias("depth"), "q.quote", "q.size")
    known = shared_table(quoted.join(ends, ["conv_id", "hash"]).where("first < turn").drop("first"), "known-quotes")
    sources = known.where("last < turn").withColumnRenamed("last", "source")
    again = known.where("last >= turn").drop("last")
    if not again.isEmpty():
        sources = sources.unionByName(again.join(latest_before(again, said), ["conv_id", "hash", "turn"]))
    quotes = sources.groupBy("row", "conv_id", "turn", "depth", "quote").agg(F.max(F.struct("size", "source"))["source"].alias("source"))
    replies = quotes.groupBy("row", "conv_id", "turn").agg(F.max(F.struct("depth", "source"))["source"].alias("reply_to"))
    replies = shared_table(replies, "replies")
    found = parsed.join(replies.select("row", "reply_to"), "row", "left").join(thread_starts(replies), ["conv_id", "turn"], "left")
    found = found.select("conv_id", "turn", "role", "text", "reply_to", F.coalesce("thread", "turn").alias("thread"))
    return found.orderBy("conv_id", "thread", "turn")


def latest_before(quoted: DataFrame, said: DataFrame) -> DataFrame:
    """``source``, the latest turn before each quoting ``turn`` that said the passage, by conversation and hash.

    The search runs along the turns, span by span, so a passage said and
    quoted all the time makes no pairs and is spread over tasks.
    """
    key = ["conv_id", "hash"]
    said = said.join(quoted.select(key).distinct(), key, "left_semi").select(*key, "turn", F.col("turn").alias("said"))
    turns = said.union(quoted.select(*key, "turn", F.lit(None).cast("long"))).groupBy(*key, "turn").agg(F.max("said").alias("said"))
    turns = turns.withColumn("span", F.expr(f"turn div {SPAN_TURNS}"))
    before = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    spans = turns.groupBy(*key, "span").agg(F.max("said").alias("said"))
    spans = spans.select(*key, "span", F.max("said").over(before(key, "span")).alias("earlier"))
    near = turns.select(*key, "span", "turn", F.max("said").over(before([*key, "span"], "turn")).alias("near"))
    return near.join(spans, [*key, "span"]).select(*key, "turn", F.coalesce("near", "earlier").alias("source"))


def thread_starts(replies: DataFrame) -> DataFrame:
    """``thread``, the first message that a chain of replies leads back to, for each turn that replies.

    Every round takes a message as far back as the one it has reached already
    got, so the number of rounds grows with the logarithm of the longest chain.
    Messages that have reached the first one drop out of the rounds.
    """
    reached = replies.groupBy("conv_id", "turn").agg(F.max("reply_to").alias("thread")).withColumn("open", F.lit(True))
    reached = shared_table(reached, "threads")
    while not reached.where("open").isEmpty():
        further = reached.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("open").alias("on"))
        moved = reached.where("open").join(further, ["conv_id", "thread"], "left")
        moved = moved.select("conv_id", "turn", F.coalesce("next", "thread").alias("thread"), F.coalesce("on", F.lit(False)).alias("open"))
        reached = shared_table(moved.union(reached.where("NOT open")), "threads")
    return reached.select("conv_id", "turn", "thread")


def _parse(messages: DataFrame) -> DataFrame:
    quote = pa.struct([("level", pa.int32()), ("quote", pa.int32()), ("size", pa.int32()), ("hash", pa.int64())])
    schema = "conv_id long, turn long, role string, text string, said array<long>, "
    schema += "quotes array<struct<level: int, quote: int, size: int, hash: long>>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, said, quotes = zip(*(parse_message(x.as_py()) for x in whole_texts(batch["text"]))) if len(batch) else ([],) * 3
            lists = [_hashed(said), _hashed([[p for *_, p in x] for x in quotes])]
            places = [(level, i, len(p)) for x in quotes for level, i, p in x]
            places = [pa.array([place[k] for place in places], pa.int32()) for k in range(3)]
            found = pa.StructArray.from_arrays([*places, lists[1].values], fields=list(quote))
            arrays = [batch["conv_id"], batch["turn"], batch["role"], pa.array(own, pa.string()), lists[0]]
            arrays.append(pa.ListArray.from_arrays(lists[1].offsets, found))
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "turn", "role", "text", "said", "quotes"])

    long = lambda name: F.col(name).cast("long").alias(name)
    columns = messages.select(long("conv_id"), long("turn"), F.col("role").cast("string").alias("role"), "text")
    return columns.mapInArrow(parse, schema).withColumn("row", F.monotonically_increasing_id())


def _hashed(lists: list[list[str]]) -> pa.ListArray:
    """Lists of passages as lists of their hashes."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    hashes = hash_words(pa.array([p for x in lists for p in x], pa.string())).view(np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(hashes))
