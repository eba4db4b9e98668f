"""Exact duplicates, found with two passes and a Bloom filter of repeated hashes.

The first pass sets each text's bits in a filter that tells bits set once from
bits set more often. A text whose bits were all set more often may have a copy;
any other text has none. The second pass lets those others through where they
are, and only the possibly repeated rows are shuffled and compared by SHA-256.

A filter of bounded size takes more and more unique texts for repeated ones as
the corpus grows. They are then shuffled too and found to be unique, so results
stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_ledger.llm.bloom import hash_filter, may_be_in
from energy_ledger.session import shared_table


def text_sha256(text: str = "text") -> Column:
    """SHA-256 of a text in UTF-8 as lower-case hex; a missing text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document, with the copy of its text that stays.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with the same
    text), ``group_size``, ``kept`` and ``text_sha256``. A missing text equals
    the empty one. Of rows that share the text and the largest ``doc_id``, or
    that all lack one, exactly one is kept. Other columns are not read.
    """
    rows = shared_table(
        documents.select("doc_id", text_sha256().alias("text_sha256")).withColumn("row", F.monotonically_increasing_id()),
        "text-hashes",
    )
    repeated = hash_filter(rows.select(F.xxhash64("text_sha256").alias("hash")), rows.count(), repeated=True)
    rows = rows.withColumn("repeats", may_be_in(rows, repeated, F.xxhash64("text_sha256")))
    single = rows.where(~F.col("repeats")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    copies = rows.where("repeats")
    groups = copies.groupBy("text_sha256").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")
    )
    return single.union(
        copies.join(groups, "text_sha256").select(
            "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
        )
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one row for each distinct text, that with the largest ``doc_id``.

    All columns stay. Texts that have no copy pass without a shuffle.
    """
    sha256 = text_sha256()
    hashes = documents.select(F.xxhash64(sha256).alias("hash"))
    repeated = hash_filter(hashes, documents.count(), repeated=True)
    repeats = may_be_in(documents, repeated, F.xxhash64(sha256))
    whole_row = F.struct(*(documents[c] for c in documents.columns))
    last = F.max_by(whole_row, F.struct("doc_id")).alias("last")
    kept = documents.where(repeats).groupBy(sha256.alias("sha256")).agg(last).select("last.*")
    return documents.where(~repeats).union(kept)
