"""Corpus jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from energy_ledger.llm import (
    credentials, exact_dedup, languages, packing, personal_data, ranked_search, repeated_runs, severity, simhash, templates, text_scores,
    token_codes,
)
from energy_ledger.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The vocabulary file that the token jobs use, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file and check it: place, length and checksum of each."""
    path = scratch_path(spark, "token-codes")
    token_codes.write_token_codes(table(spark, data_dir, "documents"), word_tokenizer(), path, end_id=2)
    return token_codes.document_digests(token_codes.read_segments(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), word_tokenizer())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked, with the fingerprint in hex."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, all spans, and a checksum of the basic kinds."""
    return span_digests(personal_data.personal_data(table(spark, data_dir, "documents")), personal_data.BASE_KINDS)


def span_digests(found: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the basic kinds of spans, a checksum of their places, and all spans as text."""
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    basic = F.filter("spans", lambda s: s["kind"].isin(*base_kinds))
    joined = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base_kinds), F.sha2(joined(basic), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that have questions of the benchmark, also with other numbers, names or units."""
    return templates.leaked_questions(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def held_out(part: int) -> Column:
    """Whether a document is one of every ``part``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % part == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = table(spark, data_dir, "documents")
    model = languages.learn_languages(documents.where(~held_out(5)))
    found = documents.select("doc_id", held_out(5).alias("held_out"), languages.languages(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    model = severity.fit_severity(documents, table(spark, data_dir, "labels"))
    found = documents.select("doc_id", severity.severity(model).alias("found"))
    return found.select("doc_id", F.col("found.expected").alias("expected_severity"), "found.grade", "found.toxic")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document's text, by an n-gram model of nine tenths of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", held_out(10).alias("held_out"))
    found = text_scores.text_scores(documents)
    return found.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each question of the benchmark best."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, all spans, and a checksum of the basic kinds."""
    documents = table(spark, data_dir, "documents")
    return span_digests(credentials.secrets(documents, credentials.word_costs(documents)), credentials.BASE_KINDS)


def run_digests(documents: DataFrame) -> DataFrame:
    """Repeated runs of each document: their number, the longest, and checksums of all runs and of the text without them."""
    found = repeated_runs.repeated_runs(documents)
    # The first of the longest, then of the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = found.withColumn("run", F.when(F.size("runs") > 0, longest))
    length, start, period = F.col("run.length"), -F.col("run.col2"), -F.col("run.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
