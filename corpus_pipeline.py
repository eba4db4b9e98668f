"""From raw documents to packed training sequences, in stages that each write a table.

``python corpus_pipeline.py DATA_DIR`` runs all stages over the tables of a folder.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from energy_ledger.llm.exact_dedup import drop_exact_duplicates
from energy_ledger.llm.jobs import table, word_tokenizer
from energy_ledger.llm.packing import pack_documents
from energy_ledger.llm.severity import fit_severity, severity
from energy_ledger.llm.simhash import drop_near_duplicates
from energy_ledger.llm.templates import drop_leaks
from energy_ledger.session import shared_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of those with labels."""
    model = fit_severity(docs, table(spark, data_dir, "labels"))
    return docs.where(~severity(model)["toxic"])


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any question of the benchmark."""
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads the table that the last one wrote."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
