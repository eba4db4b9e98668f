"""Every operator on empty tables, and on tables whose further columns have the names it uses itself."""

import os

import pytest
from pyspark.sql import functions as F

from energy_ledger.llm.credentials import secrets, word_costs
from energy_ledger.llm.exact_dedup import exact_duplicates
from energy_ledger.llm.languages import languages, learn_languages
from energy_ledger.llm.packing import pack_documents
from energy_ledger.llm.personal_data import personal_data
from energy_ledger.llm.quotations import reply_order
from energy_ledger.llm.ranked_search import search
from energy_ledger.llm.repeated_runs import repeated_runs
from energy_ledger.llm.severity import fit_severity, severity
from energy_ledger.llm.simhash import near_duplicates
from energy_ledger.llm.templates import leaked_questions
from energy_ledger.llm.text_scores import text_scores

# Invented rows.
ROWS = [(1, "Anna has 5 pens and Ben has 7 pens in all.", "en", 0), (2, None, None, 1), (3, "", "en", None), (4, "so " * 30, "de", 1), (5, "pwd: 8kQ!vv3Lm", "en", 0)]
TABLE = "doc_id long, text string, lang string, toxic int"
CLASHING = ("row part group block word words n hash hashes id position shift query rank score runs start length period spans last kept "
            "fingerprint component grade terms values old new level turns key").split()

OPERATORS = {
    "secrets": lambda d: secrets(d, word_costs(d)), "exact duplicates": exact_duplicates, "personal data": personal_data, "runs": repeated_runs,
    "languages": lambda d: d.select("doc_id", languages(learn_languages(d))), "near duplicates": near_duplicates,
    "search": lambda d: search(d, d.withColumn("item_id", F.col("doc_id"))), "leaks": lambda d: leaked_questions(d, d.withColumn("item_id", F.col("doc_id"))),
    "severity": lambda d: d.select("doc_id", severity(fit_severity(d, d))), "scores": lambda d: text_scores(d.withColumn("held_out", F.lit(False))),
    "packing": lambda d: pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("sequence_id", "offset"),
    "replies": lambda d: reply_order(d.withColumn("conv_id", F.lit(1)).withColumn("turn", F.col("doc_id")).withColumn("role", F.lit("user"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, name):
    operator, documents = OPERATORS[name], spark.createDataFrame(ROWS, TABLE).coalesce(1)
    assert operator(documents.limit(0)).count() == 0
    more = documents.select("*", *(F.lit("x").alias(c) for c in CLASHING))
    rows = lambda found: sorted(map(repr, found.drop(*CLASHING, "lang", "toxic").collect()))
    assert rows(operator(more)) == rows(operator(documents)) != []
