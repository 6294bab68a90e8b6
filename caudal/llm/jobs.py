"""One callable per corpus job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the Parquet tables ``documents``, ``pages``, ``benchmark`` and
``labels``. Jobs that write files do so under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import attention, decontamination, html_text, licenses, mixing, ngram_join, quality_rules, secrets
from caudal.llm import token_files, token_totals, toxicity
from caudal.llm.common import fold, read_table
from caudal.llm.tokens import tokenizer_file
from caudal.session import job_folder, share_package

# Folds of the labels that are held back to measure how well a learned score does.
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that links of similar texts connect, and each document's number of links."""
    share_package(spark)
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), count=True)


def write_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, read back: where each document starts, its length and checksum."""
    share_package(spark)
    shards = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return token_files.read_token_files(shards)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    share_package(spark)
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals by source, language and tokenizer after one committed batch of all documents."""
    share_package(spark)
    counted = token_totals.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(), "byte_bpe_50k")
    totals = token_totals.TokenTotals(spark, job_folder(spark, "token-totals"))
    totals.commit("all-documents", token_totals.signed_changes(None, counted))
    return totals.totals()


def decontaminate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.benchmark_hits(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned without the held-out third of the labels."""
    share_package(spark)
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = attention.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), attention.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, as counts and spans."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned without the held-out quarter of the labels."""
    share_package(spark)
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    grammar = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(grammar, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    share_package(spark)
    return licenses.license_report(read_table(spark, tables_dir, "documents"))
