"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps; the last returns
the list of documents in the token files. ``tables_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm import attention, decontamination, mixing, ngram_join, token_files
from caudal.llm.common import read_table
from caudal.llm.tokens import tokenizer_file
from caudal.session import materialize, return_worker_memory, share_package


def _prepare_workers(spark: SparkSession) -> None:
    share_package(spark)
    return_worker_memory(spark)  # the stages share their workers, and some need much for a while


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    _prepare_workers(spark)
    model = attention.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.where(attention.quality_score(model, F.col("text")) >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    _prepare_workers(spark)
    groups = ngram_join.similar_groups(docs)
    others = materialize(groups.where("doc_id != component_id").select("doc_id"), "similar-others")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and list the documents in them."""
    _prepare_workers(spark)
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_file()))


STAGES = [
    ("quality", keep_good),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmarks),
    ("mix", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``, each written before the next one starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
