"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or web pages) and can be used
on its own; ``caudal.llm.jobs`` has one callable per job taking ``(spark, tables_dir)``.
"""
