"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A document that arrives adds its count, one that goes subtracts it, and a revised one
does both. A batch of changes is summed to one row per group before it is stored, and a
batch is stored once however often it is committed. Totals are the sum of the batches,
so no document is ever counted again for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.tokens import encoder

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every whole text; null has none."""

    @F.pandas_udf("long")
    def count(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer).encode
        for texts in frames:
            yield pd.Series([len(encode([t])[0]) // 4 for t in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), count("text").alias("n_tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """The change of each group's totals from one state of some documents to another.

    Both have the columns of ``count_tokens``. Documents only in ``after`` are inserts,
    those only in ``before`` are deletes, and those in both are revisions, which may also
    move to another group. Null sources and languages are groups of their own; null
    counts are 0.
    """
    sides = [(side, sign) for side, sign in ((before, -1), (after, 1)) if side is not None]
    signed = [side.select(*GROUP, F.lit(sign).cast("long").alias("n_docs"),
                          (F.coalesce("n_tokens", F.lit(0)) * sign).alias("n_tokens")) for side, sign in sides]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


class TokenTotals:
    """Totals stored as one folder of summed changes per committed batch."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self._root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _done(self, folder: str) -> bool:
        return self._files.exists(self._path(f"{folder}/_SUCCESS"))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Store a batch; False if it was stored before, which changes nothing.

        A batch whose writing broke off has no success marker, is not part of the totals
        and is written anew. One writer at a time may commit the same batch.
        """
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(f"{batch_id!r} can't name a batch")
        folder = f"{self._root}/batch-{batch_id}"
        if self._done(folder):
            return False
        changes.coalesce(1).write.mode("overwrite").parquet(folder)
        return True

    def batches(self) -> list[str]:
        """Folders of the committed batches."""
        root = self._path(self._root)
        if not self._files.exists(root):
            return []
        found = [s.getPath().toString() for s in self._files.listStatus(root)]
        return sorted(f for f in found if self._done(f))

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens``; groups without documents are left out."""
        folders = self.batches()
        if not folders:
            return self._spark.createDataFrame([], SCHEMA)
        return (self._spark.read.schema(SCHEMA).parquet(*folders).groupBy(*GROUP)
                .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0"))
