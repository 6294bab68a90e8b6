"""Pieces that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
# Letters other than A-Z that have a lower-case form.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` is much faster than ``translate`` but also changes other capitals, so it
    serves the texts that have none.
    """
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.regexp_like(text, F.lit(OTHER_CAPITALS)), letters).otherwise(F.lower(text))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
