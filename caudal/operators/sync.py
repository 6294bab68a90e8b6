"""Compare tables as multisets and merge a run's clean sites into the published table.

Both work on whole tables with one shuffle each: equality counts rows per distinct row
on either side in one aggregation (so nulls equal nulls and repeats count), and the
merge is an equi-join on the clean site code, whose source side is unique per code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.cleaning import q
from caudal.spec import CONTRACT_COLUMNS, KEY_COLUMN

CODE = KEY_COLUMN


def _schema(df: DataFrame) -> set:
    return {(f.name, f.dataType.simpleString()) for f in df.schema.fields}


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of ``left`` without a partner in ``right`` and the reverse, counting
    repeats. Columns are matched by name; the caller checks that the schemas agree."""
    cols = left.columns
    tagged = left.select(*[F.col(q(c)) for c in cols], F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*[F.col(q(c)) for c in cols], F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*[F.col(q(c)) for c in cols]).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("long").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("long").alias("only_right"),
    )


def tables_equal(left: DataFrame, right: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row: equal, only_left, only_right. Different column names or types give
    equal false and null counts. ``order_col``, when both sides store it, makes the
    comparison positional, since it is then part of every row."""
    spark = left.sparkSession
    if order_col is None:
        left = left.drop("_seq")
        right = right.drop("_seq")
    if _schema(left) != _schema(right):
        return spark.createDataFrame([(False, None, None)], "equal boolean, only_left bigint, only_right bigint")
    diff = multiset_difference(left, right)
    return diff.select(
        ((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("equal"), "only_left", "only_right"
    )


def merge_into(target: DataFrame, source: DataFrame, cols=CONTRACT_COLUMNS, key: str = CODE, carry=()) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``: source rows win and carry ``_action``
    'inserted', 'updated' or 'unchanged'; target rows whose key the source lacks stay,
    repeats included, as 'retained'. The source must hold one row per key.

    ``carry`` names target-only columns kept on retained rows; a source row gets their
    largest value among the target rows of its key (null when inserted).

    The per-key verdict joins the target's rows to the source on the key and reduces
    them to one flag per key, so a key repeated in the target cannot fan out.
    """
    cols = list(cols)
    src = source.select(*[F.col(q(c)) for c in cols])
    carry = list(carry)
    tgt = target.select(*[F.col(q(c)) for c in cols + carry])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    verdict = src.alias("s").join(tgt.alias("t"), F.col(f"s.{key}") == F.col(f"t.{key}")).groupBy(F.col(f"s.{key}").alias(key)).agg(
        F.bool_and(same).alias("_all_same"), *[F.max(f"t.{c}").alias(c) for c in carry]
    )
    merged = src.join(verdict, key, "left").select(
        *[F.col(q(c)) for c in cols],
        F.when(F.col("_all_same").isNull(), "inserted").when(F.col("_all_same"), "unchanged").otherwise("updated").alias("_action"),
        *carry,
    )
    retained = tgt.join(src.select(key), key, "left_anti").withColumn("_action", F.lit("retained"))
    return merged.unionByName(retained.select(*[F.col(q(c)) for c in cols], "_action", *carry))
