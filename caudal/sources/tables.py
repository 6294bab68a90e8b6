"""Stored tables: Parquet directories or JDBC tables behind one ``target`` string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_jdbc(target: str) -> bool:
    return target.startswith("jdbc:")


def table_scan(spark: SparkSession, target: str, table: str, jdbc_options: dict | None = None) -> DataFrame:
    """Read a whole stored table with all rows and columns, in no particular order.

    A JDBC table is read in parallel when ``jdbc_options`` names a numeric split column
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``); without
    one the read is a single task.
    """
    if is_jdbc(target):
        reader = spark.read.format("jdbc").option("url", target).option("dbtable", table)
        for k, v in (jdbc_options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return spark.read.parquet(table_path(target, table))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a stream of its Parquet files.

    A table stored as a folder is followed as files are added to it; a table stored as
    one file is read from its folder through a file-name filter. The schema is taken
    from the files present, as a stream source needs it up front.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
