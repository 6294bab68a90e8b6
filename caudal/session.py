"""Session settings and shared locations.

Cleaning parses wall-clock dates and formats them without a zone; the helpers here
make that explicit and find the shared folder for checkpoints and job output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = {"spark.sql.session.timeZone": "UTC"}


def build_session(master: str = "local[*]", app: str = "caudal", **conf) -> SparkSession:
    """A session with the settings the jobs assume; extra ``conf`` entries win."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the running session. A local session without one (a
    test or a laptop run) gets a fresh temporary folder; a cluster session must name
    a shared folder, since executors on other machines cannot see a local one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="caudal-checkpoints-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one job run's own output."""
    return f"{checkpoint_root(spark)}/caudal-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, never the work behind ``df``.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def progress_folder(spark: SparkSession, name: str, table: str) -> str:
    """The folder under the shared checkpoint root where job ``name`` keeps its progress
    with the stored table at path ``table``; a restart of the job finds it again.

    It belongs to the path and the oldest file there, so that files added later continue
    the job, while a table that was written anew starts it afresh.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f for f in fs.listStatus(path) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    oldest = min((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files) if files else ()
    mark = hashlib.sha256(repr((fs.makeQualified(path).toString(), oldest)).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/caudal-{name}-{mark}"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own process found it.

    Workers on the same machine, or on machines with the package at the same place, need
    nothing else; other clusters get the package with ``--py-files``.
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if here not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [here, known]))


def return_worker_memory(spark: SparkSession) -> None:
    """Let Python workers give freed memory back to the system.

    Executors keep idle workers for the next stage. By default their allocator keeps most of
    what large arrays took, which the executor then lacks. Settles for workers started later.
    """
    spark.sparkContext.environment |= {
        "MALLOC_MMAP_THRESHOLD_": str(1 << 20), "MALLOC_TRIM_THRESHOLD_": str(1 << 24), "MALLOC_ARENA_MAX": "2",
        "ARROW_DEFAULT_MEMORY_POOL": "system"}
