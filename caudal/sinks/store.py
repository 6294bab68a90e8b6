"""A folder of versioned Parquet tables published together through manifests.

Every write goes to a new, never reused folder under ``<root>/tables/<name>/``. What
readers see is named by the newest manifest, ``<root>/_manifests/<n>.json``: a map from
table name to the list of folders that make up the table (an append-only table such as
the audit log lists one folder per appended batch). Publishing several tables together
is writing one new manifest, created only if absent, so a failed job leaves the
previous manifest, and with it every previous table, in place; concurrent writers
cannot both publish the same manifest number. Only the manifest text passes through
the driver. Tables can also be registered from existing paths without copying.

A table whose name has a slash is a part of the table before the slash: parts are
replaced one by one and read together. A manifest also records figures by name, such as
which runs were loaded, so that they become visible together with the tables.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class StoreConflict(Exception):
    """Another writer published the manifest number this commit wanted."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm = jvm

    # --- manifests -------------------------------------------------------------------
    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def _manifest_numbers(self) -> list[int]:
        d = self._Path(self._manifest_dir())
        fs = self._fs(self._manifest_dir())
        if not fs.exists(d):
            return []
        out = []
        for st in fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def _read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def manifest(self) -> dict:
        """The current manifest: ``{"version": n, "tables": {name: [paths]}, "figures": {name: ...}}``."""
        numbers = self._manifest_numbers()
        if not numbers:
            return {"version": 0, "tables": {}, "figures": {}}
        return {"figures": {}} | json.loads(self._read_text(f"{self._manifest_dir()}/{numbers[-1]:012d}.json"))

    def _publish(self, manifest: dict) -> None:
        """Write the manifest beside its place and move it there, so that no reader ever
        finds half of one; a manifest that is there already is never replaced."""
        path = f"{self._manifest_dir()}/{manifest['version']:012d}.json"
        draft = self._Path(f"{self._manifest_dir()}/{uuid.uuid4().hex}.draft")
        stream = self._fs(path).create(draft, False)
        try:
            stream.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            stream.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(
            self._fs(path).getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        plain_move = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            context.rename(draft, self._Path(path), plain_move)
        except Py4JJavaError as exc:
            self._fs(path).delete(draft, False)
            if "FileAlreadyExistsException" not in exc.java_exception.toString():
                raise
            raise StoreConflict(f"manifest {manifest['version']} already exists") from exc

    # --- tables ------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def read(self, name: str) -> DataFrame | None:
        """The table as of the current manifest, or None when it was never published."""
        paths = [path for part in self.parts(name).values() for path in part]
        return self.spark.read.parquet(*paths) if paths else None

    def parts(self, name: str) -> dict[str, list[str]]:
        """Folders of table ``name`` by the name of its part ("" for a table without parts)."""
        tables = self.manifest()["tables"]
        found = {t[len(name) + 1:]: paths for t, paths in tables.items() if t.startswith(f"{name}/")}
        return found | ({"": tables[name]} if name in tables else {})

    def stage(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new folder of table ``name``; nothing is published yet.

        Returns the folder and the number of rows written, counted while writing.
        """
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, int(obs.get["rows"])

    def stage_partitioned(self, name: str, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` to a new folder; nothing is published.

        Returns the folder of each value that occurs."""
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(column).parquet(path)
        folders = [st.getPath().getName() for st in self._fs(path).listStatus(self._Path(path)) if st.isDirectory()]
        return {f.split("=", 1)[1]: f"{path}/{f}" for f in folders if f.startswith(f"{column}=")}

    def discard(self, path: str) -> None:
        """Delete a folder this store staged and never published."""
        if not path.startswith(f"{self.root}/tables/"):
            raise ValueError(f"{path} was not staged by this store")
        published = {p for paths in self.manifest()["tables"].values() for p in paths}
        if path in published:
            raise ValueError(f"{path} is published")
        self._fs(path).delete(self._Path(path), True)

    def commit(self, replace: dict | None = None, append: dict | None = None, drop=(), figures: dict | None = None,
               retries: int = 3, base: int | None = None) -> dict:
        """Publish replaced tables, appended folders and figures in one new manifest, without
        the tables in ``drop`` (their files stay).

        ``base`` is the version that what is published was computed from; if another
        commit came in between, nothing is published and ``StoreConflict`` is raised.
        """
        for _ in range(retries):
            current = self.manifest()
            if base is not None and current["version"] != base:
                raise StoreConflict(f"version {base} was replaced by {current['version']}")
            tables = {k: list(v) for k, v in current["tables"].items() if k not in drop}
            for name, paths in (replace or {}).items():
                tables[name] = [paths] if isinstance(paths, str) else list(paths)
            for name, paths in (append or {}).items():
                tables[name] = tables.get(name, []) + ([paths] if isinstance(paths, str) else list(paths))
            new = {"version": current["version"] + 1, "tables": tables, "figures": current["figures"] | (figures or {})}
            try:
                self._publish(new)
                return new
            except StoreConflict:
                continue
        raise StoreConflict("could not publish after retries")

    def register(self, name: str, path: str) -> None:
        """Publish an existing Parquet path as table ``name`` without copying it."""
        self.commit(replace={name: path})
