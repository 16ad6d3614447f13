"""Storage for staging tables and for the versioned fact table.

Plain Parquet has no transactions, so the fact is kept as numbered version folders
(``v=000001.<run>``, ``v=000002.<run>`` ...).  Spark's job commit writes ``_SUCCESS`` into a folder
only after every file is in place; readers take the highest-numbered folder that has it,
so a reader never sees a half-written version and the previous version stays readable
until the next one is complete.  One writer per table is assumed.

Staging tables of a run live under ``<root>/<run_id>/<step>``.  Each step writes to a
fresh attempt folder and then records a small completion marker naming it; a restarted
run with the same run id reuses the completed steps and rebuilds the others.
Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"
NOTE = "_note.json"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, taken from ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d.rstrip("/")


class _FS:
    """Thin access to the Hadoop file system behind a path (HDFS, object stores, local)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isDirectory()]

    def size(self, p: str) -> int:
        """Total bytes stored under ``p`` (a file-system call, no Spark job)."""
        return int(self.fs.getContentSummary(self.path(p)).getLength())

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isFile()]

    def write_text(self, p: str, text: str) -> None:
        """Write a small file: first under a temporary name, then renamed into place."""
        tmp = f"{p}.tmp-{uuid.uuid4().hex}"
        out = self.fs.create(self.path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self.fs.rename(self.path(tmp), self.path(p)):
            raise OSError(f"could not publish {p}")

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)


def clustered(df: DataFrame, keys: list[str | Column], spread: Column | None = None) -> DataFrame:
    """Lay rows out together by ``keys``, sorted within files.

    With ``spread`` (a high-cardinality per-row value) the rows are range-partitioned
    on the keys followed by ``spread``, so a hot key value is split over several files
    instead of landing in a single task.  Without it they are hash-partitioned on the
    keys, which needs no sampling pass; use that for tables without hot keys.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if spread is not None:
        return df.repartitionByRange(*cols, spread).sortWithinPartitions(*cols)
    return df.repartition(*cols).sortWithinPartitions(*cols)


class VersionedTable:
    """A table published as complete, numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def _folders(self) -> dict[int, str]:
        """Folder name of every version, complete or not."""
        found = {}
        for name in self._fs.list_dirs(self.root):
            number = name.removeprefix("v=").partition(".")[0]
            if name.startswith("v=") and number.isdigit():
                found[int(number)] = name
        return found

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return sorted(v for v, name in self._folders().items() if self._fs.exists(f"{self.root}/{name}/{SUCCESS}"))

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def version_of_run(self, run_id: str) -> int | None:
        """The complete version that a run published, if it did."""
        names = self._folders()
        return next((v for v in self.versions() if names[v].partition(".")[2] == quote(run_id, safe="")), None)

    def location(self, version: int) -> str:
        """The folder that holds ``version``."""
        return f"{self.root}/{self._folders()[version]}"

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.location(v))

    def write_note(self, version: int, note: dict) -> None:
        """Keep ``note`` in the folder of ``version``; readers of the rows don't see it."""
        self._fs.write_text(f"{self.location(version)}/{NOTE}", json.dumps(note))

    def notes(self) -> dict[int, dict]:
        """The notes of all complete versions that have one."""
        paths = {v: f"{self.location(v)}/{NOTE}" for v in self.versions()}
        return {v: json.loads(self._fs.read_text(path)) for v, path in paths.items() if self._fs.exists(path)}

    def publish(self, df: DataFrame, run_id: str = "") -> int:
        """Write ``df`` as the next version; it becomes visible once complete.

        The run's id is part of the folder name, so number and author appear together.
        """
        v = max(self._folders(), default=0) + 1
        df.write.mode("errorifexists").parquet(f"{self.root}/v={v:06d}" + (f".{quote(run_id, safe='')}" if run_id else ""))
        return v


def show_as_table(spark: SparkSession, table_name: str, location: str) -> None:
    """Let the catalog table ``table_name`` read the folder ``location``.

    Only the catalog entry changes, in one step: queries see the old rows or the new ones, and
    nothing is copied.
    """
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{escaped}'")
    spark.catalog.refreshTable(table_name)


class StagingArea:
    """Per-run staging tables with completion markers, reusable after a restart."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.base = f"{root.rstrip('/')}/{run_id}"
        self._fs = _FS(spark, self.base)

    def _marker(self, step: str) -> str:
        return f"{self.base}/_complete/{step}"

    def is_complete(self, step: str) -> bool:
        return self._fs.exists(self._marker(step))

    def recorded(self, step: str, build) -> dict:
        """A small record of this run: built by ``build`` once, then read back."""
        if not self.is_complete(step):
            self._fs.write_text(self._marker(step), json.dumps(build()))
        return self._record(step)

    def _record(self, step: str) -> dict:
        return json.loads(self._fs.read_text(self._marker(step)))

    def read(self, step: str) -> DataFrame:
        return self.spark.read.parquet(self._record(step)["location"])

    def size_bytes(self, step: str) -> int:
        """Stored size of a completed step, recorded when it was staged."""
        return int(self._record(step)["bytes"])

    def stage(self, step: str, build, cluster_by: list | None = None, spread: Column | None = None) -> DataFrame:
        """Return the staged table of ``step``, building and recording it if needed.

        ``build`` is a zero-argument callable returning the DataFrame to stage.
        """
        if self.is_complete(step):
            return self.read(step)
        df = build()
        if cluster_by:
            df = clustered(df, cluster_by, spread)
        location = f"{self.base}/{step}/attempt-{uuid.uuid4().hex}"
        df.write.parquet(location)
        record = {"location": location, "bytes": self._fs.size(location)}
        self._fs.write_text(self._marker(step), json.dumps(record))
        return self.spark.read.parquet(location)
