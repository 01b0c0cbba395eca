"""Job storage: where layers, warehouse tables, reports and models live.

A :class:`Workspace` is a folder on shared storage. Jobs that are not given
explicit paths place their outputs there. By default it sits below the
session's ``spark.checkpoint.dir``, which a cluster points at a shared file
system, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file: write it beside its place, then rename it in.

    A new name appears atomically. An existing file is replaced by deleting
    it first, so use new names where readers must never see a gap.
    """
    p, fs = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files in folder ``path`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def delivered_files(spark: SparkSession, folder: str) -> list[str]:
    """Name, size and time of every file below ``folder``, sorted: changes with every delivery."""
    p, fs = _hadoop_path(spark, folder)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging, attempts)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, the default home of job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root and root.startswith("file:") and not root.startswith("file:/"):
        root = root[len("file:"):]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder or pass explicit paths"
        )
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A folder holding one source's raw and silver layers, warehouse, reports and model."""

    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Workspace":
        """Workspace for what lies in ``source_dir`` now, under the shared root.

        A restarted application finds the same one; new or replaced files lead to a new, empty one.
        """
        files = delivered_files(spark, source_dir)
        tag = hashlib.sha1("\n".join([source_dir.rstrip("/"), *files]).encode()).hexdigest()[:16]
        return cls(f"{shared_root(spark)}/tripmart/deliveries/{tag}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def raw(self) -> str:
        return self.path("raw", "taxi_trips")

    @property
    def silver(self) -> str:
        return self.path("silver", "taxi_trips")

    def warehouse(self, table: str) -> str:
        return self.path("warehouse", table)

    def report(self, name: str) -> str:
        return self.path("reports", name)

    @property
    def model(self) -> str:
        return self.path("model", "fare_model")

    @property
    def metrics(self) -> str:
        return self.path("model", "metrics")

    def scratch(self, name: str) -> str:
        return self.path("scratch", name)

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``; ``overwrite`` replaces the previous copy."""
    df.write.mode(mode).parquet(path)
