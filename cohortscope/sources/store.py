"""Durable storage of derived tables: write-once Parquet tables and versioned keyed tables.

Paths go through the Hadoop file system of the session, so the same code works on a local
disk, HDFS or an object store. Spark's writer leaves an empty ``_SUCCESS`` file when all rows are
stored. Readers here take a table as present only if it has that file, so what a stopped run left
behind is never read, also where a folder can't be renamed in one step.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession


DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    return exists(spark, f"{path.rstrip('/')}/{DONE}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Give a table that was written without its completion file that file."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{DONE}")
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete tables directly under ``path``."""
    return [name for name in list_names(spark, path) if is_complete(spark, f"{path}/{name}")]


def fingerprint(spark: SparkSession, paths: list[str], *settings) -> str:
    """A short code of the files under ``paths`` (name, size, time of change) and ``settings``:
    it changes whenever results made from them may."""
    listing = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            file = files.next()
            listing.append([file.getPath().toString(), file.getLen(), file.getModificationTime()])
    said = json.dumps([sorted(listing), settings], default=str)
    return hashlib.sha256(said.encode()).hexdigest()[:16]


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself made in this run, such as a stored
    intermediate table it has finished with; never a path taken from outside."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_once(df: DataFrame, path: str) -> bool:
    """Store ``df`` as Parquet at ``path`` unless a complete table is already there.

    Returns True when this call stored the table. A complete table is never overwritten or
    appended to; what a stopped run left at ``path`` is replaced.
    """
    if is_complete(df.sparkSession, path):
        return False
    (df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(path))
    return True


class VersionedTable:
    """A keyed table stored as numbered, write-once versions under one folder.

    Version ``n`` is the complete table after ``n`` committed changes; the current table is
    the highest complete version. Each change has an id, recorded in the version's folder
    name, so applying a change that is already committed is a no-op and a stopped run
    resumes from the last committed version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[tuple[int, str]]:
        out = []
        for name in list_tables(self.spark, self.path):
            if name.startswith("v="):
                number, _, change = name[2:].partition("__")
                out.append((int(number), change))
        return sorted(out)

    def applied(self) -> list[str]:
        """Ids of the committed changes, oldest first."""
        return [change for _, change in self._versions()]

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        number, change = versions[-1]
        return self.spark.read.parquet(f"{self.path}/v={number:06d}__{change}")

    def commit(self, df: DataFrame, change_id: str) -> bool:
        """Store ``df`` as the next version for ``change_id``; False if already committed."""
        if change_id in self.applied():
            return False
        number = len(self._versions()) + 1
        return write_once(df, f"{self.path}/v={number:06d}__{change_id}")

    def empty_old_versions(self) -> None:
        """Replace every version but the current one by an empty table, so that rows which the
        current one lacks are nowhere in the folder. Their changes still count as applied."""
        for number, change in self._versions()[:-1]:
            path = f"{self.path}/v={number:06d}__{change}"
            old = self.spark.read.parquet(path)
            if not old.isEmpty():
                self.spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(path)
