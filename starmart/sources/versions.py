"""Tables that change together: an update writes new files, then one small file shows them all.

A versioned folder holds each table's data in folders of their own, and in
`_versions` one small file for each version, which names every table's
folders.  The highest number is the present version.  An update writes new
folders beside the old ones and ends by adding the next file, so readers see
all tables as they were or all as they are now, at any moment, and an update
that stops on the way changes nothing.  Nothing is rewritten: a table that
grows gets another folder.

A table may also be kept in parts, one folder for each value of a column (the
export file that rows came from, say), so that one part can be replaced.

Old versions stay readable.  `unused_folders` lists what only they need.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"

#: Data folders that this process wrote, the only ones that it may remove.
_written_here: set[str] = set()


def hadoop_path(spark: SparkSession, path: str):
    """(file system, Hadoop Path) for `path`, through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


@dataclass(frozen=True)
class Version:
    """What one version holds: the folders of each table, and the loads that led to it."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)


def _read_version(spark: SparkSession, root: str, number: int) -> Version:
    fs, path = hadoop_path(spark, f"{root}/{VERSIONS}/{number:012d}.json")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(number, **json.loads(text))


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, folder = hadoop_path(spark, f"{root}/{VERSIONS}")
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n.removesuffix(".json")) for n in names if n[0].isdigit())


def present_version(spark: SparkSession, root: str) -> Version:
    """The version that readers of `root` see; number 0 and no tables if it has none yet."""
    numbers = _numbers(spark, root)
    return _read_version(spark, root, numbers[-1]) if numbers else Version()


def unused_folders(spark: SparkSession, root: str, kept_versions: int = 1) -> list[str]:
    """Data folders that none of the latest versions uses, so that they can be deleted.

    No update may be under way: its folders are not in any version yet.
    """
    used = {folder for number in _numbers(spark, root)[-kept_versions:]
            for folders in _read_version(spark, root, number).tables.values() for folder in folders}
    fs, path = hadoop_path(spark, root)

    def unused(status, name: str) -> list[str]:
        """The folder, or those inside it that are not used if some are."""
        if name in used or not status.isDirectory():
            return []
        if not any(folder.startswith(f"{name}/") for folder in used):
            return [name]
        return [folder for inner in fs.listStatus(status.getPath())
                for folder in unused(inner, f"{name}/{inner.getPath().getName()}")]

    return sorted(f"{root}/{folder}" for table in fs.listStatus(path)
                  if table.getPath().getName() != VERSIONS
                  for data in fs.listStatus(table.getPath())
                  for folder in unused(data, f"{table.getPath().getName()}/{data.getPath().getName()}"))


def remove_replaced(spark: SparkSession, root: str) -> list[str]:
    """Removes what earlier versions alone need, as far as this process wrote it.

    Returns the folders that are left: earlier processes wrote them.
    """
    left = []
    for folder in unused_folders(spark, root.rstrip("/")):
        if any(folder == own or folder.startswith(f"{own}/") for own in _written_here):
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)
        else:
            left.append(folder)
    return left


class Update:
    """New states of some of a folder's tables, shown to readers by `publish`, all at once.

    Use it in a `with` block: if the block ends without `publish`, the
    folders that it wrote are removed.  Two updates that start from one
    version can't both be published; the second one fails and changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.before = present_version(spark, self.root)
        self.tables = {name: list(folders) for name, folders in self.before.tables.items()}
        self._written: list[str] = []

    def __enter__(self) -> Update:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._written:
            fs, path = hadoop_path(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)

    def read(self, name: str) -> DataFrame:
        """A table as this update has it so far."""
        return self._read(self.tables[name])

    def read_parts(self, name: str, column: str) -> DataFrame:
        """A table that is kept in parts, with the column that they were made by."""
        by_write = defaultdict(list)
        for folder in self.tables[name]:
            by_write["/".join(folder.split("/")[:2])].append(f"{self.root}/{folder}")
        return reduce(DataFrame.unionByName, (
            self.spark.read.option("basePath", f"{self.root}/{base}").parquet(*folders)
            .withColumn(column, F.col(column).cast("string")) if folders[0] != f"{self.root}/{base}"
            else self._read([base]).withColumn(column, F.lit(None).cast("string"))
            for base, folders in by_write.items()))

    def replace(self, name: str, df: DataFrame, sort_key: list[str] | None = None,
                parts: str | None = None) -> DataFrame:
        """Writes a table anew and reads it back.

        Rows are stored in order of `sort_key` if there is one, and in parts
        by the column `parts`, which readers do not see, if it is given.
        """
        self.tables[name] = []
        return self.append(name, df.orderBy(*sort_key) if sort_key else df, parts)

    def append(self, name: str, df: DataFrame, parts: str | None = None) -> DataFrame:
        """Writes more rows of a table beside those it has, and reads the new ones back."""
        folder = self._write(name, df, parts)
        folders = [folder]
        if parts:
            fs, path = hadoop_path(self.spark, f"{self.root}/{folder}")
            names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
            # without rows there are no parts, and a plain empty table is kept instead
            folders = ([f"{folder}/{n}" for n in sorted(names)]
                       or [self._write(name, df.drop(parts), None)])
        self.tables.setdefault(name, []).extend(folders)
        return self._read(folders)

    def drop_part(self, name: str, column: str, value: str) -> None:
        """Leaves out the part of a table that was written for this value of the column."""
        self.tables[name] = [folder for folder in self.tables[name]
                             if unquote(folder.split("/")[-1]) != f"{column}={value}"]

    def publish(self, load: str | None = None) -> None:
        """Makes this update the present version; `load` names what was loaded, if anything."""
        loads = self.before.loads + ([load] if load else [])
        folder = f"{self.root}/{VERSIONS}"
        fs, ready = hadoop_path(self.spark, f"{folder}/.{uuid.uuid4().hex}")
        stream = fs.create(ready)
        stream.write(bytearray(json.dumps({"tables": self.tables, "loads": loads}).encode()))
        stream.close()
        _, target = hadoop_path(self.spark, f"{folder}/{self.before.number + 1:012d}.json")
        if fs.exists(target) or not fs.rename(ready, target):
            fs.delete(ready, False)
            raise RuntimeError(f"{self.root} was changed by another update meanwhile")
        self._written = []

    def _write(self, name: str, df: DataFrame, parts: str | None) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        self._written.append(folder)
        _written_here.add(f"{self.root}/{folder}")
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}", partitionBy=parts)
        return folder

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/{f}" for f in folders))
