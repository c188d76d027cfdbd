"""Stored tables: Parquet exports, and stores whose batches rewrite only what they touch.

A store is a folder of versions ``v000001``, ``v000002``, ...  Its tables are split into
parts by a hash of their key.  A version holds the parts that its batch changed and a
manifest, which says for every part which version wrote it last.  So a batch of few keys
writes few parts, and a table is never overwritten while it is read.  A version counts only
once its ``_COMMITTED`` marker exists, which is created after everything else: a job that
dies on the way leaves an uncommitted folder that readers skip and the next writer replaces.

Listing a folder goes through the Hadoop file system on the driver, as
Spark's own file index does; only names pass through it, never rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_RE = re.compile(r"^v(\d{6,})$")
COMMIT_MARKER = "_COMMITTED"
MANIFEST = "manifest"
PART = "part_no"
PARTS = 64


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def latest_version(spark: SparkSession, store: str) -> int:
    """Number of the newest committed version, 0 when there is none."""
    best = 0
    for name in child_names(spark, store):
        m = VERSION_RE.match(name)
        if m and int(m.group(1)) > best and exists(spark, f"{store}/{name}/{COMMIT_MARKER}"):
            best = int(m.group(1))
    return best


class Store:
    """The newest version of a store, and the way to write the next one.

    ``tables`` gives the key column and the schema of each table.  ``parts`` counts only
    for a new store.  Choose it so that one part suits one task.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, tuple[str, str]], parts: int = PARTS):
        self.spark, self.folder, self.tables = spark, folder.rstrip("/"), tables
        self.version = latest_version(spark, folder)
        self.parts, self.written = parts, {}
        if self.version:
            for r in spark.read.parquet(f"{self._path(self.version)}/{MANIFEST}").collect():  # one row a part
                self.parts = r.parts
                self.written[r.table, r.part] = r.version

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"

    def part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def parts_of(self, keys: DataFrame) -> list[int]:
        """The parts that the first column of ``keys`` falls into."""
        return sorted(r[0] for r in keys.select(self.part(keys.columns[0])).distinct().collect())

    def read(self, table: str, parts: Sequence[int] | None = None) -> DataFrame:
        """A whole table, or only some parts of it; empty if nothing was written."""
        paths = [
            f"{self._path(v)}/{t}/{PART}={p}" for (t, p), v in sorted(self.written.items()) if t == table and (parts is None or p in parts)
        ]
        schema = self.tables[table][1]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, changed: dict[str, tuple[DataFrame, Sequence[int]]]) -> int:
        """Write the next version: for each changed table all rows of the parts given with it."""
        version = self.version + 1
        written = dict(self.written)
        for table, (rows, parts) in changed.items():
            target = f"{self._path(version)}/{table}"
            rows = rows.withColumn(PART, self.part(self.tables[table][0])).hint("rebalance", PART)
            rows.write.mode("overwrite").partitionBy(PART).parquet(target)
            there = set(child_names(self.spark, target))
            for p in parts:
                written.pop((table, p), None)
                if f"{PART}={p}" in there:
                    written[table, p] = version
        rows = [(t, p, v, self.parts) for (t, p), v in written.items()]
        manifest = self.spark.createDataFrame(rows, "table string, part int, version int, parts int")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self._path(version)}/{MANIFEST}")
        _touch(self.spark, f"{self._path(version)}/{COMMIT_MARKER}")
        self.version, self.written = version, written
        return version


def export_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``{folder}/{name}`` (replacing it) and count rows read back.

    Returns one row per table: table_name, n_rows.  The counts come from the
    written files, so they confirm what a later reader will see.
    """
    out = None
    for name, df in tables.items():
        target = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        counted = (
            df.sparkSession.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "n_rows")
        )
        out = counted if out is None else out.unionByName(counted)
    return out
