"""Consistent multi-table snapshots on any Hadoop-compatible file system.

A snapshot is a folder holding one Parquet dataset per table.  Tables are
written concurrently (one Spark job each) and the snapshot counts only once a
``_COMMITTED`` marker exists, written after every table succeeded.  Readers
look only at committed snapshots, so an interrupted write leaves the previous
snapshot as the latest.  A location that already holds a committed snapshot is
never written again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_committed(spark: SparkSession, location: str) -> bool:
    return exists(spark, f"{location}/{MARKER}")


def latest_committed(spark: SparkSession, folder: str) -> str | None:
    """The committed snapshot below ``folder`` whose name sorts last, if there is one."""
    done = [name for name in list_children(spark, folder) if is_committed(spark, f"{folder}/{name}")]
    return f"{folder}/{done[-1]}" if done else None


def write_tables(spark: SparkSession, location: str, tables: dict[str, DataFrame]) -> None:
    """Write tables below an uncommitted ``location``, concurrently (one Spark job per table)."""
    if is_committed(spark, location):
        raise FileExistsError(f"snapshot {location} is already committed")

    def write(item):
        name, df = item
        df.write.mode("overwrite").parquet(f"{location}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(write, tables.items()))


def commit(spark: SparkSession, location: str, note: str = "") -> str:
    """Mark the snapshot at ``location`` complete; readers see it from now on."""
    write_text(spark, f"{location}/{MARKER}", note or "committed")
    return location


def write_snapshot(spark: SparkSession, location: str, tables: dict[str, DataFrame], note: str = "") -> str:
    """Write every table below ``location`` and mark the snapshot complete."""
    write_tables(spark, location, tables)
    return commit(spark, location, note)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table of a snapshot that may still be in progress (used while building it)."""
    return spark.read.parquet(f"{location}/{name}")


def read_snapshot(spark: SparkSession, location: str, name: str) -> DataFrame:
    if not is_committed(spark, location):
        raise FileNotFoundError(f"no committed snapshot at {location}")
    return spark.read.parquet(f"{location}/{name}")
