"""Read the stored histories, change feeds, catalog and catalog responses with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.schemas import SCHEMAS
from tempora.session import use_small_tasks, use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema so column types never drift."""
    use_utc(spark)
    use_small_tasks(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class ShopTables:
    """Lazily read tables of one folder: ``ShopTables(spark, d).order_versions``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a file stream with its declared schema.

    A table stored as a folder is streamed as new files land in it; a table
    stored as a single file is streamed through its folder, filtered to that
    file name.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
