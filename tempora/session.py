"""Session settings and the shared work folder used for snapshots and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Bytes that one task reads from a shuffle or from files.  Ids and instants are packed so well there that a task's hash
#: tables take thirty times as much, 2 GB for Spark's usual 64 MB.
TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def use_utc(spark: SparkSession) -> None:
    """All validity instants are UTC; month and day arithmetic must be too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_tasks(spark: SparkSession) -> None:
    """Keep the memory of a task bounded however large the tables are; sizes that the session sets itself stay."""
    for key, size in TASK_BYTES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)


def workspace(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Snapshots, stream progress and lineage cuts live below it.  When the
    setting is absent on a local master (tests, notebooks) a private folder is
    created and registered; on a cluster the setting is required, since a
    machine-local folder would not be visible to other executors.
    """
    folder = spark.conf.get(_CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a shared folder; tempora keeps snapshots and stream progress there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tempora-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` below the workspace."""
    return f"{workspace(spark)}/tempora/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so lost executors cost no recomputation."""
    folder = new_location(df.sparkSession, job)
    # Shuffle files go when the job that wrote them ends.
    df.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    df.write.parquet(folder)
    out = df.sparkSession.read.schema(df.schema).parquet(folder)
    out._stored_in = folder
    return out


def discard(*tables: DataFrame) -> None:
    """Delete tables made by :func:`stored` that nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table._stored_in)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it with a one-step lineage.

    Small results become few files, so later steps run few tasks, and their known size lets Spark broadcast them.
    """
    folder = new_location(df.sparkSession, "cut")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
