"""Changes received per hour, feed and operation, counted as a stream over arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators.snapshots import exists, list_children
from tempora.session import new_location, use_utc
from tempora.sources.tables import stream_table

FEEDS = ("user_changes", "order_changes", "item_changes")
LATE_AFTER_HOURS = 4


def change_volume(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Per feed, one-hour arrival window and op as stored: changes, and those whose batch is over four hours older.

    The stream keeps every change_id it has seen in its state, so a copy that
    arrives later is not counted again, and no watermark drops late rows: each
    row is counted in its own arrival hour whenever it comes.  After every
    micro-batch the complete table of counts is written under the epoch
    number; the latest one is the answer.  ``state`` is the folder of an
    earlier run to resume; without it everything is counted anew.
    """
    use_utc(spark)
    state = state or new_location(spark, "change_volume")
    parts = [
        stream_table(spark, tables_dir, f).select(F.lit(f).alias("table_name"), "change_id", "batch_at", "received_at", "op")
        for f in FEEDS
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).dropDuplicates(["table_name", "change_id"])
    hourly = rows.withColumn("w", F.window("received_at", "1 hour"))
    counts = hourly.groupBy("table_name", "w", "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("batch_at") < F.col("w.start") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"), 1)).alias("late_changes"),
    )

    def on_batch(df: DataFrame, epoch: int) -> None:
        target = f"{state}/counts/{epoch:08d}"
        df.select("table_name", F.col("w.start").alias("window_start"), "op", "changes", "late_changes").write.mode(
            "overwrite"
        ).parquet(target)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{state}/progress")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    whole = [name for name in list_children(spark, f"{state}/counts") if exists(spark, f"{state}/counts/{name}/_SUCCESS")]
    if not whole:
        return spark.createDataFrame([], "table_name string, window_start timestamp, op string, changes bigint, late_changes bigint")
    return spark.read.parquet(f"{state}/counts/{whole[-1]}")


CHANGE_VOLUME_SQL = " union all ".join(
    f"""select '{f}' as table_name, time_bucket(interval 1 hour, received_at) as window_start, op, count(*) as changes,
        count(*) filter (where batch_at < time_bucket(interval 1 hour, received_at) - interval 4 hours) as late_changes
        from (select distinct * from {f}) group by all"""
    for f in FEEDS
)
