"""Histories kept as a base and, for each applied batch, the versions that it opened and closed.

A state folder holds ``base`` (a snapshot of the three histories, written once), ``segments`` (what batches changed) and
``commits``, one empty marker for each applied batch.  The histories after any batch are the base with the segments up to
it, so each batch leaves a complete state behind and costs no more space than it has changes.

Many batches are decided in one pass and committed one by one, in order.  A run that stops keeps what is committed, and
the next one goes on after it.  Changes that arrive late start a new *generation* at their batch: its markers stand in for
those of earlier generations from that batch on, and nothing is overwritten.

Only entities that the changes touch, and their parents, are taken from the histories.  The rest is never moved.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.versions import is_current
from tempora.operators.batch import DECISION_COLUMNS, Histories
from tempora.operators.replay import replay
from tempora.operators.snapshots import is_committed, list_children, read_snapshot, write_snapshot, write_text
from tempora.schemas import ITEM_VERSIONS, ORDER_VERSIONS, SPECS, USER_VERSIONS, TableSpec
from tempora.session import cut

#: Batches that are decided in one pass; a stop loses at most the work on them.
AT_ONCE = 100
#: Up to this number of changes, the keys they touch are sent to every task; more are joined by Spark's own choice.
FEW_KEYS = 500_000

_FIELDS = {f.name: f for schema in (USER_VERSIONS, ORDER_VERSIONS, ITEM_VERSIONS) for f in schema.fields}
_TIMES = {"batch_at": T.TimestampType(), "received_at": T.TimestampType(), "change_id": T.LongType()}
_DECISIONS = T.StructType([_FIELDS.get(c) or T.StructField(c, _TIMES.get(c, T.StringType())) for c in DECISION_COLUMNS])
_CLOSED = T.StructType([T.StructField("id", T.LongType()), T.StructField("_closed", T.TimestampType())])
_BATCH = T.StructField("batch", T.StringType())


class Commit(NamedTuple):
    """An applied batch and the segment that holds its changes."""

    generation: int
    batch: str
    segment: str


def batch_key(at: str = "batch_at") -> Column:
    """A batch's instant as text that sorts by time and can be part of a file name."""
    return F.date_format(at, "yyyyMMdd'T'HHmmssSSSSSS")


def begin(spark: SparkSession, state: str, histories: Histories) -> None:
    """Store the histories that the first batch meets, one row for each id; does nothing if they are stored."""
    if not is_committed(spark, f"{state}/base"):
        tables = one_per_id([getattr(histories, spec.name) for spec in SPECS])
        write_snapshot(spark, f"{state}/base", {spec.name: table for spec, table in zip(SPECS, tables)})


def one_per_id(tables: list[DataFrame]) -> list[DataFrame]:
    """Histories without repeated rows.

    Ids alone are shuffled to find those that repeat.  Whole rows are moved only for these, which usually are few.
    """
    repeated = cut_all([v.groupBy("id").count().where("count > 1").select(F.col("id").alias("_id")) for v in tables])
    same = F.col("id").eqNullSafe(F.col("_id"))
    return [v.join(ids, same, "left_anti").union(v.join(ids, same, "left_semi").dropDuplicates(["id"])) for v, ids in zip(tables, repeated)]


def commits(spark: SparkSession, state: str, generation: int | None = None) -> list[Commit]:
    """The applied batches in order, or those that counted when ``generation`` was the last one."""
    found = [Commit(int(g), batch, segment) for g, batch, segment in (name.split(".") for name in list_children(spark, f"{state}/commits") if not name.endswith("crc"))]
    found = [c for c in found if generation is None or c.generation <= generation]
    starts = [c for c in found if c.segment == "start"]
    void = lambda c: any(s.generation > c.generation and s.batch <= c.batch for s in starts)
    return sorted((c for c in found if c.segment != "start" and not void(c)), key=lambda c: c.batch)


def _mark(spark: SparkSession, state: str, commit: Commit) -> None:
    write_text(spark, f"{state}/commits/{commit.generation:08d}.{commit.batch}.{commit.segment}", "")


def _changes(spark: SparkSession, state: str, done: list[Commit], table: str, schema: T.StructType) -> DataFrame:
    """What the given batches have in ``table`` of their segments."""
    out = spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))
    for segment in dict.fromkeys(c.segment for c in done):
        rows = spark.read.schema(T.StructType([*schema.fields, _BATCH])).parquet(f"{state}/segments/{segment}/{table}")
        out = out.unionByName(rows.where(F.col("batch").isin([c.batch for c in done if c.segment == segment])).drop("batch"))
    return out


def versions(spark: SparkSession, state: str, spec: TableSpec, before: str | None = None, generation: int | None = None) -> DataFrame:
    """A history after all applied batches, or after those ``before`` a batch.

    Besides its own columns: ``_born`` and ``_closed``, the batches that opened and closed a version (NULL if none did),
    and ``_was_current``, whether it was current before the first batch.
    """
    done = [c for c in commits(spark, state, generation) if before is None or c.batch < before]
    base = read_snapshot(spark, f"{state}/base", spec.name).withColumns({"_born": F.lit(None).cast("timestamp"), "_was_current": is_current()})
    schema = T.StructType([*(_FIELDS[c] for c in spec.columns), T.StructField("_born", T.TimestampType())])
    opened = _changes(spark, state, done, spec.name, schema).withColumn("_was_current", F.lit(False))
    closed = _changes(spark, state, done, f"{spec.name}_closed", _CLOSED)
    rows = base.unionByName(opened).join(closed, "id", "left").withColumn("valid_until", F.coalesce("valid_until", "_closed"))
    return rows.select(*spec.columns, "_born", "_closed", "_was_current")


def decisions(spark: SparkSession, state: str, generation: int | None = None) -> DataFrame:
    """Every applied change, with the ``reason`` if it was refused."""
    return _changes(spark, state, commits(spark, state, generation), "decisions", _DECISIONS)


def histories(spark: SparkSession, state: str, before: str | None = None) -> Histories:
    return Histories(*(versions(spark, state, spec, before).select(*spec.columns) for spec in SPECS))


def touched(h: Histories, feeds: dict[str, DataFrame]) -> Histories:
    """The versions that changes can close, carry forward or depend on."""
    users, orders, items = (feeds[spec.name] for spec in SPECS)
    inserted = F.col("op") == "insert"

    few = sum(feed.count() for feed in feeds.values()) <= FEW_KEYS

    def keys(*parts: DataFrame) -> DataFrame:
        found = parts[0]
        for part in parts[1:]:
            found = found.union(part)
        found = found.toDF("entity_id").where("entity_id is not null").distinct()
        return F.broadcast(found) if few else found

    own = h.items.join(keys(items.select("entity_id")).withColumn("_own", F.lit(True)), "entity_id", "left")
    dropped = keys(orders.where("op = 'drop'").select("entity_id")).withColumnsRenamed({"entity_id": "order_id"}).withColumn("_dropped", F.lit(True))
    return Histories(*cut_all([
        h.users.join(keys(users.select("entity_id"), orders.where(inserted).select("user_id")), "entity_id", "left_semi"),
        h.orders.join(keys(orders.select("entity_id"), items.where(inserted).select("order_id")), "entity_id", "left_semi"),
        own.join(F.broadcast(dropped) if few else dropped, "order_id", "left").where("_own or _dropped").select(*h.items.columns),
    ]))


def cut_all(tables: list[DataFrame]) -> list[DataFrame]:
    """Store small tables side by side."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return list(pool.map(cut, tables))


def apply_batches(spark: SparkSession, state: str, feeds: dict[str, DataFrame], products: DataFrame, generation: int = 0, at_once: int = AT_ONCE) -> None:
    """Apply the batches in ``feeds`` in order and commit each; those that this generation has applied are passed over.

    ``feeds`` hold one row for each change, and all changes of every batch from their first one on.
    """
    times = None
    for feed in feeds.values():
        part = feed.select(batch_key().alias("batch"))
        times = part if times is None else times.union(part)
    times = sorted(r.batch for r in times.distinct().collect())  # one for each batch
    if not times:
        return
    own = [name for name in list_children(spark, f"{state}/commits") if name.startswith(f"{generation:08d}.")]
    if not own:
        _mark(spark, state, Commit(generation, times[0], "start"))
    done = {c.batch for c in commits(spark, state) if c.generation == generation}
    times = [t for t in times if t not in done]
    for i in range(0, len(times), at_once):
        group = times[i : i + at_once]
        due = dict(zip(feeds, cut_all([feed.where(batch_key().between(group[0], group[-1])) for feed in feeds.values()])))
        before = histories(spark, state, group[0])
        out = replay(touched(before, due), due, products, before)
        segment = uuid.uuid4().hex
        _write_segment(f"{state}/segments/{segment}", out)
        for batch in group:
            _mark(spark, state, Commit(generation, batch, segment))


def _write_segment(folder: str, out) -> None:
    """Store what batches opened, closed and decided, by batch; large batches are split over several files."""
    tables = {"decisions": (out.decisions, "batch_at")}
    for spec in SPECS:
        rows = getattr(out, spec.name)
        tables[spec.name] = (rows.where("_born is not null").withColumn("valid_until", F.lit(None).cast("timestamp")).select(*spec.columns, "_born"), "_born")
        tables[f"{spec.name}_closed"] = (rows.where("_closed is not null").select("id", "_closed"), "_closed")

    def write(item):
        name, (rows, at) = item
        rows.withColumn("batch", batch_key(at)).hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables.items()))
