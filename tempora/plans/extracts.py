"""Histories from full extracts, for sources that deliver no change feed.

Each extract is compared with the versions that the load before left open.  What differs closes versions and opens new
ones.  So a load reads one extract and the open versions, never the closed ones, and shuffles each once.

A state folder holds ``versions/<table>/load=<load>``, split by ``kind``: ``closed`` versions, and ``kept`` and ``new``
ones that stay open.  A load counts once its marker in ``loads`` exists; the marker holds each table's next free id.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.ids import dense_ids
from tempora.functions.versions import ts_lit
from tempora.operators.snapshots import list_children, read_text, write_text
from tempora.schemas import SCHEMAS
from tempora.session import use_utc

_VERSION = ("id", "entity_id", "valid_from", "valid_until")
_PARTS = [T.StructField("load", T.StringType()), T.StructField("kind", T.StringType())]


def _loads(spark: SparkSession, state: str) -> list[str]:
    """Finished loads in order; each name begins with the instant of its extracts."""
    return [name for name in list_children(spark, f"{state}/loads") if not name.startswith(".")]


def _stored(spark: SparkSession, state: str, table: str, load: str, *kinds: str) -> DataFrame:
    rows = spark.read.schema(T.StructType([*SCHEMAS[table].fields, *_PARTS])).parquet(f"{state}/versions/{table}")
    return rows.where((F.col("load") == load) & F.col("kind").isin(*kinds)).drop("load", "kind")


def history(spark: SparkSession, state: str, table: str) -> DataFrame:
    """The history of a table after all finished loads, in the layout of its stored history."""
    done = _loads(spark, state)
    rows = spark.read.schema(T.StructType([*SCHEMAS[table].fields, *_PARTS])).parquet(f"{state}/versions/{table}")
    closed = F.col("load").isin(done) & (F.col("kind") == "closed")
    still_open = (F.col("load") == done[-1]) & F.col("kind").isin("kept", "new")
    return rows.where(closed | still_open).drop("load", "kind")


def load_extracts(spark: SparkSession, state: str, at: dt.datetime, extracts: dict[str, DataFrame]) -> None:
    """Load full extracts taken at the UTC instant ``at``, by the name of the history they belong to.

    An extract has the columns of that history but ``id``, ``valid_from`` and ``valid_until``.  A version opens when its
    entity is new, back or changed, and closes when the entity is changed or missing.  Missing values are equal to each
    other.  Repeated rows count once; of different rows of one entity, the greatest counts; rows without ``entity_id`` take
    no part.  Extracts already loaded change nothing, and older ones than the last are refused.
    """
    use_utc(spark)
    key = at.strftime("%Y%m%dT%H%M%S%f")
    done = _loads(spark, state)
    if any(name.startswith(key) for name in done):
        return
    if done and key < done[-1]:
        raise ValueError(f"extracts of {at} are older than the last ones loaded")
    load = f"{key}-{uuid.uuid4().hex}"  # what an unfinished load left is never read
    free = json.loads(read_text(spark, f"{state}/loads/{done[-1]}")) if done else {}

    def compare(item: tuple[str, DataFrame]) -> int:
        table, extract = item
        before = _stored(spark, state, table, done[-1], "kept", "new") if done else spark.createDataFrame([], SCHEMAS[table])
        return _compare(before, extract, at, SCHEMAS[table].fieldNames(), f"{state}/versions/{table}/load={load}", free.get(table, 1))

    with ThreadPoolExecutor(max_workers=len(extracts)) as pool:
        free = dict(zip(extracts, pool.map(compare, extracts.items())))
    write_text(spark, f"{state}/loads/{load}", json.dumps(free))


def _compare(before: DataFrame, extract: DataFrame, at: dt.datetime, columns: list[str], place: str, free: int) -> int:
    """Store what a load keeps, closes and opens; returns the next free id."""
    attrs = [c for c in columns if c not in _VERSION]
    old = before.select("entity_id", "id", "valid_from", F.struct(*attrs).alias("_old"))
    new = extract.where("entity_id is not null").groupBy("entity_id").agg(F.max(F.struct(*attrs)).alias("_new"))
    same = F.col("_old").eqNullSafe(F.col("_new"))
    now, never = ts_lit(at), F.lit(None).cast("timestamp")

    def step(when: Column, kind: str, id: Column, values: str, start: Column, end: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), id.alias("id"), F.col(values).alias("_v"), start.alias("valid_from"), end.alias("valid_until")))

    steps = F.array(
        step(same, "kept", F.col("id"), "_old", F.col("valid_from"), never),
        step(~same & F.col("_old").isNotNull(), "closed", F.col("id"), "_old", F.col("valid_from"), now),
        step(~same & F.col("_new").isNotNull(), "opened", F.lit(None).cast("bigint"), "_new", now, never),
    )
    rows = old.join(new, "entity_id", "full").select("entity_id", F.explode(F.array_compact(steps)).alias("_s")).select("entity_id", "_s.*")
    values = [F.col(c) if c in _VERSION else F.col(f"_v.{c}") for c in columns]
    rows.select(*values, "kind").write.partitionBy("kind").parquet(place)

    schema = T.StructType([*before.schema.fields, _PARTS[1]])
    opened = before.sparkSession.read.schema(schema).parquet(place).where("kind = 'opened'").drop("kind", "id")
    dense_ids(opened, key="entity_id", start=free).select(*columns).write.parquet(f"{place}/kind=new")
    return free + opened.count()
