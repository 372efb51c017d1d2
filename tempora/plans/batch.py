"""Batch jobs: apply the earliest change batch, load fresh histories, number inserts, write snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.ids import dense_ids
from tempora.functions.versions import current_versions, is_current, ts_lit
from tempora.operators.batch import Histories, rejects_of
from tempora.operators.batch_state import apply_batches, begin, decisions, versions
from tempora.operators.snapshots import read_snapshot, write_snapshot
from tempora.schemas import ITEMS, ORDERS, SPECS, USERS
from tempora.session import new_location
from tempora.sources.tables import ShopTables

FEEDS = ("user_changes", "order_changes", "item_changes")


def histories(t: ShopTables) -> Histories:
    return Histories(t.user_versions, t.order_versions, t.item_versions)


def feed_rows(t: ShopTables) -> dict[str, DataFrame]:
    """The three change feeds, one row per change_id (redeliveries are exact copies)."""
    return {spec.name: getattr(t, spec.feed).dropDuplicates(["change_id"]) for spec in SPECS}


def batch_times(t: ShopTables) -> list[dt.datetime]:
    """Distinct batch instants over the three feeds, ascending (a short list: one per batch)."""
    union = None
    for name in FEEDS:
        b = getattr(t, name).select("batch_at").distinct()
        union = b if union is None else union.unionByName(b)
    return [r.batch_at for r in union.distinct().orderBy("batch_at").collect()]


def latest_valid_from(h: Histories) -> dt.datetime | None:
    union = h.users.select("valid_from").unionByName(h.orders.select("valid_from")).unionByName(h.items.select("valid_from"))
    return union.agg(F.max("valid_from").alias("m")).first().m


def _utc(x: dt.datetime) -> dt.datetime:
    return x.replace(tzinfo=dt.timezone.utc) if x.tzinfo is None else x.astimezone(dt.timezone.utc)


def earliest_batch_state(spark: SparkSession, tables_dir: str) -> str:
    """Apply the earliest batch of the feeds and return the state folder holding the result.

    Every call applies the batch anew to the stored tables.
    """
    t = ShopTables(spark, tables_dir)
    times = batch_times(t)
    if not times:
        raise ValueError("the change feeds hold no batch")
    at = _utc(times[0])
    h = histories(t)
    latest = latest_valid_from(h)
    if latest is not None and _utc(latest) > at:
        raise ValueError(f"batch {at.isoformat()} is earlier than the latest valid_from {latest.isoformat()}")
    feeds = {k: v.where(F.col("batch_at") == ts_lit(at)) for k, v in feed_rows(t).items()}
    state = new_location(spark, "apply_batch")
    begin(spark, state, h)
    apply_batches(spark, state, feeds, t.products)
    return state


def distinct_histories(h: Histories) -> Histories:
    """Histories with repeated rows removed (rows equal in id are copies)."""
    return Histories(h.users.dropDuplicates(["id"]), h.orders.dropDuplicates(["id"]), h.items.dropDuplicates(["id"]))


def apply_batch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users history after the earliest change batch (inserts open versions, updates succeed them)."""
    return versions(spark, earliest_batch_state(spark, tables_dir), USERS).select(*USERS.columns)


def apply_batch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders history after the earliest change batch (inserts, updates, soft drops)."""
    return versions(spark, earliest_batch_state(spark, tables_dir), ORDERS).select(*ORDERS.columns)


def apply_batch_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items history after the earliest change batch, with price capture and order cascades."""
    return versions(spark, earliest_batch_state(spark, tables_dir), ITEMS).select(*ITEMS.columns)


def apply_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the earliest batch that the apply refused, each with its first reason."""
    d = decisions(spark, earliest_batch_state(spark, tables_dir))
    return rejects_of(d).select("table_name", "change_id", "entity_id", "op", "reason")


# ---------------------------------------------------------------- id numbering


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive version ids for user inserts, after the largest stored id, by batch, entity, change."""
    t = ShopTables(spark, tables_dir)
    inserts = (
        t.user_changes.where((F.col("op") == "insert") & F.col("entity_id").isNotNull())
        .select("change_id", "batch_at", "entity_id")
        .dropDuplicates(["change_id"])
    )
    start = t.user_versions.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start"))
    return dense_ids(inserts, key="entity_id", groups=["batch_at"], ties=["change_id"], start=start).select(
        "change_id", "entity_id", "id"
    )


# ---------------------------------------------------------------- initial load

LOAD_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _fresh(rows: DataFrame, spec, at: dt.datetime) -> DataFrame:
    numbered = dense_ids(rows, key="entity_id", start=1)
    return numbered.withColumn("valid_from", ts_lit(at)).withColumn("valid_until", F.lit(None).cast("timestamp")).select(
        *spec.columns
    )


def initial_load(spark: SparkSession, tables_dir: str, at: dt.datetime = LOAD_AT, only: tuple[str, ...] = ("users", "orders", "items", "rejects")) -> str:
    """Start fresh histories from each entity's current row, parents first, and write those in ``only`` as one snapshot.

    Orders need a loaded user and items a loaded order and a known product;
    refused rows are kept with their reason.  Prices come from the catalog.
    """
    t = ShopTables(spark, tables_dir)
    users = current_versions(t.user_versions)
    orders = current_versions(t.order_versions)
    items = current_versions(t.item_versions)
    user_keys = users.select(F.col("entity_id").alias("user_id"))
    orders_ok = orders.join(user_keys, "user_id", "left_semi")
    orders_no = orders.join(user_keys, "user_id", "left_anti")
    order_keys = orders_ok.select(F.col("entity_id").alias("order_id"))
    prices = t.products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    items_ok = items.join(order_keys, "order_id", "left_semi").join(prices, "product_id")
    items_no_order = items.join(order_keys, "order_id", "left_anti")
    items_no_product = items.join(order_keys, "order_id", "left_semi").join(prices, "product_id", "left_anti")
    rejects = (
        orders_no.select(F.lit("order_versions").alias("table_name"), "entity_id", F.lit("parent_not_current").alias("reason"))
        .unionByName(items_no_order.select(F.lit("item_versions").alias("table_name"), "entity_id", F.lit("parent_not_current").alias("reason")))
        .unionByName(items_no_product.select(F.lit("item_versions").alias("table_name"), "entity_id", F.lit("unknown_product").alias("reason")))
    )
    loaded = {
        "users": _fresh(users, USERS, at),
        "orders": _fresh(orders_ok, ORDERS, at),
        "items": _fresh(items_ok.withColumn("unit_price", F.col("_price")), ITEMS, at),
        "rejects": rejects,
    }
    return write_snapshot(spark, new_location(spark, "initial_load"), {name: loaded[name] for name in only}, note=at.isoformat())


def initial_load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh users history: each user's current row, ids 1..n by entity_id, valid from the load instant."""
    return read_snapshot(spark, initial_load(spark, tables_dir, only=("users",)), "users")


def initial_load_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh orders history holding the orders whose user was loaded."""
    return read_snapshot(spark, initial_load(spark, tables_dir, only=("orders", "rejects")), "orders")


def initial_load_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh order items history, priced from the catalog, holding the items of loaded orders."""
    return read_snapshot(spark, initial_load(spark, tables_dir, only=("items", "rejects")), "items")


# ---------------------------------------------------------------- snapshot write


def snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three histories (one row per id) as one snapshot and describe what was written."""
    t = ShopTables(spark, tables_dir)
    location = write_snapshot(
        spark,
        new_location(spark, "snapshot"),
        {name: getattr(t, name).dropDuplicates(["id"]) for name in ("user_versions", "order_versions", "item_versions")},
    )
    parts = []
    for name in ("user_versions", "order_versions", "item_versions"):
        parts.append(
            read_snapshot(spark, location, name).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_written"),
                F.count(F.when(is_current(), 1)).alias("current_rows"),
                F.max("id").alias("max_id"),
                F.max("valid_from").alias("max_valid_from"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ASSIGN_IDS_SQL = """
with i as (select distinct change_id, batch_at, entity_id from user_changes where op = 'insert' and entity_id is not null),
s as (select coalesce(max(id), 0) as m from user_versions)
select change_id, entity_id, s.m + row_number() over (order by batch_at, entity_id, change_id) as id from i, s
"""

_CUR = (
    "(select * from (select distinct * from {t}) where valid_until is null "
    "qualify row_number() over (partition by entity_id order by id desc) = 1)"
)
INITIAL_LOAD_USERS_SQL = f"""
select row_number() over (order by entity_id) as id, entity_id, first_name, last_name, email, telephone, age, gender, city,
  registration_date, timestamptz '2025-01-01 00:00:00+00' as valid_from, null::timestamptz as valid_until
from {_CUR.format(t='user_versions')}
"""
INITIAL_LOAD_ORDERS_SQL = f"""
select row_number() over (order by entity_id) as id, entity_id, user_id, order_date, status, payment_method, shipping_city,
  timestamptz '2025-01-01 00:00:00+00' as valid_from, null::timestamptz as valid_until
from {_CUR.format(t='order_versions')} o where user_id in (select entity_id from {_CUR.format(t='user_versions')})
"""
INITIAL_LOAD_ITEMS_SQL = f"""
with o as (select entity_id from {_CUR.format(t='order_versions')} where user_id in (select entity_id from {_CUR.format(t='user_versions')}))
select row_number() over (order by i.entity_id) as id, i.entity_id, i.order_id, i.product_id, i.quantity, p.price as unit_price,
  timestamptz '2025-01-01 00:00:00+00' as valid_from, null::timestamptz as valid_until
from {_CUR.format(t='item_versions')} i join products p on p.id = i.product_id where i.order_id in (select entity_id from o)
"""
SNAPSHOT_WRITE_SQL = " union all ".join(
    f"""select '{t}' as table_name, count(*) as rows_written, count(*) filter (where valid_until is null) as current_rows,
        max(id) as max_id, max(valid_from) as max_valid_from from (select distinct * from {t})"""
    for t in ("user_versions", "order_versions", "item_versions")
)
