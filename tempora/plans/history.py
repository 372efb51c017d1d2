"""Current, latest and point-in-time views of the histories, plus per-entity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.ids import next_ids as next_free_ids
from tempora.functions.versions import (
    by_entity,
    current_versions,
    highest_id,
    is_current,
    iso_instant,
    ts_lit,
    valid_at,
)
from tempora.schemas import ITEM_VERSIONS, ORDER_VERSIONS, USER_VERSIONS
from tempora.sources.tables import ShopTables

HISTORIES = ("user_versions", "order_versions", "item_versions")

# SQL pieces shared by the DuckDB statements below (tables registered under their own names).
_CURRENT = (
    "(select * from (select distinct * from {t}) where valid_until is null "
    "qualify row_number() over (partition by entity_id order by id desc) = 1)"
)


def _each_history(t: ShopTables, build) -> DataFrame:
    parts = [build(getattr(t, name)).withColumn("table_name", F.lit(name)) for name in HISTORIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- current views


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every user entity (highest id among its current rows)."""
    return current_versions(ShopTables(spark, tables_dir).user_versions).select(*USER_VERSIONS.fieldNames())


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order that was not dropped; cancelled orders stay."""
    return current_versions(ShopTables(spark, tables_dir).order_versions).select(*ORDER_VERSIONS.fieldNames())


def current_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order item that was not dropped."""
    return current_versions(ShopTables(spark, tables_dir).item_versions).select(*ITEM_VERSIONS.fieldNames())


CURRENT_USERS_SQL = "select * from " + _CURRENT.format(t="user_versions")
CURRENT_ORDERS_SQL = "select * from " + _CURRENT.format(t="order_versions")
CURRENT_ITEMS_SQL = "select * from " + _CURRENT.format(t="item_versions")


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last version of every entity, current or closed, with its number of versions."""

    def build(v: DataFrame) -> DataFrame:
        return (
            by_entity(v)
            .groupBy("entity_id")
            .agg(
                F.max(F.struct("id", "valid_from", "valid_until")).alias("last"),
                F.count(F.lit(1)).alias("versions"),
            )
            .select(
                "entity_id",
                "last.id",
                "last.valid_from",
                "last.valid_until",
                F.col("last.valid_until").isNull().alias("is_current"),
                "versions",
            )
        )

    return _each_history(ShopTables(spark, tables_dir), build).select(
        "table_name", "entity_id", "id", "valid_from", "valid_until", "is_current", "versions"
    )


LATEST_VERSIONS_SQL = " union all ".join(
    f"""select '{t}' as table_name, entity_id, id, valid_from, valid_until, valid_until is null as is_current,
        count(*) over (partition by entity_id) as versions
        from (select distinct * from {t})
        qualify row_number() over (partition by entity_id order by id desc) = 1"""
    for t in HISTORIES
)


def dropped_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and items with versions but no current one, with the time of the drop."""
    t = ShopTables(spark, tables_dir)

    def last_of(v: DataFrame, extra: list[str]) -> DataFrame:
        return (
            by_entity(v)
            .groupBy("entity_id")
            .agg(
                F.max(is_current().cast("int")).alias("_live"),
                F.max(F.struct("id", "valid_until", *extra)).alias("last"),
            )
            .where("_live = 0")
            .select("entity_id", F.col("last.id").alias("last_id"), F.col("last.valid_until").alias("dropped_at"), *[F.col(f"last.{c}").alias(c) for c in extra])
        )

    orders = last_of(t.order_versions, [])
    items = last_of(t.item_versions, ["order_id"])
    dropped_orders = orders.select(F.col("entity_id").alias("order_id"), F.lit(True).alias("order_dropped"))
    items = (
        items.join(dropped_orders, "order_id", "left")
        .withColumn("order_dropped", F.coalesce("order_dropped", F.lit(False)))
        .withColumn("table_name", F.lit("item_versions"))
    )
    orders = orders.withColumn("order_dropped", F.lit(None).cast("boolean")).withColumn("table_name", F.lit("order_versions"))
    cols = ["table_name", "entity_id", "last_id", "dropped_at", "order_dropped"]
    return orders.select(cols).unionByName(items.select(cols))


DROPPED_ENTITIES_SQL = """
with o as (select distinct * from order_versions), i as (select distinct * from item_versions),
dropped_o as (select entity_id from o group by entity_id having count(valid_until is null or null) = 0),
last_o as (select entity_id, id, valid_until from o qualify row_number() over (partition by entity_id order by id desc) = 1),
last_i as (select entity_id, id, valid_until, order_id from i qualify row_number() over (partition by entity_id order by id desc) = 1),
dropped_i as (select entity_id from i group by entity_id having count(valid_until is null or null) = 0)
select 'order_versions' as table_name, l.entity_id, l.id as last_id, l.valid_until as dropped_at, null::boolean as order_dropped
from last_o l join dropped_o d using (entity_id)
union all
select 'item_versions', l.entity_id, l.id, l.valid_until, l.order_id in (select entity_id from dropped_o)
from last_i l join dropped_i d using (entity_id)
"""

# ---------------------------------------------------------------- point in time

USERS_AS_OF_TS = "2024-09-01T00:00:00+00:00"
ORDERS_AS_OF_TS = "2024-11-15T12:00:00+00:00"


def users_as_of(spark: SparkSession, tables_dir: str, ts: str = USERS_AS_OF_TS) -> DataFrame:
    """The users table as it stood at ``ts``: every version valid then (half-open validity)."""
    v = ShopTables(spark, tables_dir).user_versions
    return v.where(valid_at(ts_lit(ts))).dropDuplicates(["id"])


def snapshot_as_of(spark: SparkSession, tables_dir: str, ts: str = ORDERS_AS_OF_TS) -> DataFrame:
    """The orders table as it stood at ``ts``."""
    v = ShopTables(spark, tables_dir).order_versions
    return v.where(valid_at(ts_lit(ts))).dropDuplicates(["id"])


USERS_AS_OF_SQL = f"""select distinct * from user_versions
where valid_from <= timestamptz '{USERS_AS_OF_TS}' and (valid_until is null or timestamptz '{USERS_AS_OF_TS}' < valid_until)"""
SNAPSHOT_AS_OF_SQL = f"""select distinct * from order_versions
where valid_from <= timestamptz '{ORDERS_AS_OF_TS}' and (valid_until is null or timestamptz '{ORDERS_AS_OF_TS}' < valid_until)"""


def orders_user_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the user version valid when the order was first recorded (point-in-time join)."""
    t = ShopTables(spark, tables_dir)
    first = (
        by_entity(t.order_versions)
        .groupBy("entity_id")
        .agg(F.min(F.struct("id", "valid_from", "user_id")).alias("f"))
        .select(F.col("entity_id").alias("order_id"), F.col("f.valid_from").alias("placed_at"), F.col("f.user_id").alias("user_id"))
    )
    users = t.user_versions.select(
        F.col("entity_id").alias("u_entity"),
        F.col("id").alias("user_version_id"),
        F.col("city").alias("user_city"),
        F.col("email").alias("user_email"),
        "valid_from",
        "valid_until",
    )
    matched = first.join(
        users,
        (F.col("u_entity") == F.col("user_id")) & valid_at(F.col("placed_at")),
        "left",
    )
    return highest_id(matched, "order_id", "user_version_id").select(
        "order_id", "placed_at", "user_id", "user_version_id", "user_city", "user_email"
    )


ORDERS_USER_AS_OF_SQL = """
with o as (select distinct * from order_versions), u as (select distinct * from user_versions),
f as (select entity_id as order_id, valid_from as placed_at, user_id from o
      qualify row_number() over (partition by entity_id order by id) = 1)
select f.order_id, f.placed_at, f.user_id, u.id as user_version_id, u.city as user_city, u.email as user_email
from f left join u on u.entity_id = f.user_id and u.valid_from <= f.placed_at
     and (u.valid_until is null or f.placed_at < u.valid_until)
qualify row_number() over (partition by f.order_id order by u.id desc nulls last) = 1
"""

DIFF_T1 = "2024-10-01T00:00:00+00:00"
DIFF_T2 = "2024-12-01T00:00:00+00:00"


def snapshot_diff(spark: SparkSession, tables_dir: str, t1: str = DIFF_T1, t2: str = DIFF_T2) -> DataFrame:
    """Orders added, removed or changed between two instants."""
    v = ShopTables(spark, tables_dir).order_versions.select("id", "entity_id", "status", "valid_from", "valid_until")

    def at(ts: str, suffix: str) -> DataFrame:
        return highest_id(v.where(valid_at(ts_lit(ts)))).select(
            "entity_id", F.col("id").alias(f"id_{suffix}"), F.col("status").alias(f"status_{suffix}")
        )

    both = at(t1, "before").join(at(t2, "after"), "entity_id", "full")
    change = (
        F.when(F.col("id_before").isNull(), "added")
        .when(F.col("id_after").isNull(), "removed")
        .when(F.col("id_before") != F.col("id_after"), "changed")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("entity_id", "change", "id_before", "id_after", "status_before", "status_after")
    )


SNAPSHOT_DIFF_SQL = f"""
with o as (select distinct * from order_versions),
a as (select entity_id, id, status from o where valid_from <= timestamptz '{DIFF_T1}' and (valid_until is null or timestamptz '{DIFF_T1}' < valid_until)
      qualify row_number() over (partition by entity_id order by id desc) = 1),
b as (select entity_id, id, status from o where valid_from <= timestamptz '{DIFF_T2}' and (valid_until is null or timestamptz '{DIFF_T2}' < valid_until)
      qualify row_number() over (partition by entity_id order by id desc) = 1)
select coalesce(a.entity_id, b.entity_id) as entity_id,
  case when a.id is null then 'added' when b.id is null then 'removed' else 'changed' end as change,
  a.id as id_before, b.id as id_after, a.status as status_before, b.status as status_after
from a full join b on a.entity_id = b.entity_id
where a.id is null or b.id is null or a.id <> b.id
"""


def version_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity instants of every version as ISO 8601 text with a +00:00 offset."""

    def build(v: DataFrame) -> DataFrame:
        return v.select("id", "valid_from", "valid_until").dropDuplicates(["id"]).select(
            "id",
            iso_instant("valid_from").alias("valid_from_text"),
            iso_instant("valid_until").alias("valid_until_text"),
        )

    return _each_history(ShopTables(spark, tables_dir), build).select("table_name", "id", "valid_from_text", "valid_until_text")


VERSION_TIMESTAMP_SQL = " union all ".join(
    f"""select distinct '{t}' as table_name, id, strftime(valid_from, '%Y-%m-%dT%H:%M:%S+00:00') as valid_from_text,
        strftime(valid_until, '%Y-%m-%dT%H:%M:%S+00:00') as valid_until_text from {t}"""
    for t in HISTORIES
)

# ---------------------------------------------------------------- counts


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: total and current versions of users, orders and order items."""
    t = ShopTables(spark, tables_dir)
    out = None
    for name, prefix in (("user_versions", "users"), ("order_versions", "orders"), ("item_versions", "order_items")):
        one = (
            getattr(t, name)
            .select("id", "valid_until")
            .dropDuplicates(["id"])
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_total"),
                F.count(F.when(is_current(), 1)).alias(f"{prefix}_current"),
            )
        )
        out = one if out is None else out.crossJoin(one)
    return out


STATE_SUMMARY_SQL = """
select (select count(distinct id) from user_versions) as users_total,
       (select count(distinct id) from user_versions where valid_until is null) as users_current,
       (select count(distinct id) from order_versions) as orders_total,
       (select count(distinct id) from order_versions where valid_until is null) as orders_current,
       (select count(distinct id) from item_versions) as order_items_total,
       (select count(distinct id) from item_versions where valid_until is null) as order_items_current
"""


def version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions and current versions of each entity in each history."""

    def build(v: DataFrame) -> DataFrame:
        return by_entity(v.select("id", "entity_id", "valid_until")).groupBy("entity_id").agg(
            F.count(F.lit(1)).alias("versions"), F.count(F.when(is_current(), 1)).alias("current_versions")
        )

    return _each_history(ShopTables(spark, tables_dir), build).select("table_name", "entity_id", "versions", "current_versions")


VERSION_COUNTS_SQL = " union all ".join(
    f"""select '{t}' as table_name, entity_id, count(distinct id) as versions,
        count(distinct case when valid_until is null then id end) as current_versions from {t} group by entity_id"""
    for t in HISTORIES
)


def changed_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities with more than one version, with the first and last version's valid_from."""

    def build(v: DataFrame) -> DataFrame:
        return (
            by_entity(v.select("id", "entity_id", "valid_from"))
            .groupBy("entity_id")
            .agg(
                F.count(F.lit(1)).alias("versions"),
                F.min(F.struct("id", "valid_from")).alias("lo"),
                F.max(F.struct("id", "valid_from")).alias("hi"),
            )
            .where("versions > 1")
            .select("entity_id", "versions", F.col("lo.valid_from").alias("first_valid_from"), F.col("hi.valid_from").alias("last_valid_from"))
        )

    return _each_history(ShopTables(spark, tables_dir), build).select(
        "table_name", "entity_id", "versions", "first_valid_from", "last_valid_from"
    )


CHANGED_ENTITIES_SQL = " union all ".join(
    f"""select '{t}' as table_name, entity_id, count(*) as versions, arg_min(valid_from, id) as first_valid_from,
        arg_max(valid_from, id) as last_valid_from from (select distinct * from {t}) group by entity_id having count(*) > 1"""
    for t in HISTORIES
)

ENTITY_HISTORY_K = 5


def entity_history(spark: SparkSession, tables_dir: str, k: int = ENTITY_HISTORY_K) -> DataFrame:
    """Full version history of the ``k`` lowest-keyed users that changed at least once."""
    v = by_entity(ShopTables(spark, tables_dir).user_versions.select("id", "entity_id", "email", "city", "valid_from", "valid_until"))
    chosen = (
        v.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy("entity_id").limit(max(k, 0)).select("entity_id")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("entity_id").orderBy("id")
    return (
        v.join(F.broadcast(chosen), "entity_id", "left_semi")
        .withColumn("version_no", F.row_number().over(w))
        .select("entity_id", "id", "version_no", "email", "city", "valid_from", "valid_until")
        .orderBy("entity_id", "id")
    )


ENTITY_HISTORY_SQL = f"""
with u as (select distinct * from user_versions),
c as (select entity_id from u group by entity_id having count(*) > 1 order by entity_id limit {ENTITY_HISTORY_K})
select entity_id, id, row_number() over (partition by entity_id order by id)::int as version_no, email, city, valid_from, valid_until
from u where entity_id in (select entity_id from c) order by entity_id, id
"""


def next_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next free version id and entity id of each history."""
    return _each_history(ShopTables(spark, tables_dir), next_free_ids).select("table_name", "next_id", "next_entity_id")


NEXT_IDS_SQL = " union all ".join(
    f"select '{t}' as table_name, coalesce(max(id), 0) + 1 as next_id, coalesce(max(entity_id), 0) + 1 as next_entity_id from {t}"
    for t in HISTORIES
)

SAMPLE_N = 1000
SAMPLE_SEED = 7


def sample_exact(spark: SparkSession, tables_dir: str, n: int = SAMPLE_N, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, population) current users, drawn without replacement by a seeded hash order.

    Ranking by ``md5(seed:entity_id)`` gives every entity the same chance, and
    the draw depends only on the seed and the keys, not on partitioning.  Spark
    runs it as a top-k: each task keeps its best ``n`` rows.
    """
    cur = current_versions(ShopTables(spark, tables_dir).user_versions.select("id", "entity_id", "email", "city", "valid_until"))
    draw = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("entity_id").cast("string")))
    return cur.orderBy(draw, "entity_id").limit(max(n, 0)).select("entity_id", "id", "email", "city")


SAMPLE_EXACT_SQL = (
    "select entity_id, id, email, city from "
    + _CURRENT.format(t="user_versions")
    + f" order by md5(concat_ws(':', '{SAMPLE_SEED}', entity_id::varchar)), entity_id limit {SAMPLE_N}"
)
