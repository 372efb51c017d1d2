"""Data-quality checks: each returns the violations, so clean data gives no row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.ids import count_below
from tempora.functions.versions import by_entity, current_versions, is_current, normalized
from tempora.operators.snapshots import read_snapshot, write_snapshot
from tempora.schemas import (
    SPECS,
    CITIES,
    GENDERS,
    ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_METHODS,
    SHIPPING_CITIES,
    USERS,
)
from tempora.session import new_location
from tempora.sources.tables import ShopTables

DATE_FIRST, DATE_LAST = dt.date(2020, 1, 1), dt.date(2025, 1, 1)
FEEDS = ("user_changes", "order_changes", "item_changes")
HISTORIES = ("user_versions", "order_versions", "item_versions")


def _problems(df: DataFrame, checks: list[tuple[str, Column]], keys: list[str], name_col: str, reason_col: str) -> DataFrame:
    """One scan: every row yields the (name, reason) pairs of the checks it fails."""
    found = F.array_compact(
        F.array(*[F.when(cond, F.struct(F.lit(name).alias("n"), reason.alias("r"))) for name, (cond, reason) in checks])
    )
    return df.select(*keys, F.explode(found).alias("_p")).select(*keys, F.col("_p.n").alias(name_col), F.col("_p.r").alias(reason_col))


def _text_rule(c: str, allowed: list[str]):
    return c, (F.col(c).isNull() | ~F.col(c).isin(*allowed), F.when(F.col(c).isNull(), "null").otherwise("not_in_domain"))


def _range_rule(c: str, lo, hi):
    col = F.col(c)
    return c, (col.isNull() | (col < F.lit(lo)) | (col > F.lit(hi)), F.when(col.isNull(), "null").otherwise("out_of_range"))


def _not_null(c: str):
    return c, (F.col(c).isNull(), F.lit("null"))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute value that is missing or outside its allowed list or range."""
    t = ShopTables(spark, tables_dir)
    rules = {
        "user_versions": [
            _not_null("first_name"),
            _not_null("last_name"),
            _not_null("email"),
            _not_null("telephone"),
            _text_rule("gender", GENDERS),
            _text_rule("city", CITIES),
            _range_rule("age", 18, 80),
            _range_rule("registration_date", DATE_FIRST, DATE_LAST),
        ],
        "order_versions": [
            _text_rule("status", ORDER_STATUSES),
            _text_rule("payment_method", PAYMENT_METHODS),
            _text_rule("shipping_city", SHIPPING_CITIES),
            _range_rule("order_date", DATE_FIRST, DATE_LAST),
        ],
        "item_versions": [
            _range_rule("quantity", 1, 5),
            ("unit_price", (F.col("unit_price").isNull() | (F.col("unit_price") < 0), F.when(F.col("unit_price").isNull(), "null").otherwise("out_of_range"))),
        ],
    }
    out = None
    for name, checks in rules.items():
        part = _problems(getattr(t, name).dropDuplicates(["id"]), [(n, (c, r)) for n, (c, r) in checks], ["id"], "column_name", "reason")
        part = part.withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "id", "column_name", "reason")


_DOMAIN_SQL_PARTS = []
for _t, _rules in {
    "user_versions": [
        ("first_name", None), ("last_name", None), ("email", None), ("telephone", None),
        ("gender", GENDERS), ("city", CITIES), ("age", (18, 80)), ("registration_date", ("date '2020-01-01'", "date '2025-01-01'")),
    ],
    "order_versions": [
        ("status", ORDER_STATUSES), ("payment_method", PAYMENT_METHODS), ("shipping_city", SHIPPING_CITIES),
        ("order_date", ("date '2020-01-01'", "date '2025-01-01'")),
    ],
    "item_versions": [("quantity", (1, 5)), ("unit_price", (0, None))],
}.items():
    for _c, _r in _rules:
        if _r is None:
            bad, why = f"{_c} is null", "'null'"
        elif isinstance(_r, list):
            vals = ", ".join("'" + v.replace("'", "''") + "'" for v in _r)
            bad, why = f"{_c} is null or {_c} not in ({vals})", f"case when {_c} is null then 'null' else 'not_in_domain' end"
        else:
            lo, hi = _r
            rng = f"{_c} < {lo}" + (f" or {_c} > {hi}" if hi is not None else "")
            bad, why = f"{_c} is null or {rng}", f"case when {_c} is null then 'null' else 'out_of_range' end"
        _DOMAIN_SQL_PARTS.append(
            f"select '{_t}' as table_name, id, '{_c}' as column_name, {why} as reason from (select distinct * from {_t}) where {bad}"
        )
DOMAIN_VIOLATIONS_SQL = " union all ".join(_DOMAIN_SQL_PARTS)


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails (trimmed, lower-cased) held by current rows of two or more user entities."""
    v = ShopTables(spark, tables_dir).user_versions.where(is_current())
    e = v.select("entity_id", normalized("email").alias("email")).where(F.col("email").isNotNull() & (F.col("email") != ""))
    return (
        e.groupBy("email")
        .agg(
            F.count_distinct("entity_id").alias("users"),
            F.min("entity_id").alias("min_entity_id"),
            F.max("entity_id").alias("max_entity_id"),
        )
        .where("users >= 2")
    )


DUPLICATE_EMAILS_SQL = """
select lower(trim(email, ' \t\n\v\f\r')) as email, count(distinct entity_id) as users, min(entity_id) as min_entity_id, max(entity_id) as max_entity_id
from user_versions where valid_until is null and email is not null and trim(email, ' \t\n\v\f\r') <> '' group by 1 having count(distinct entity_id) >= 2
"""

SIZE_LOW, SIZE_HIGH = 1, 3


def order_size_violations(spark: SparkSession, tables_dir: str, low: int = SIZE_LOW, high: int = SIZE_HIGH) -> DataFrame:
    """Current orders whose number of current items lies outside [low, high], empty orders included."""
    t = ShopTables(spark, tables_dir)
    orders = t.order_versions.where(is_current()).select(F.col("entity_id").alias("order_id")).distinct()
    items = (
        t.item_versions.where(is_current())
        .select("order_id", "entity_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    counted = orders.join(items, "order_id", "left").select("order_id", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))
    return counted.where((F.col("items") < low) | (F.col("items") > high))


ORDER_SIZE_VIOLATIONS_SQL = """
with o as (select distinct entity_id from order_versions where valid_until is null),
i as (select order_id, count(distinct entity_id) as items from item_versions where valid_until is null group by 1)
select o.entity_id as order_id, coalesce(i.items, 0) as items from o left join i on i.order_id = o.entity_id
where coalesce(i.items, 0) < 1 or coalesce(i.items, 0) > 3
"""


def history_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that break the version-history invariants."""
    t = ShopTables(spark, tables_dir)
    current_users = t.user_versions.where(is_current()).select(F.col("entity_id").alias("user_id")).distinct()
    current_orders = t.order_versions.where(is_current()).select(F.col("entity_id").alias("order_id")).distinct()
    out = None
    for name, parent in (("user_versions", None), ("order_versions", ("user_id", current_users)), ("item_versions", ("order_id", current_orders))):
        raw = getattr(t, name)
        dup = raw.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id", F.lit("duplicate_id").alias("violation"))
        v = by_entity(raw)
        w = Window.partitionBy("entity_id")
        order = Window.partitionBy("entity_id").orderBy("id")
        flagged = (
            v.withColumn("_cur", F.count(F.when(is_current(), 1)).over(w))
            .withColumn("_next_from", F.lead("valid_from").over(order))
            .withColumn("_has_next", F.lead("id").over(order).isNotNull())
        )
        checks = [
            ("multiple_current", (is_current() & (F.col("_cur") > 1), F.lit(None))),
            ("negative_interval", (F.col("valid_until") < F.col("valid_from"), F.lit(None))),
            ("still_current", (F.col("_has_next") & is_current(), F.lit(None))),
            ("gap", (F.col("_has_next") & (F.col("_next_from") > F.col("valid_until")), F.lit(None))),
            ("overlap", (F.col("_has_next") & (F.col("_next_from") < F.col("valid_until")), F.lit(None))),
        ]
        part = _problems(flagged, checks, ["id"], "violation", "_unused").drop("_unused").unionByName(dup)
        if parent is not None:
            key, parents = parent
            orphans = v.where(is_current()).join(parents, key, "left_anti").select("id", F.lit("orphan").alias("violation"))
            part = part.unionByName(orphans)
        part = part.withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "id", "violation").distinct()


HISTORY_VIOLATIONS_SQL = " union ".join(
    f"""
select '{t}' as table_name, id, 'duplicate_id' as violation from {t} group by id having count(*) > 1
union select '{t}', id, 'multiple_current' from (select *, count(*) filter (where valid_until is null) over (partition by entity_id) as c from (select distinct * from {t})) where valid_until is null and c > 1
union select '{t}', id, 'negative_interval' from {t} where valid_until < valid_from
union select '{t}', id, case when valid_until is null then 'still_current' when nf > valid_until then 'gap' else 'overlap' end
  from (select *, lead(valid_from) over (partition by entity_id order by id) as nf, lead(id) over (partition by entity_id order by id) as ni from (select distinct * from {t}))
  where ni is not null and (valid_until is null or nf <> valid_until)
"""
    for t in HISTORIES
) + """
union select 'order_versions', id, 'orphan' from order_versions where valid_until is null
  and user_id not in (select entity_id from user_versions where valid_until is null)
union select 'order_versions', id, 'orphan' from order_versions where valid_until is null and user_id is null
union select 'item_versions', id, 'orphan' from item_versions where valid_until is null
  and order_id not in (select entity_id from order_versions where valid_until is null)
"""

_REQUIRED = {"user_changes": USERS.required, "order_changes": ORDERS.required, "item_changes": ITEMS.required}
_ATTRS = {
    "user_changes": [c for c in USERS.columns if c not in ("id", "entity_id", "valid_from", "valid_until")],
    "order_changes": [c for c in ORDERS.columns if c not in ("id", "entity_id", "valid_from", "valid_until")],
    "item_changes": ["order_id", "product_id", "quantity"],
}


def change_feed_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed changes found in the feeds before any apply."""
    t = ShopTables(spark, tables_dir)
    out = None
    for feed in FEEDS:
        op = F.col("op")
        missing = F.lit(False)
        for c in _REQUIRED[feed]:
            missing = missing | F.col(c).isNull()
        empty = F.lit(True)
        for c in _ATTRS[feed]:
            empty = empty & F.col(c).isNull()
        checks = [
            ("null_entity", (F.col("entity_id").isNull(), F.lit(None))),
            ("bad_op", (~F.coalesce(op.isin("insert", "update", "drop"), F.lit(False)), F.lit(None))),
            ("missing_attribute", ((op == "insert") & missing, F.lit(None))),
            ("empty_update", ((op == "update") & empty, F.lit(None))),
        ]
        if feed == "user_changes":
            checks.append(("user_drop", (op == "drop", F.lit(None))))
        part = _problems(getattr(t, feed).dropDuplicates(["change_id"]), checks, ["change_id"], "problem", "_u").drop("_u")
        part = part.withColumn("table_name", F.lit(feed))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "change_id", "problem")


CHANGE_FEED_VIOLATIONS_SQL = " union all ".join(
    f"""
select '{f}' as table_name, change_id, problem from (
  select change_id, unnest([
    case when entity_id is null then 'null_entity' end,
    case when op is null or op not in ('insert', 'update', 'drop') then 'bad_op' end,
    {"case when op = 'drop' then 'user_drop' end," if f == "user_changes" else ""}
    case when op = 'insert' and ({' or '.join(c + ' is null' for c in _REQUIRED[f])}) then 'missing_attribute' end,
    case when op = 'update' and ({' and '.join(c + ' is null' for c in _ATTRS[f])}) then 'empty_update' end
  ]) as problem from (select distinct * from {f})) where problem is not null"""
    for f in FEEDS
)


def redelivered_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, and distinct changes repeating one op on one entity in a batch."""
    t = ShopTables(spark, tables_dir)
    out = None
    for feed in FEEDS:
        raw = getattr(t, feed)
        redelivered = raw.groupBy("change_id").agg(
            F.count(F.lit(1)).alias("copies"), F.first("entity_id").alias("entity_id"), F.first("op").alias("op"), F.first("batch_at").alias("batch_at")
        ).where("copies > 1").withColumn("kind", F.lit("redelivered"))
        repeated = (
            raw.dropDuplicates(["change_id"])
            .where(F.col("entity_id").isNotNull())
            .groupBy("batch_at", "op", "entity_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("change_id").alias("change_id"))
            .where("copies >= 2")
            .withColumn("kind", F.lit("repeated_op"))
        )
        part = redelivered.unionByName(repeated).withColumn("table_name", F.lit(feed))
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "kind", "change_id", "entity_id", "op", "batch_at", "copies")


REDELIVERED_CHANGES_SQL = " union all ".join(
    f"""
select '{f}' as table_name, 'redelivered' as kind, change_id, any_value(entity_id) as entity_id, any_value(op) as op,
  any_value(batch_at) as batch_at, count(*) as copies from {f} group by change_id having count(*) > 1
union all
select '{f}', 'repeated_op', min(change_id), entity_id, op, batch_at, count(*) from (select distinct * from {f})
where entity_id is not null group by batch_at, op, entity_id having count(*) >= 2"""
    for f in FEEDS
)


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that arrived after later batches had started, with how many batches late.

    The batch calendar, one instant per batch, goes to every task as one sorted array, where each change is found by halving.
    """
    t = ShopTables(spark, tables_dir)
    changes = None
    for feed in FEEDS:
        c = getattr(t, feed).select("change_id", "batch_at", "received_at").dropDuplicates(["change_id"]).withColumn("table_name", F.lit(feed))
        changes = c if changes is None else changes.unionByName(c)
    calendar = None
    for feed in FEEDS:
        c = getattr(t, feed).select("batch_at")
        calendar = c if calendar is None else calendar.unionByName(c)
    calendar = calendar.agg(F.sort_array(F.collect_set("batch_at")).alias("_batches"))
    until = lambda c: count_below("_batches", F.col(c) + F.expr("interval 1 microsecond"), 1 << 29)
    return (
        changes.where(F.col("received_at") > F.col("batch_at"))
        .crossJoin(F.broadcast(calendar))
        .withColumn("batches_late", (until("received_at") - until("batch_at")).cast("bigint"))
        .where(F.col("batches_late") >= 1)
        .select(
            "table_name",
            "change_id",
            "batch_at",
            "received_at",
            "batches_late",
            F.floor((F.unix_micros("received_at") - F.unix_micros("batch_at")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


LATE_CHANGES_SQL = f"""
with c as ({' union all '.join(f"select distinct '{f}' as table_name, change_id, batch_at, received_at from {f}" for f in FEEDS)}),
b as (select distinct batch_at as ts from c),
l as (select c.*, (select count(*) from b where b.ts > c.batch_at and b.ts <= c.received_at) as batches_late from c)
select table_name, change_id, batch_at, received_at, batches_late,
  floor((epoch_us(received_at) - epoch_us(batch_at)) / 1000000)::bigint as delay_seconds
from l where batches_late >= 1
"""


def item_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current items whose captured unit price differs from today's catalog price."""
    t = ShopTables(spark, tables_dir)
    items = current_versions(t.item_versions).where(F.col("unit_price").isNotNull())
    p = t.products.select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"))
    return (
        items.join(p, "product_id")
        .where(F.col("unit_price") != F.col("catalog_price"))
        .select(
            "entity_id",
            "product_id",
            "unit_price",
            "catalog_price",
            (F.col("unit_price") - F.col("catalog_price")).cast("decimal(13,2)").alias("diff"),
            F.col("valid_from").alias("captured_at"),
        )
    )


ITEM_PRICE_DRIFT_SQL = """
with ci as (select * from (select distinct * from item_versions) where valid_until is null
            qualify row_number() over (partition by entity_id order by id desc) = 1)
select ci.entity_id, ci.product_id, ci.unit_price, p.price as catalog_price, ci.unit_price - p.price as diff, ci.valid_from as captured_at
from ci join products p on p.id = ci.product_id where ci.unit_price is not null and ci.unit_price <> p.price
"""


def unknown_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose foreign key matches no entity or product in any version."""
    t = ShopTables(spark, tables_dir)
    users = t.user_versions.select(F.col("entity_id").alias("value")).distinct()
    orders = t.order_versions.select(F.col("entity_id").alias("value")).distinct()
    products = t.products.select(F.col("id").alias("value"))
    checks = [
        ("order_versions", "user_id", users),
        ("item_versions", "order_id", orders),
        ("item_versions", "product_id", products),
    ]
    out = None
    for table, column, known in checks:
        rows = getattr(t, table).select("id", F.col(column).alias("value")).where(F.col("value").isNotNull()).dropDuplicates(["id"])
        part = rows.join(known, "value", "left_anti").select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"), "value")
        out = part if out is None else out.unionByName(part)
    return out


UNKNOWN_REFERENCES_SQL = """
select distinct 'order_versions' as table_name, id, 'user_id' as column_name, user_id as value from order_versions
  where user_id is not null and user_id not in (select entity_id from user_versions where entity_id is not null)
union all select distinct 'item_versions', id, 'order_id', order_id from item_versions
  where order_id is not null and order_id not in (select entity_id from order_versions where entity_id is not null)
union all select distinct 'item_versions', id, 'product_id', product_id from item_versions
  where product_id is not null and product_id not in (select id from products)
"""


def _in_sequence(versions: DataFrame) -> DataFrame:
    """Versions that follow each other: each starts no earlier than those before it and ends where the next one starts."""
    w = Window.partitionBy("entity_id").orderBy("id")
    v = by_entity(versions).withColumns({"_from": F.max("valid_from").over(w.rowsBetween(Window.unboundedPreceding, 0)), "_last": F.lead("id").over(w).isNull()})
    own_end = F.when(F.col("valid_until").isNotNull(), F.greatest("valid_until", "_from"))
    return v.withColumn("_until", F.when(F.col("_last"), own_end).otherwise(F.lead("_from").over(w)))


def repair_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three histories with their validity repaired, and list every version with its repaired validity.

    Afterwards an entity's versions have no gaps, overlaps or surplus current rows, and items of dropped orders are closed.
    The stored tables stay as they are; the repaired ones form a new snapshot.
    """
    t = ShopTables(spark, tables_dir)
    users, orders, items = (_in_sequence(getattr(t, spec.history)) for spec in SPECS)
    dropped = orders.where(F.col("_last") & F.col("_until").isNotNull()).select(F.col("entity_id").alias("order_id"), F.col("_until").alias("_dropped"))
    closing = F.when(F.col("_last") & F.col("_until").isNull() & F.col("_dropped").isNotNull(), F.greatest("_dropped", "_from"))
    items = items.join(dropped, "order_id", "left").withColumn("_until", F.coalesce("_until", closing))
    changed = ~(F.col("valid_from").eqNullSafe(F.col("_from")) & F.col("valid_until").eqNullSafe(F.col("_until")))
    tables = {}
    for spec, v in zip(SPECS, (users, orders, items)):
        validity = {"valid_from": F.col("_from"), "valid_until": F.col("_until")}
        tables[spec.history] = v.select(*(validity.get(c, F.col(c)).alias(c) for c in spec.columns), changed.alias("repaired"))
    location = write_snapshot(spark, new_location(spark, "repaired"), tables)
    out = None
    for name in tables:
        rows = read_snapshot(spark, location, name).select(F.lit(name).alias("table_name"), "id", "entity_id", "valid_from", "valid_until", "repaired")
        out = rows if out is None else out.unionByName(rows)
    return out


_REPAIRED = """select *, max(valid_from) over w as f, lead(id) over w is null as last from (select distinct * from {t}) window w as (partition by entity_id order by id)"""
_ENDED = "select *, case when last then case when valid_until is not null then greatest(valid_until, f) end else lead(f) over (partition by entity_id order by id) end as u from ({x})"
REPAIR_HISTORIES_SQL = f"""
with us as ({_ENDED.format(x=_REPAIRED.format(t='user_versions'))}), os as ({_ENDED.format(x=_REPAIRED.format(t='order_versions'))}),
i as ({_ENDED.format(x=_REPAIRED.format(t='item_versions'))}),
it as (select i.* exclude (u), case when i.last and i.u is null and d.u is not null then greatest(d.u, i.f) else i.u end as u
       from i left join os d on d.entity_id = i.order_id and d.last),
x as (select 'user_versions' as table_name, id, entity_id, f, u, valid_from, valid_until from us
      union all select 'order_versions', id, entity_id, f, u, valid_from, valid_until from os
      union all select 'item_versions', id, entity_id, f, u, valid_from, valid_until from it)
select table_name, id, entity_id, f as valid_from, u as valid_until,
  x.valid_from is distinct from f or x.valid_until is distinct from u as repaired from x
"""
