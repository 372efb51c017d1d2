"""Sales, customer and product reports over the current state of the histories.

Revenue is always ``quantity * unit_price`` of current items whose order is a
current order; an order counts as cancelled when its status, trimmed and
lower-cased, reads 'cancelled' (a NULL status is not cancelled).  Line
aggregates are reduced per order (or per product) before they meet the larger
side of a join, so hot users or products are pre-aggregated map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.ids import dense_ids
from tempora.functions.versions import (
    by_entity,
    current_versions,
    highest_id,
    line_revenue,
    money_sum,
    month_starts,
    not_cancelled,
    ts_lit,
    valid_at,
)
from tempora.schemas import TOTAL_MONEY
from tempora.session import cut
from tempora.sources.tables import ShopTables

REFERENCE_DATE = dt.date(2025, 1, 1)
SNAPSHOT_FIRST, SNAPSHOT_LAST = "2024-02-01", "2025-01-01"

_CUR = (
    "(select * from (select distinct * from {t}) where valid_until is null "
    "qualify row_number() over (partition by entity_id order by id desc) = 1)"
)
_SQL_CURRENT = f"""
with co as {_CUR.format(t='order_versions')}, ci as {_CUR.format(t='item_versions')}, cu as {_CUR.format(t='user_versions')},
live as (select * from co where lower(trim(status, ' \t\n\v\f\r')) is distinct from 'cancelled')
"""


def _current(t: ShopTables):
    orders = current_versions(t.order_versions)
    items = current_versions(t.item_versions)
    return orders, items


def _per_order(items: DataFrame) -> DataFrame:
    """Per order_id: current item count, units and revenue (NULLs skipped)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        money_sum(line_revenue()).alias("revenue"),
    )


def _live_orders(orders: DataFrame) -> DataFrame:
    return orders.where(not_cancelled())


def sales_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, revenue and average order value by order month and shipping city."""
    orders, items = _current(ShopTables(spark, tables_dir))
    per = _per_order(items).withColumnRenamed("order_id", "entity_id")
    o = _live_orders(orders).select("entity_id", F.trunc("order_date", "month").alias("month"), "shipping_city")
    return (
        o.join(per, "entity_id", "left")
        .groupBy("month", "shipping_city")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            money_sum(F.col("revenue")).alias("revenue"),
        )
        .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))
    )


SALES_PERFORMANCE_SQL = (
    _SQL_CURRENT
    + """
select date_trunc('month', o.order_date)::date as month, o.shipping_city, count(*) as orders,
  coalesce(sum(p.units), 0) as units, coalesce(sum(p.revenue), 0) as revenue,
  coalesce(sum(p.revenue), 0)::double / count(*) as avg_order_value
from live o left join (select order_id, sum(quantity) as units, sum(quantity * unit_price) as revenue from ci group by 1) p
  on p.order_id = o.entity_id
group by all
"""
)


def customer_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current user: orders, spend, first and last order date (users without orders included)."""
    t = ShopTables(spark, tables_dir)
    orders, items = _current(t)
    users = current_versions(t.user_versions).select(F.col("entity_id").alias("user_id"))
    per = _per_order(items).withColumnRenamed("order_id", "entity_id")
    by_user = (
        _live_orders(orders)
        .join(per, "entity_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum(F.col("revenue")).alias("spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return users.join(by_user, "user_id", "left").select(
        "user_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast(TOTAL_MONEY).alias("spend"),
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_BEHAVIOR_SQL = (
    _SQL_CURRENT
    + """
, r as (select order_id, sum(quantity * unit_price) as revenue from ci group by 1),
b as (select o.user_id, count(*) as orders, coalesce(sum(r.revenue), 0) as spend, min(o.order_date) as f, max(o.order_date) as l
      from live o left join r on r.order_id = o.entity_id group by 1)
select u.entity_id as user_id, coalesce(b.orders, 0) as orders, coalesce(b.spend, 0) as spend, b.f as first_order_date, b.l as last_order_date
from cu u left join b on b.user_id = u.entity_id
"""
)


def _sales_lines(t: ShopTables) -> DataFrame:
    """Current items of current, not cancelled orders, with the order's date."""
    orders, items = _current(t)
    live = _live_orders(orders).select(F.col("entity_id").alias("order_id"), "order_date")
    return items.join(live, "order_id")


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog product: units, revenue, rating and revenue rank within its category (ties share)."""
    t = ShopTables(spark, tables_dir)
    sold = _sales_lines(t).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")
    )
    p = t.products.select(F.col("id").alias("product_id"), "title", "category", F.col("rating.rate").alias("rating_rate"))
    out = p.join(sold, "product_id", "left").select(
        "product_id",
        "title",
        "category",
        "rating_rate",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc())
    return out.withColumn("revenue_rank", F.rank().over(w))


PRODUCT_PERFORMANCE_SQL = (
    _SQL_CURRENT
    + """
, s as (select i.product_id, sum(i.quantity) as units, sum(i.quantity * i.unit_price) as revenue
        from ci i join live o on o.entity_id = i.order_id group by 1),
x as (select p.id as product_id, p.title, p.category, p.rating.rate as rating_rate, coalesce(s.units, 0) as units,
        coalesce(s.revenue, 0) as revenue from products p left join s on s.product_id = p.id)
select *, rank() over (partition by category order by revenue desc) as revenue_rank from x
"""
)


def order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current order (cancelled included): item count, units and revenue of its current items."""
    orders, items = _current(ShopTables(spark, tables_dir))
    per = _per_order(items).withColumnRenamed("order_id", "entity_id")
    return orders.join(per, "entity_id", "left").select(
        F.col("entity_id").alias("order_id"),
        "user_id",
        "status",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
    )


ORDER_REVENUE_SQL = (
    _SQL_CURRENT
    + """
select o.entity_id as order_id, o.user_id, o.status, count(i.entity_id) as items, coalesce(sum(i.quantity), 0) as units,
  coalesce(sum(i.quantity * i.unit_price), 0) as revenue
from co o left join ci i on i.order_id = o.entity_id group by all
"""
)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per order date, with the running revenue over dates."""
    orders, items = _current(ShopTables(spark, tables_dir))
    per = _per_order(items).withColumnRenamed("order_id", "entity_id")
    daily = (
        _live_orders(orders)
        .where(F.col("order_date").isNotNull())
        .join(per, "entity_id", "left")
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum(F.col("revenue")).alias("revenue"))
    )
    # one row per date: the running sum sorts a small, already aggregated table
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast(TOTAL_MONEY))


DAILY_REVENUE_SQL = (
    _SQL_CURRENT
    + """
, d as (select o.order_date, count(*) as orders, coalesce(sum(r.revenue), 0) as revenue
        from live o left join (select order_id, sum(quantity * unit_price) as revenue from ci group by 1) r on r.order_id = o.entity_id
        where o.order_date is not null group by 1)
select order_date, orders, revenue, sum(revenue) over (order by order_date) as running_revenue from d
"""
)


def revenue_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per category and order month, with each category's share of the month."""
    t = ShopTables(spark, tables_dir)
    lines = (
        _sales_lines(t)
        .where(F.col("order_date").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"), "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    cats = t.products.select(F.col("id").alias("product_id"), "category")
    g = lines.join(cats, "product_id").groupBy("month", "category").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(TOTAL_MONEY).alias("revenue")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return g.withColumn("share", F.when(month_total != 0, F.col("revenue").cast("double") / month_total.cast("double")))


REVENUE_BY_CATEGORY_MONTH_SQL = (
    _SQL_CURRENT
    + """
, g as (select date_trunc('month', o.order_date)::date as month, p.category, sum(i.quantity) as units, sum(i.quantity * i.unit_price) as revenue
        from ci i join live o on o.entity_id = i.order_id join products p on p.id = i.product_id
        where o.order_date is not null and i.quantity is not null and i.unit_price is not null group by all)
select *, case when sum(revenue) over (partition by month) <> 0 then revenue::double / (sum(revenue) over (partition by month))::double end as share from g
"""
)


def order_lines_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat current order lines with their order, user city and product, for reporting tools."""
    t = ShopTables(spark, tables_dir)
    orders, items = _current(t)
    users = current_versions(t.user_versions).select(F.col("entity_id").alias("user_id"), F.col("city").alias("user_city"))
    o = orders.select(F.col("entity_id").alias("order_id"), "user_id", "order_date", "status", "shipping_city", "payment_method")
    p = t.products.select(F.col("id").alias("product_id"), "title", "category")
    return (
        items.join(o, "order_id")
        .join(p, "product_id", "left")
        .join(users, "user_id", "left")
        .select(
            F.col("entity_id").alias("item_id"),
            "order_id",
            "user_id",
            "order_date",
            "status",
            "shipping_city",
            "payment_method",
            "product_id",
            "quantity",
            "unit_price",
            line_revenue().alias("line_revenue"),
            "title",
            "category",
            "user_city",
        )
    )


ORDER_LINES_CURRENT_SQL = (
    _SQL_CURRENT
    + """
select i.entity_id as item_id, i.order_id, o.user_id, o.order_date, o.status, o.shipping_city, o.payment_method, i.product_id,
  i.quantity, i.unit_price, i.quantity * i.unit_price as line_revenue, p.title, p.category, u.city as user_city
from ci i join co o on o.entity_id = i.order_id left join products p on p.id = i.product_id left join cu u on u.entity_id = o.user_id
"""
)


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current orders that are cancelled, per payment method."""
    orders, _ = _current(ShopTables(spark, tables_dir))
    return (
        orders.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(~not_cancelled(), 1)).alias("cancelled"))
        .withColumn("rate", F.col("cancelled") / F.col("orders"))
    )


CANCELLATION_RATE_SQL = (
    _SQL_CURRENT
    + """
select payment_method, count(*) as orders, count(*) filter (where lower(trim(status, ' \t\n\v\f\r')) = 'cancelled') as cancelled,
  (count(*) filter (where lower(trim(status, ' \t\n\v\f\r')) = 'cancelled'))::double / count(*) as rate from co group by 1
"""
)


def _instants(v: DataFrame, first: str, last: str) -> DataFrame:
    """Each version with every month start in [first, last] at which it is valid (a short generator per row)."""
    lo, hi = ts_lit(first), ts_lit(last)
    start = F.greatest(F.col("valid_from"), lo)
    first_at = F.when(F.trunc(start, "month").cast("timestamp") == start, start).otherwise(
        F.add_months(F.trunc(start, "month"), 1).cast("timestamp")
    )
    end = F.when(F.col("valid_until").isNull(), hi).otherwise(F.least(F.col("valid_until") - F.expr("INTERVAL 1 MICROSECOND"), hi))
    seq = F.sequence(first_at, end, F.expr("INTERVAL 1 MONTH"))
    return (
        v.where(F.col("valid_until").isNull() | (F.col("valid_until") > F.col("valid_from")))
        .withColumn("as_of", F.explode(F.when(first_at <= end, seq).otherwise(F.array())))
        .where(valid_at(F.col("as_of")))
    )


def revenue_as_of(spark: SparkSession, tables_dir: str, first: str = SNAPSHOT_FIRST, last: str = SNAPSHOT_LAST) -> DataFrame:
    """Live orders, lines and revenue of the order book at each month start, rebuilt from the histories.

    Versions are shuffled once by entity and only then repeated for each month.
    """
    t = ShopTables(spark, tables_dir)
    orders = highest_id(_instants(by_entity(t.order_versions.select("id", "entity_id", "status", "valid_from", "valid_until")), first, last), ["entity_id", "as_of"])
    items = highest_id(
        _instants(by_entity(t.item_versions.select("id", "entity_id", "order_id", "quantity", "unit_price", "valid_from", "valid_until")), first, last),
        ["entity_id", "as_of"],
    )
    live = orders.where(not_cancelled()).select(F.col("entity_id").alias("order_id"), "as_of")
    lines = (
        items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .join(live, ["order_id", "as_of"])
        .groupBy("as_of")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum(line_revenue()).alias("revenue"))
    )
    counts = live.groupBy("as_of").agg(F.count(F.lit(1)).alias("orders"))
    instants = spark.createDataFrame([(x,) for x in month_starts(first, last)], "as_of timestamp")
    return (
        instants.join(counts, "as_of", "left")
        .join(lines, "as_of", "left")
        .select(
            "as_of",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("revenue", F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
        )
    )


_SQL_INSTANTS = "select unnest(generate_series(timestamptz '2024-02-01 00:00:00+00', timestamptz '2025-01-01 00:00:00+00', interval 1 month)) as as_of"
REVENUE_AS_OF_SQL = f"""
with t as ({_SQL_INSTANTS}),
o as (select t.as_of, v.* from t join (select distinct * from order_versions) v
        on v.valid_from <= t.as_of and (v.valid_until is null or t.as_of < v.valid_until)
      qualify row_number() over (partition by v.entity_id, t.as_of order by v.id desc) = 1),
i as (select t.as_of, v.* from t join (select distinct * from item_versions) v
        on v.valid_from <= t.as_of and (v.valid_until is null or t.as_of < v.valid_until)
      qualify row_number() over (partition by v.entity_id, t.as_of order by v.id desc) = 1),
lo as (select * from o where lower(trim(status, ' \t\n\v\f\r')) is distinct from 'cancelled')
select t.as_of, (select count(*) from lo where lo.as_of = t.as_of) as orders,
  (select count(*) from i join lo on lo.entity_id = i.order_id and lo.as_of = i.as_of
     where i.as_of = t.as_of and i.quantity is not null and i.unit_price is not null) as lines,
  coalesce((select sum(i.quantity * i.unit_price) from i join lo on lo.entity_id = i.order_id and lo.as_of = i.as_of
     where i.as_of = t.as_of), 0) as revenue
from t
"""


def _at_each(v: DataFrame, instants: list[dt.datetime], *columns: str | Column) -> DataFrame:
    """``entity_id, states``: for each instant the ``columns`` of the entity's valid version with the highest id, or NULL.

    Versions are shuffled as they are and pass by one at a time, so an entity takes no more memory for having many.
    """
    rows = v.select("entity_id", "valid_from", "valid_until", F.struct("id", *columns).alias("_v")).repartition("entity_id")
    return rows.groupBy("entity_id").agg(F.array(*(F.max(F.when(valid_at(ts_lit(at)), F.col("_v"))) for at in instants)).alias("states"))


def order_book_movements(spark: SparkSession, tables_dir: str, first: str = SNAPSHOT_FIRST, last: str = SNAPSHOT_LAST) -> DataFrame:
    """Each month's change in the revenue of the order book, split by what caused it.

    Causes, first match wins: the item's order is new, dropped, cancelled or reinstated; the item was added or removed; or
    its line changed.  Revenue at one month start plus all amounts is the revenue at the next.
    """
    t = ShopTables(spark, tables_dir)
    months = month_starts(first, last)
    orders = _at_each(t.order_versions, months, not_cancelled().alias("live"))
    books = orders.select(F.col("entity_id").alias("order_id"), F.transform("states", lambda s: s["live"]).alias("book"))
    value = F.coalesce(line_revenue(), F.lit(0)).cast(TOTAL_MONEY)
    items = t.item_versions.select("id", "entity_id", "order_id", "valid_from", "valid_until", value.alias("value")).join(books, "order_id", "left")
    states = F.col("states")
    pairs = F.arrays_zip(F.array(*(ts_lit(m) for m in months[:-1])).alias("from_at"), F.sequence(F.lit(0), F.lit(len(months) - 2)).alias("k"), states.alias("a"), F.slice(states, 2, len(months)).alias("b"))
    steps = _at_each(items, months, "order_id", "value", "book").select(F.inline(F.slice(pairs, 1, len(months) - 1)).alias("from_at", "k", "a", "b"))
    k = F.col("k")
    worth = lambda s, at: F.when(F.get(f"{s}.book", at), F.col(f"{s}.value")).otherwise(0).cast(TOTAL_MONEY)
    moved = steps.withColumn("_amount", worth("b", k + 1) - worth("a", k)).where("_amount != 0")
    book = F.when(F.col("b.order_id").isNotNull(), F.col("b.book")).otherwise(F.col("a.book"))
    moved = moved.withColumns({"_l0": F.get(book, k), "_l1": F.get(book, k + 1)})
    cause = (
        F.when(F.col("_l0").isNull(), "new_order")
        .when(F.col("_l1").isNull(), "dropped_order")
        .when(F.col("_l0") & ~F.col("_l1"), "cancelled")
        .when(~F.col("_l0") & F.col("_l1"), "reinstated")
        .when(F.col("a.order_id").isNull(), "added_item")
        .when(F.col("b.order_id").isNull(), "removed_item")
        .otherwise("changed_item")
    )
    return (
        moved.groupBy("from_at", cause.alias("cause"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("_amount").cast(TOTAL_MONEY).alias("amount"))
        .select("from_at", "cause", F.add_months("from_at", 1).cast("timestamp").alias("to_at"), "items", "amount")
    )


ORDER_BOOK_MOVEMENTS_SQL = f"""
with t as ({_SQL_INSTANTS}),
o as (select t.as_of, v.entity_id, lower(trim(status, ' \t\n\v\f\r')) is not distinct from 'cancelled' as cancelled
      from t join order_versions v on v.valid_from <= t.as_of and (v.valid_until is null or t.as_of < v.valid_until)
      qualify row_number() over (partition by v.entity_id, t.as_of order by v.id desc) = 1),
i as (select t.as_of, v.* from t join item_versions v on v.valid_from <= t.as_of and (v.valid_until is null or t.as_of < v.valid_until)
      qualify row_number() over (partition by v.entity_id, t.as_of order by v.id desc) = 1),
x as (select i.as_of, i.entity_id, i.order_id, case when not o.cancelled then coalesce(i.quantity * i.unit_price, 0) else 0 end as value
      from i left join o on o.entity_id = i.order_id and o.as_of = i.as_of),
p as (select as_of as from_at, as_of + interval 1 month as to_at from t where as_of < timestamptz '2025-01-01 00:00:00+00'),
e as (select distinct p.*, x.entity_id from p join x on x.as_of in (p.from_at, p.to_at)),
d as (select e.*, a.order_id as o0, b.order_id as o1, coalesce(b.value, 0) - coalesce(a.value, 0) as amount
      from e left join x a on a.entity_id = e.entity_id and a.as_of = e.from_at left join x b on b.entity_id = e.entity_id and b.as_of = e.to_at)
select d.from_at, d.to_at, count(*) as items, sum(amount) as amount,
  case when f.entity_id is null then 'new_order' when g.entity_id is null then 'dropped_order' when g.cancelled and not f.cancelled then 'cancelled'
       when f.cancelled and not g.cancelled then 'reinstated' when o0 is null then 'added_item' when o1 is null then 'removed_item' else 'changed_item' end as cause
from d left join o f on f.entity_id = coalesce(o1, o0) and f.as_of = d.from_at left join o g on g.entity_id = coalesce(o1, o0) and g.as_of = d.to_at
where amount <> 0 group by all
"""


def monthly_status_snapshot(spark: SparkSession, tables_dir: str, first: str = SNAPSHOT_FIRST, last: str = SNAPSHOT_LAST) -> DataFrame:
    """Orders in each status (as stored) at each month start."""
    t = ShopTables(spark, tables_dir)
    at = highest_id(_instants(t.order_versions.select("id", "entity_id", "status", "valid_from", "valid_until"), first, last), ["entity_id", "as_of"])
    return at.groupBy("as_of", "status").agg(F.count(F.lit(1)).alias("orders"))


MONTHLY_STATUS_SNAPSHOT_SQL = f"""
with t as ({_SQL_INSTANTS}),
o as (select t.as_of, v.* from t join (select distinct * from order_versions) v
        on v.valid_from <= t.as_of and (v.valid_until is null or t.as_of < v.valid_until)
      qualify row_number() over (partition by v.entity_id, t.as_of order by v.id desc) = 1)
select as_of, status, count(*) as orders from o group by all
"""


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current orders have each number of current items (0 included).

    An item with current rows in two orders counts in both, in each with the highest-id row that names the order.
    """
    t = ShopTables(spark, tables_dir)
    orders = t.order_versions.where(F.col("valid_until").isNull()).select("entity_id").distinct()
    items = highest_id(t.item_versions.where(F.col("valid_until").isNull()), ["order_id", "entity_id"])
    per = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    ).withColumnRenamed("order_id", "entity_id")
    return (
        orders.join(per, "entity_id", "left")
        .select(F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), F.coalesce("units", F.lit(0)).alias("units"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units"))
    )


BASKET_SIZE_DISTRIBUTION_SQL = (
    _SQL_CURRENT
    + """
, placed as (select * from item_versions where valid_until is null
             qualify row_number() over (partition by order_id, entity_id order by id desc) = 1)
, s as (select o.entity_id, count(i.entity_id) as items, coalesce(sum(i.quantity), 0) as units
        from co o left join placed i on i.order_id = o.entity_id group by 1)
select items, count(*) as orders, sum(units) as units from s group by 1
"""
)


def _counted_orders_per_user(orders: DataFrame) -> DataFrame:
    return _live_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users by number of (not cancelled) current orders, 0 included, with their share."""
    t = ShopTables(spark, tables_dir)
    orders, _ = _current(t)
    users = current_versions(t.user_versions).select(F.col("entity_id").alias("user_id"))
    per = users.join(_counted_orders_per_user(orders), "user_id", "left").select(
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")
    )
    g = per.groupBy("orders").agg(F.count(F.lit(1)).alias("users"))
    return g.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy(F.lit(1))))


REPEAT_CUSTOMERS_SQL = (
    _SQL_CURRENT
    + """
, c as (select u.entity_id, count(o.entity_id) as orders from cu u left join live o on o.user_id = u.entity_id group by 1)
select orders, count(*) as users, count(*)::double / (select count(*) from cu) as share from c group by 1
"""
)


def _tie_rank(df: DataFrame, value: str, worse_is_larger: bool, out: str) -> DataFrame:
    """Number of rows strictly worse than each row, computed with a parallel numbering (ties share)."""
    key = "_k"
    d = df.withColumn(key, (-F.col(value) if worse_is_larger else F.col(value)).cast("double"))
    numbered = dense_ids(d, key=key, ties=["user_id"], start=0, id_col="_pos")
    firsts = numbered.groupBy(key).agg(F.min("_pos").alias(out))
    return numbered.join(firsts, key).drop(key, "_pos")


def rfm_scores(spark: SparkSession, tables_dir: str, reference: dt.date = REFERENCE_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every current user with a counted order."""
    t = ShopTables(spark, tables_dir)
    orders, items = _current(t)
    users = current_versions(t.user_versions).select(F.col("entity_id").alias("user_id"))
    per = _per_order(items).withColumnRenamed("order_id", "entity_id")
    counted = _live_orders(orders).where(F.col("order_date").isNotNull()).join(users, "user_id", "left_semi")
    base = (
        counted.join(per, "entity_id", "left")
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(reference), F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            money_sum(F.col("revenue")).alias("monetary"),
        )
    )
    # each ranking reads its input several times; materialising between them keeps plans linear
    base = cut(base)
    ranked = cut(_tie_rank(base, "recency_days", True, "_br"))
    ranked = cut(_tie_rank(ranked, "frequency", False, "_bf"))
    ranked = _tie_rank(ranked, "monetary", False, "_bm")
    n = base.agg(F.count(F.lit(1)).alias("_n"))

    def score(b: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(b) / F.col("_n"))).cast("int")

    return ranked.crossJoin(F.broadcast(n)).select(
        "user_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast(TOTAL_MONEY).alias("monetary"),
        score("_br").alias("r_score"),
        score("_bf").alias("f_score"),
        score("_bm").alias("m_score"),
    )


RFM_SCORES_SQL = (
    _SQL_CURRENT
    + """
, c as (select o.* from live o where o.order_date is not null and o.user_id in (select entity_id from cu)),
r as (select order_id, sum(quantity * unit_price) as revenue from ci group by 1),
b as (select c.user_id, (date '2025-01-01' - max(c.order_date))::int as recency_days, count(*) as frequency,
        coalesce(sum(r.revenue), 0) as monetary from c left join r on r.order_id = c.entity_id group by 1),
n as (select count(*) as n from b)
select user_id, recency_days, frequency, monetary,
  (1 + floor(5 * (rank() over (order by recency_days desc) - 1) / n.n))::int as r_score,
  (1 + floor(5 * (rank() over (order by frequency) - 1) / n.n))::int as f_score,
  (1 + floor(5 * (rank() over (order by monetary) - 1) / n.n))::int as m_score
from b, n
"""
)

INACTIVE_DAYS = 90


def inactive_users(spark: SparkSession, tables_dir: str, reference: dt.date = REFERENCE_DATE, days: int = INACTIVE_DAYS) -> DataFrame:
    """Current users whose latest order is more than ``days`` before the reference date, or who never ordered."""
    t = ShopTables(spark, tables_dir)
    orders, _ = _current(t)
    users = current_versions(t.user_versions).select(F.col("entity_id").alias("user_id"), "city")
    last = orders.where(F.col("order_date").isNotNull()).groupBy("user_id").agg(F.max("order_date").alias("last_order_date"))
    gap = F.datediff(F.lit(reference), F.col("last_order_date"))
    return (
        users.join(last, "user_id", "left")
        .where(F.col("last_order_date").isNull() | (gap > days))
        .select("user_id", "last_order_date", gap.cast("int").alias("days_inactive"), "city")
    )


INACTIVE_USERS_SQL = (
    _SQL_CURRENT
    + """
, l as (select user_id, max(order_date) as d from co where order_date is not null group by 1)
select u.entity_id as user_id, l.d as last_order_date, (date '2025-01-01' - l.d)::int as days_inactive, u.city
from cu u left join l on l.user_id = u.entity_id where l.d is null or date '2025-01-01' - l.d > 90
"""
)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each registration-month cohort who ordered, by months since the cohort month."""
    t = ShopTables(spark, tables_dir)
    orders, _ = _current(t)
    users = (
        current_versions(t.user_versions)
        .where(F.col("registration_date").isNotNull())
        .select(F.col("entity_id").alias("user_id"), F.trunc("registration_date", "month").alias("cohort_month"))
    )
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        _live_orders(orders)
        .where(F.col("order_date").isNotNull())
        .select("user_id", F.trunc("order_date", "month").alias("order_month"))
        .distinct()
        .join(users, "user_id")
        .withColumn(
            "months_since",
            ((F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")).cast("int"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_users", "cohort_size")


COHORT_RETENTION_SQL = (
    _SQL_CURRENT
    + """
, u as (select entity_id as user_id, date_trunc('month', registration_date)::date as cohort_month from cu where registration_date is not null),
s as (select cohort_month, count(*) as cohort_size from u group by 1),
a as (select u.cohort_month, ((year(o.order_date) - year(u.cohort_month)) * 12 + month(o.order_date) - month(u.cohort_month))::int as months_since,
        count(distinct u.user_id) as active_users
      from live o join u on u.user_id = o.user_id where o.order_date is not null group by all)
select a.cohort_month, a.months_since, a.active_users, s.cohort_size from a join s using (cohort_month)
"""
)

TOP_K = 10


def top_products_by_category(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-selling products by revenue in each catalog category (ties broken by product id)."""
    t = ShopTables(spark, tables_dir)
    rev = (
        _sales_lines(t)
        .where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(line_revenue()).cast(TOTAL_MONEY).alias("revenue"))
    )
    p = t.products.select(F.col("id").alias("product_id"), "title", "category")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), "product_id")
    return (
        rev.join(p, "product_id")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("category", "position", "product_id", "title", "revenue")
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = (
    _SQL_CURRENT
    + """
, r as (select i.product_id, sum(i.quantity * i.unit_price) as revenue from ci i join live o on o.entity_id = i.order_id
        where i.quantity is not null and i.unit_price is not null and i.product_id in (select id from products) group by 1)
select p.category, row_number() over (partition by p.category order by r.revenue desc, r.product_id)::int as position,
  r.product_id, p.title, r.revenue
from r join products p on p.id = r.product_id
qualify position <= 10
"""
)

MIN_ORDERS = 3


def baskets(t: ShopTables) -> DataFrame:
    """``order_id, product_id``: the different products of each current, not cancelled order."""
    return _sales_lines(t).select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()


def pairs_in(bought: DataFrame, min_orders: int) -> DataFrame:
    """``product_a, product_b, orders`` for pairs in at least ``min_orders`` baskets.

    A pair can only be frequent if both products are, so baskets are first cut
    down to products in at least ``min_orders`` baskets (the Apriori rule);
    pairs are then formed inside each order only from those products.
    """
    frequent = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_orders)
    kept = bought.join(frequent.select("product_id"), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def basket_pairs(spark: SparkSession, tables_dir: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with support and lift."""
    bought = cut(baskets(ShopTables(spark, tables_dir)))  # read five times below
    n = bought.agg(F.count_distinct("order_id").alias("_n"))
    frequent = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"))
    pairs = pairs_in(bought, min_orders)
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_c").alias("_ca"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_c").alias("_cb"))
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .crossJoin(F.broadcast(n))
        .select(
            "product_a",
            "product_b",
            "orders",
            (F.col("orders") / F.col("_n")).alias("support"),
            (F.col("orders") * F.col("_n") / (F.col("_ca") * F.col("_cb"))).alias("lift"),
        )
    )


BASKET_PAIRS_SQL = (
    _SQL_CURRENT
    + """
, b as (select distinct i.order_id, i.product_id from ci i join live o on o.entity_id = i.order_id where i.product_id is not null),
n as (select count(distinct order_id) as n from b),
c as (select product_id, count(*) as c from b group by 1),
p as (select x.product_id as product_a, y.product_id as product_b, count(*) as orders
      from b x join b y on x.order_id = y.order_id and x.product_id < y.product_id group by 1, 2 having count(*) >= 3)
select p.product_a, p.product_b, p.orders, p.orders / n.n as support, p.orders * n.n / (ca.c * cb.c) as lift
from p join c ca on ca.product_id = p.product_a join c cb on cb.product_id = p.product_b, n
"""
)


def customer_segments(spark: SparkSession, tables_dir: str, reference: dt.date = REFERENCE_DATE) -> DataFrame:
    """Behavioural segment of every current user, from orders, spend and recency.

    Segments, first match wins: ``never_ordered`` (no counted order),
    ``champion`` (3+ orders and an order in the last 90 days), ``loyal`` (3+
    orders), ``new`` (one order, within the last 90 days), ``at_risk`` (last
    order more than 180 days ago), ``occasional`` (the rest).  Counted orders
    are current, not cancelled orders; spend is their current items' revenue.
    """
    behaviour = customer_behavior(spark, tables_dir)
    days = F.datediff(F.lit(reference), F.col("last_order_date"))
    segment = (
        F.when(F.col("orders") == 0, "never_ordered")
        .when((F.col("orders") >= 3) & (days <= 90), "champion")
        .when(F.col("orders") >= 3, "loyal")
        .when((F.col("orders") == 1) & (days <= 90), "new")
        .when(days > 180, "at_risk")
        .otherwise("occasional")
    )
    return behaviour.select(
        "user_id", "orders", "spend", "last_order_date", days.cast("int").alias("days_since_last_order"), segment.alias("segment")
    )
