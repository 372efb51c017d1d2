"""Keep the sales, customer and product reports up to date by what each batch of changes adds and takes away.

The reports are stored once from the histories before the first batch.  After that only orders that a batch touches are
looked at: what holds from a batch on is added to the report rows it belongs to, what ends with it is subtracted.  The
rows that change are stored with their new values, so the reports after any batch are the first ones with the latest
values up to it.  A run that stops goes on after the last batches whose changes are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.versions import line_revenue, not_cancelled
from tempora.operators.batch_state import AT_ONCE, apply_batches, batch_key, begin, commits, versions
from tempora.operators.snapshots import is_committed, list_children, read_snapshot, write_snapshot
from tempora.plans.batch import feed_rows, histories
from tempora.schemas import ITEMS, ORDERS, TOTAL_MONEY, USERS
from tempora.session import cut, new_location
from tempora.sources.tables import ShopTables
from tempora.streaming.replay import BEFORE_ALL, spells

KEYS = ["report", "month", "shipping_city", "user_id", "product_id"]
FIGURES = ["orders", "units", "revenue"]


def report_steps(users: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``at``, the report row and by how much its figures change at that batch, from versions of applied histories.

    What was there before the first batch counts as a change at ``BEFORE_ALL``.
    """
    start = F.lit(BEFORE_ALL).cast("timestamp")
    known = users.groupBy(F.col("entity_id").alias("user_id")).agg(F.min(F.when(F.col("_was_current"), start).otherwise(F.col("_born"))).alias("user_from"))
    live = spells(orders).where(not_cancelled()).select(
        F.col("entity_id").alias("order_id"), "user_id", F.trunc("order_date", "month").alias("month"), "shipping_city", F.col("_turn").alias("begins"), F.col("_closed").alias("ends")
    )
    live = live.join(known, "user_id", "left")
    catalog = products.select(F.col("id").alias("product_id"), F.lit(True).alias("listed"))
    lines = spells(items).select("order_id", "product_id", F.coalesce("quantity", F.lit(0)).cast("long").alias("units"), F.coalesce(line_revenue(), F.lit(0)).cast(TOTAL_MONEY).alias("revenue"), "_turn", "_closed")
    lines = lines.join(catalog, "product_id", "left").join(live, "order_id").withColumns({"begins": F.greatest("begins", "_turn"), "ends": F.least("ends", "_closed"), "orders": F.lit(0).cast("long")})
    facts = live.withColumns({"orders": F.lit(1).cast("long"), "units": F.lit(0).cast("long"), "revenue": F.lit(0).cast(TOTAL_MONEY), "product_id": F.lit(None).cast("long"), "listed": F.lit(None).cast("boolean")})
    facts = facts.unionByName(lines.select(facts.columns))

    def row(report, begins, **columns):
        kinds = {"month": "date", "shipping_city": "string", "user_id": "long", "product_id": "long", "orders": "long", "units": "long", "revenue": TOTAL_MONEY}
        return F.struct(F.lit(report).alias("report"), begins.alias("begins"), F.col("ends").alias("ends"), *(columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()))

    c = {name: F.col(name) for name in (*KEYS[1:], *FIGURES)}
    rows = F.array(
        row("sales", F.col("begins"), **{k: c[k] for k in ("month", "shipping_city", *FIGURES)}),
        row("customers", F.greatest("begins", "user_from"), user_id=F.when(F.col("user_from").isNotNull(), c["user_id"]), orders=c["orders"], revenue=c["revenue"]),
        row("products", F.col("begins"), product_id=F.when(F.col("listed"), c["product_id"]), units=c["units"], revenue=c["revenue"]),
    )
    spans = facts.select(F.inline(rows)).where((F.col("ends").isNull() | (F.col("ends") > F.col("begins"))) & ((F.col("report") == "sales") | F.col("user_id").isNotNull() | F.col("product_id").isNotNull()))
    edges = F.array(F.struct(F.col("begins").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("sign")))
    steps = spans.select(*KEYS, *FIGURES, F.inline(edges)).where("at is not null")
    return steps.groupBy("at", *KEYS).agg(*(F.sum(F.col(f) * F.col("sign")).cast(TOTAL_MONEY if f == "revenue" else "long").alias(f) for f in FIGURES))


def stored_reports(spark: SparkSession, state: str) -> DataFrame:
    """All values that report rows have had, with the batch (``at``) from which they hold."""
    parts = [name for name in list_children(spark, f"{state}/reports") if is_committed(spark, f"{state}/reports/{name}")]
    out = None
    for name in parts:
        rows = read_snapshot(spark, f"{state}/reports/{name}", "rows")
        out = rows if out is None else out.unionByName(rows)
    return out


def update_reports(spark: SparkSession, state: str, products: DataFrame, at_once: int = AT_ONCE) -> None:
    """Store the first reports, if they aren't, and then the changes of all applied batches whose changes aren't."""
    first = "00000000"
    users, orders, items = (versions(spark, state, spec) for spec in (USERS, ORDERS, ITEMS))
    if not is_committed(spark, f"{state}/reports/{first}"):
        there = [v.where("_was_current") for v in (users, orders, items)]
        write_snapshot(spark, f"{state}/reports/{first}", {"rows": report_steps(*there, products).where(F.col("at") == F.lit(BEFORE_ALL).cast("timestamp"))})
    last = max(name for name in list_children(spark, f"{state}/reports") if is_committed(spark, f"{state}/reports/{name}"))
    batches = [c.batch for c in commits(spark, state) if c.batch > last]
    for i in range(0, len(batches), at_once):
        group = batches[i : i + at_once]
        due = lambda at: batch_key(at).between(group[0], group[-1])
        moved = due("_born") | due("_closed")
        arrived = users.where(due("_born")).select(F.col("entity_id").alias("user_id")).distinct()
        touched = orders.where(moved).select("entity_id").union(items.where(moved).select("order_id")).union(orders.join(arrived, "user_id", "left_semi").select("entity_id"))
        touched = cut(touched.distinct())
        own = orders.join(touched, "entity_id", "left_semi")
        lines = items.join(touched.select(F.col("entity_id").alias("order_id")), "order_id", "left_semi")
        steps = cut(report_steps(users, own, lines, products).where(due("at")))

        changed = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
        keys = steps.select(*(F.col(k).alias(f"_{k}") for k in KEYS)).distinct()
        before = stored_reports(spark, state).join(keys, changed, "left_semi")
        before = before.groupBy(*KEYS).agg(F.max_by(F.struct("at", *FIGURES), "at").alias("v")).select(*KEYS, "v.*")
        upto = Window.partitionBy(*KEYS).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        values = steps.withColumn("moves", F.expr("coalesce(orders, 0) != 0 or coalesce(units, 0) != 0 or revenue != 0")).unionByName(before.withColumn("moves", F.lit(False)))
        values = values.withColumns({f: F.sum(f).over(upto).cast(TOTAL_MONEY if f == "revenue" else "long") for f in FIGURES}).where("moves").drop("moves")
        write_snapshot(spark, f"{state}/reports/{group[-1]}", {"rows": values})


def keep_reports_current(spark: SparkSession, tables_dir: str, state: str | None = None, at_once: int = AT_ONCE) -> DataFrame:
    """Apply all batches, keep the three reports up to date, and list the report rows that each batch changed.

    ``state`` is the folder of an earlier run to go on from.
    """
    t = ShopTables(spark, tables_dir)
    state = state or new_location(spark, "reports")
    begin(spark, state, histories(t))
    apply_batches(spark, state, feed_rows(t), t.products, at_once=at_once)
    update_reports(spark, state, t.products, at_once)
    rows = stored_reports(spark, state).where(F.col("at") > F.lit(BEFORE_ALL).cast("timestamp"))
    return rows.select(F.col("at").alias("batch_at"), *KEYS, *FIGURES)
