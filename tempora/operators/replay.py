"""Apply many change batches at once, as per-entity timelines.

Applying batches one after another costs a round of Spark jobs per batch.  The
rules of the batch apply (see :mod:`tempora.operators.batch`) only ever relate
an entity to its own earlier events and to the state of its parent, so the
whole sequence can be decided at once: per entity, windows ordered by batch
find the first accepted insert, the batches where it is current, its first
accepted drop, and the carried-forward values of each successor.  Parents are
resolved first (users, then orders, then items), each through a small table of
"current from / dropped at" instants.  The result equals applying the batches
in ascending ``batch_at`` order, each phase seeing the earlier ones.

Every step is a join or a window keyed by ``entity_id`` (or a parent key), so
work spreads over all entities; no batch, entity or group is gathered in one
task.  New versions are numbered with one dense numbering ordered by batch,
phase (inserts before updates) and entity_id, which equals numbering each
batch after the largest id left by the previous one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.ids import dense_ids
from tempora.functions.versions import is_current, ts_lit
from tempora.operators.batch import DECISION_COLUMNS, OPS, Histories, attributes, typed
from tempora.schemas import ITEMS, ORDERS, USERS, TableSpec
from tempora.session import cut



def _never() -> Column:
    """Stands for "no such batch" in min/max arithmetic."""
    return ts_lit("9999-12-31T00:00:00")


def _always() -> Column:
    """Current before the first batch."""
    return ts_lit("0001-01-01T00:00:00")



@dataclass(frozen=True)
class Replayed:
    """Histories after every batch, with bookkeeping columns.

    ``users``/``orders``/``items`` hold the spec columns plus ``_born`` (batch
    that opened the version, NULL for stored ones), ``_closed`` (batch that
    closed it, NULL if none did) and ``_was_current`` (current before the
    first batch).  ``decisions`` holds every change with its ``reason``.
    """

    users: DataFrame
    orders: DataFrame
    items: DataFrame
    decisions: DataFrame


def _op(name: str) -> Column:
    return F.col("op") == F.lit(name)


def _cand(name: str) -> Column:
    return F.col("reason").isNull() & _op(name)


def _screen(feed: DataFrame, spec: TableSpec) -> DataFrame:
    op = F.col("op")
    invalid = F.col("entity_id").isNull() | ~F.coalesce(op.isin(*OPS), F.lit(False))
    if not spec.droppable:
        invalid = invalid | (op == F.lit("drop"))
    copies = F.count(F.lit(1)).over(Window.partitionBy("batch_at", "op", "entity_id"))
    return feed.withColumn(
        "reason", F.when(invalid, "invalid_change").when(copies > 1, "duplicate_change").otherwise(F.lit(None).cast("string"))
    )


def _facts(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Per entity named in ``keys``: stored at all, and current before the first batch."""
    k = keys.select("entity_id").where(F.col("entity_id").isNotNull()).distinct()
    return (
        history.select("entity_id", "valid_until")
        .join(k, "entity_id")
        .groupBy("entity_id")
        .agg(F.lit(True).alias("_known"), F.max(is_current()).alias("_init_current"))
    )


def _with_facts(d: DataFrame, history: DataFrame) -> DataFrame:
    return (
        d.join(_facts(history, d), "entity_id", "left")
        .withColumn("_known", F.coalesce("_known", F.lit(False)))
        .withColumn("_init_current", F.coalesce("_init_current", F.lit(False)))
    )


def _set_reason(d: DataFrame, when: Column, reason: str) -> DataFrame:
    return d.withColumn("reason", F.when(F.col("reason").isNull() & when, F.lit(reason)).otherwise(F.col("reason")))


def _first(cond: Column) -> Column:
    """Earliest batch of the entity's rows where ``cond`` holds (NULL if none)."""
    return F.min(F.when(cond, F.col("batch_at"))).over(Window.partitionBy("entity_id"))


def _le(a: Column, b: Column) -> Column:
    """a <= b where a NULL means never."""
    return a.isNotNull() & (a <= b)


# ------------------------------------------------------------------ decisions


def _users(feed: DataFrame, hu: DataFrame) -> DataFrame:
    d = _with_facts(_screen(feed, USERS), hu)
    d = _set_reason(d, _op("insert") & F.col("_known"), "entity_exists")
    d = d.withColumn("_ins", _first(_cand("insert")))
    d = _set_reason(d, _op("insert") & (F.col("batch_at") > F.col("_ins")), "entity_exists")
    d = d.withColumn("_start", F.when(F.col("_init_current"), _always()).otherwise(F.col("_ins")))
    return cut(_set_reason(d, _op("update") & ~_le(F.col("_start"), F.col("batch_at")), "not_current"))


def _starts(history: DataFrame, dec: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``key`` -> the instant a parent is current from: _always() if stored current, else its accepted insert."""
    k = keys.select(F.col(key).alias("entity_id")).where(F.col("entity_id").isNotNull()).distinct()
    stored = history.where(is_current()).select("entity_id").join(k, "entity_id").distinct().withColumn("_from", _always())
    inserted = dec.where(_cand("insert")).select("entity_id", F.col("batch_at").alias("_from"))
    return stored.unionByName(inserted).groupBy("entity_id").agg(F.min("_from").alias("_from")).select(
        F.col("entity_id").alias(key), "_from"
    )


def _orders(feed: DataFrame, ho: DataFrame, hu: DataFrame, users: DataFrame) -> DataFrame:
    d = _with_facts(_screen(feed, ORDERS), ho)
    parents = _starts(hu, users, d.where(_op("insert")), "user_id")
    d = d.join(parents, "user_id", "left").withColumnRenamed("_from", "_ustart")
    parent_ok = _le(F.col("_ustart"), F.col("batch_at"))
    d = _set_reason(d, _op("insert") & F.col("_known"), "entity_exists")
    d = d.withColumn("_ins", _first(_cand("insert") & parent_ok))
    d = _set_reason(d, _op("insert") & (F.col("batch_at") > F.col("_ins")), "entity_exists")
    d = _set_reason(d, _op("insert") & (F.col("_ins").isNull() | (F.col("batch_at") < F.col("_ins"))), "parent_not_current")
    d = d.withColumn("_start", F.when(F.col("_init_current"), _always()).otherwise(F.col("_ins")))
    started = _le(F.col("_start"), F.col("batch_at"))
    d = d.withColumn("_drop", _first(_cand("drop") & started))
    d = _set_reason(d, _op("drop") & ~(F.col("batch_at") == F.col("_drop")).eqNullSafe(True), "not_current")
    alive = started & (F.col("_drop").isNull() | (F.col("batch_at") <= F.col("_drop")))
    return cut(_set_reason(d, _op("update") & ~alive, "not_current"))


def _order_drops(orders: DataFrame) -> DataFrame:
    """order_id -> the batch that dropped it."""
    return orders.where(_cand("drop")).select(F.col("entity_id").alias("order_id"), F.col("batch_at").alias("_odrop"))


def _items(feed: DataFrame, hi: DataFrame, ho: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    drops = _order_drops(orders)
    d = _with_facts(_screen(feed, ITEMS), hi)
    by = ["batch_at"] if "batch_at" in products.columns else []
    prices = products.select(F.col("id").alias("product_id"), *by, F.col("price").alias("unit_price"))
    d = d.join(prices, ["product_id", *by], "left")
    parents = _starts(ho, orders, d.where(_op("insert")), "order_id")
    d = d.join(parents, "order_id", "left").join(drops, "order_id", "left")
    b = F.col("batch_at")
    parent_ok = _le(F.col("_from"), b) & (F.col("_odrop").isNull() | (F.col("_odrop") >= b))
    product_ok = F.col("unit_price").isNotNull()
    d = _set_reason(d, _op("insert") & F.col("_known"), "entity_exists")
    d = d.withColumn("_ins", _first(_cand("insert") & parent_ok & product_ok))
    d = _set_reason(d, _op("insert") & (b > F.col("_ins")), "entity_exists")
    early = _op("insert") & (F.col("_ins").isNull() | (b < F.col("_ins")))
    d = _set_reason(d, early & ~parent_ok, "parent_not_current")
    d = _set_reason(d, early, "unknown_product")
    d = cut(d.withColumn("_start", F.when(F.col("_init_current"), _always()).otherwise(F.col("_ins"))))

    # horizon: the first batch whose order cascade leaves the entity with no current row
    stored = (
        hi.where(is_current())
        .select("id", "entity_id", "order_id")
        .join(d.select("entity_id").distinct(), "entity_id")
        .dropDuplicates(["id"])
        .join(drops, "order_id", "left")
        .withColumn("_odrop", F.coalesce("_odrop", _never()))
    )
    stored = cut(stored)
    h_stored = stored.groupBy("entity_id").agg(F.max("_odrop").alias("_h_stored"))
    ins_order = d.where(_cand("insert")).select("entity_id", F.coalesce(F.col("_odrop"), _never()).alias("_h_ins"))
    d = d.join(h_stored, "entity_id", "left").join(ins_order, "entity_id", "left")
    d = d.withColumn("_h0", F.when(F.col("_init_current"), F.col("_h_stored")).otherwise(F.col("_h_ins")))
    alive0 = _le(F.col("_start"), b) & (b < F.coalesce(F.col("_h0"), _always()))
    upd_ok = F.col("product_id").isNull() | product_ok
    d = cut(d.withColumn("_u1", _first(_cand("update") & alive0 & upd_ok)).withColumn("_d0", _first(_cand("drop") & alive0)))
    updated = F.col("_u1").isNotNull() & (F.col("_d0").isNull() | (F.col("_u1") <= F.col("_d0")))

    # the base of the first update: highest-id current row the cascade left open (or this batch's insert)
    firsts = d.where(updated).select("entity_id", "_u1").distinct()
    base_stored = (
        stored.join(firsts, "entity_id")
        .where(F.col("_odrop") > F.col("_u1"))
        .groupBy("entity_id")
        .agg(F.max(F.struct("id", "order_id")).alias("_s"))
        .select("entity_id", F.col("_s.order_id").alias("_base_order"))
    )
    base_ins = d.where(_cand("insert")).select("entity_id", F.col("order_id").alias("_base_order_ins"))
    d = (
        d.join(base_stored, "entity_id", "left")
        .join(base_ins, "entity_id", "left")
        .withColumn("_base_order", F.when(F.col("_init_current"), F.col("_base_order")).otherwise(F.col("_base_order_ins")))
        .drop("_base_order_ins")
        .join(drops.select(F.col("order_id").alias("_base_order"), F.col("_odrop").alias("_h1")), "_base_order", "left")
        .withColumn("_h1", F.coalesce("_h1", _never()))
    )
    d = d.withColumn(
        "_d",
        F.when(updated, _first(_cand("drop") & (b >= F.col("_u1")) & (b < F.col("_h1")))).otherwise(F.col("_d0")),
    )
    alive1 = (b > F.col("_u1")) & (b < F.col("_h1")) & (F.col("_d").isNull() | (b <= F.col("_d")))
    before = alive0 & (F.col("_u1").isNull() | (b < F.col("_u1"))) & (F.col("_d").isNull() | (b <= F.col("_d")))
    is_upd = _op("update")
    accepted_upd = updated & ((b == F.col("_u1")) | (alive1 & upd_ok))
    d = d.withColumn("_acc", accepted_upd)
    d = _set_reason(d, is_upd & ~F.col("_acc") & (before | (updated & alive1)) & ~upd_ok, "unknown_product")
    d = _set_reason(d, is_upd & ~F.col("_acc"), "not_current")
    d = _set_reason(d, _op("drop") & ~(b == F.col("_d")).eqNullSafe(True), "not_current")
    return cut(d), stored


# ------------------------------------------------------------------ versions


def _chain(
    history: DataFrame, dec: DataFrame, spec: TableSpec, base: DataFrame, pair: bool = False
) -> DataFrame:
    """New versions of one table: accepted inserts and one successor per accepted update.

    ``base`` gives per updated entity the stored attributes the first update
    starts from.  Mutable values carry forward as the last non-NULL value over
    the entity's updates in batch order.
    """
    attrs = attributes(spec)
    ins = dec.where(_cand("insert")).select("entity_id", "batch_at", *attrs).withColumn("_phase", F.lit(0))
    upd = dec.where(_cand("update")).select("entity_id", "batch_at", *attrs).withColumn("_phase", F.lit(1))
    seed = base.select("entity_id", *attrs).withColumn("batch_at", _always()).withColumn("_phase", F.lit(-1))
    # an inserted entity starts from its insert row
    rows = seed.unionByName(ins).unionByName(upd)
    w = Window.partitionBy("entity_id").orderBy("batch_at", "_phase").rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    for c in attrs:
        if pair and c in ("product_id", "unit_price"):
            continue
        # immutable values come only from the starting row (stored base or insert)
        src = F.col(c) if c in spec.mutable else F.when(F.col("_phase") <= 0, F.col(c))
        cols.append(F.last(src, ignorenulls=True).over(w).alias(c))
    if pair:
        p = F.when(F.col("product_id").isNotNull(), F.struct("product_id", "unit_price"))
        cols.append(F.last(p, ignorenulls=True).over(w).alias("_pair"))
    out = rows.select("entity_id", "batch_at", "_phase", *cols).where("_phase >= 0")
    if pair:
        out = out.withColumn("product_id", F.col("_pair.product_id")).withColumn("unit_price", F.col("_pair.unit_price")).drop("_pair")
    return out


def _numbered(new: DataFrame, stored: DataFrame) -> DataFrame:
    start = stored.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start"))
    return dense_ids(new, key="entity_id", groups=["batch_at", "_phase"], start=start)


def _events(dec: DataFrame, ops: tuple[str, ...]) -> DataFrame:
    """Accepted closing events per entity: (entity_id, batch_at, _phase) with 1 = update, 2 = drop."""
    e = dec.where(F.col("reason").isNull() & F.col("op").isin(*ops))
    return e.select("entity_id", "batch_at", F.when(_op("update"), 1).otherwise(2).alias("_phase"))


def _close_new(new: DataFrame, events: DataFrame, cascade: Column | None = None) -> DataFrame:
    """valid_until of each new version: the entity's next accepted update or drop (or its cascade)."""
    marks = new.select("entity_id", "batch_at", "_phase", "id").unionByName(
        events.withColumn("id", F.lit(None).cast("bigint"))
    )
    # a successor sorts after the update event that opened it, so only later events close it
    following = Window.partitionBy("entity_id").orderBy("batch_at", "_phase", F.col("id").asc_nulls_first()).rowsBetween(
        1, Window.unboundedFollowing
    )
    nxt = marks.withColumn("_next", F.min(F.when(F.col("id").isNull(), F.col("batch_at"))).over(following)).where(
        F.col("id").isNotNull()
    )
    closed = new.join(nxt.select("id", "_next"), "id")
    end = F.col("_next")
    if cascade is not None:
        end = F.least(F.coalesce(end, _never()), F.coalesce(cascade, _never()))
        end = F.when(end == _never(), F.lit(None)).otherwise(end)
    return closed.withColumn("_closed", end).withColumn("valid_from", F.col("batch_at")).withColumn("valid_until", F.col("_closed"))


def _close_stored(history: DataFrame, first_event: DataFrame, cascade: DataFrame | None = None) -> DataFrame:
    """Stored rows: current ones close at the entity's first accepted event (or their order's cascade)."""
    h = history.join(first_event, "entity_id", "left")
    end = F.col("_first")
    if cascade is not None:
        h = h.join(cascade, "order_id", "left")
        end = F.least(F.coalesce(end, _never()), F.coalesce(F.col("_odrop"), _never()))
        end = F.when(end == _never(), F.lit(None)).otherwise(end)
    return (
        h.withColumn("_was_current", is_current())
        .withColumn("_closed", F.when(is_current(), end))
        .withColumn("valid_until", F.coalesce(F.col("valid_until"), F.col("_closed")))
        .withColumn("_born", F.lit(None).cast("timestamp"))
    )


def _first_event(events: DataFrame) -> DataFrame:
    return events.groupBy("entity_id").agg(F.min("batch_at").alias("_first"))


def _stored_base(history: DataFrame, dec: DataFrame) -> DataFrame:
    """Highest-id stored current row of each entity with an accepted update."""
    keys = dec.where(_cand("update")).select("entity_id").distinct()
    cur = history.where(is_current()).join(keys, "entity_id")
    w = Window.partitionBy("entity_id").orderBy(F.col("id").desc())
    return cur.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _assemble(history: DataFrame, dec: DataFrame, spec: TableSpec, base: DataFrame, stored: DataFrame, drops: DataFrame | None = None) -> DataFrame:
    """Stored rows with their closings plus the numbered new versions (items also close by cascade)."""
    events = _events(dec, ("update", "drop") if spec.droppable else ("update",))
    pair = drops is not None
    new = cut(_numbered(cut(_chain(history, dec, spec, base, pair)), stored))
    if pair:
        new = new.join(drops, "order_id", "left")
    new = _close_new(new, events, F.col("_odrop") if pair else None)
    new = new.withColumn("_born", F.col("batch_at")).withColumn("_was_current", F.lit(False))
    old = _close_stored(history, _first_event(events), drops)
    cols = [*spec.columns, "_born", "_closed", "_was_current"]
    return old.select(*cols).unionByName(new.select(*cols))


def replay(histories: Histories, feeds: dict[str, DataFrame], products: DataFrame, whole: Histories | None = None) -> Replayed:
    """Apply every batch in ``feeds`` (one row per change_id) in ascending ``batch_at`` order.

    ``histories`` must hold one row per id.  They can be cut down to the entities that the changes concern; new ids then
    follow the largest in ``whole``.  ``products`` hold one price for each id, or with ``batch_at`` one for each batch.
    """
    whole = whole or histories
    hu, ho, hi = histories.users, histories.orders, histories.items
    users = _users(feeds["users"], hu)
    orders = _orders(feeds["orders"], ho, hu, users)
    items, _ = _items(feeds["items"], hi, ho, orders, products)

    drops = _order_drops(orders)
    # item successors start from the first update's base row, which the cascade may have narrowed
    upd_items = items.where(_cand("update")).select("entity_id", "_u1").distinct()
    base_rows = (
        hi.where(is_current())
        .join(upd_items, "entity_id")
        .join(drops, "order_id", "left")
        .where(F.col("_odrop").isNull() | (F.col("_odrop") > F.col("_u1")))
    )
    w = Window.partitionBy("entity_id").orderBy(F.col("id").desc())
    i_base = base_rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_odrop", "_u1")
    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = [
            pool.submit(_assemble, hu, users, USERS, _stored_base(hu, users), whole.users),
            pool.submit(_assemble, ho, orders, ORDERS, _stored_base(ho, orders), whole.orders),
            pool.submit(_assemble, hi, items, ITEMS, i_base, whole.items, drops),
        ]
        users_out, orders_out, items_out = (part.result() for part in parts)

    decisions = None
    for d, spec in ((users, USERS), (orders, ORDERS), (items, ITEMS)):
        d = d.withColumn("table_name", F.lit(spec.feed))
        for c in DECISION_COLUMNS:
            if c not in d.columns:
                d = d.withColumn(c, F.lit(None))
        d = d.select(*DECISION_COLUMNS)
        decisions = d if decisions is None else decisions.unionByName(d)
    return Replayed(users_out, orders_out, items_out, typed(decisions))
