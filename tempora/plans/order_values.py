"""How the status, size and value of orders developed, from the order and item histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.versions import by_entity, line_revenue, valid_at
from tempora.schemas import TOTAL_MONEY
from tempora.sources.tables import ShopTables


def timeline(versions: DataFrame, columns: list[str]) -> DataFrame:
    """``entity_id, starts_at, ends_at`` and ``columns`` of the version that counts then: of the valid ones the highest id.

    An entity's stretches don't overlap; times without a valid version are left out.
    """
    v = by_entity(versions)
    bounds = v.select("entity_id", F.explode(F.array("valid_from", "valid_until")).alias("starts_at")).where(F.col("starts_at").isNotNull()).distinct()
    stretches = bounds.withColumn("ends_at", F.lead("starts_at").over(Window.partitionBy("entity_id").orderBy("starts_at")))
    valid = v.join(stretches, "entity_id").where(valid_at(F.col("starts_at")))
    best = valid.groupBy("entity_id", "starts_at", "ends_at").agg(F.max_by(F.struct(*columns), "id").alias("version"))
    return best.select("entity_id", "starts_at", "ends_at", "version.*")


def order_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's longest stretches of unchanged status, item count, units and value.

    Every stretch of an item adds to its order when it starts and is taken off when it ends.  These steps are added up per
    order and instant, and running sums over them give the state at any time.
    """
    t = ShopTables(spark, tables_dir)
    items = timeline(t.item_versions, ["order_id", "quantity", "unit_price"]).where(F.col("order_id").isNotNull())
    nothing = F.lit(None).cast("struct<there: boolean, status: string>")

    def step(at: str, sign: int):
        amount = lambda c, kind: (F.coalesce(c, F.lit(0)) * sign).cast(kind)
        return F.struct(F.col(at).alias("at"), F.lit(sign).cast("bigint").alias("items"), amount(F.col("quantity"), "bigint").alias("units"), amount(line_revenue(), TOTAL_MONEY).alias("value"))

    sizes = items.select("order_id", F.inline(F.array(step("starts_at", 1), step("ends_at", -1)))).withColumn("state", nothing)
    begins = F.struct(F.col("starts_at").alias("at"), F.struct(F.lit(True).alias("there"), "status").alias("state"))
    ends = F.struct(F.col("ends_at").alias("at"), F.struct(F.lit(False).alias("there"), F.lit(None).cast("string").alias("status")).alias("state"))
    states = timeline(t.order_versions, ["status"]).select(F.col("entity_id").alias("order_id"), F.inline(F.array(begins, ends)))
    zero = {"items": F.lit(0).cast("bigint"), "units": F.lit(0).cast("bigint"), "value": F.lit(0).cast(TOTAL_MONEY)}
    # Where one stretch of an order ends and the next begins, the greater state is the one that begins.
    steps = sizes.unionByName(states.withColumns(zero)).where(F.col("at").isNotNull()).groupBy("order_id", "at").agg(
        *(F.sum(c).alias(c) for c in zero), F.max("state").alias("state")
    )
    by_time = Window.partitionBy("order_id").orderBy("at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    now = steps.select("order_id", "at", F.last("state", ignorenulls=True).over(so_far).alias("state"), *(F.sum(c).over(so_far).alias(c) for c in zero))
    now = now.withColumn("all", F.struct("state", *zero))
    changes = now.withColumn("previous", F.lag("all").over(by_time)).where(~F.col("all").eqNullSafe(F.col("previous")))
    return changes.withColumn("ends_at", F.lead("at").over(by_time)).where("state.there").select(
        "order_id", F.col("at").alias("starts_at"), "ends_at", "state.status", "items", "units", F.col("value").cast(TOTAL_MONEY).alias("value")
    )


ORDER_VALUE_HISTORY_SQL = """
with o as (select distinct * from order_versions), i as (select distinct * from item_versions),
t as (select distinct * from (
        select entity_id as order_id, unnest([valid_from, valid_until]) as moment from o
        union all select b.order_id, unnest([a.valid_from, a.valid_until]) from i a join i b using (entity_id)) where moment is not null),
s as (select t.order_id, t.moment, o.status from t join o on o.entity_id = t.order_id and o.valid_from <= t.moment and (o.valid_until is null or t.moment < o.valid_until)
      qualify row_number() over (partition by t.order_id, t.moment order by o.id desc) = 1),
v as (select t.order_id, t.moment, i.order_id as named, i.quantity, i.unit_price
      from t join (select distinct order_id, entity_id from i) m using (order_id)
      join i on i.entity_id = m.entity_id and i.valid_from <= t.moment and (i.valid_until is null or t.moment < i.valid_until)
      qualify row_number() over (partition by t.order_id, t.moment, i.entity_id order by i.id desc) = 1),
l as (select order_id, moment, count(*) as items, coalesce(sum(quantity), 0) as units, coalesce(sum(quantity * unit_price), 0) as value
      from v where named = order_id group by all),
x as (select t.order_id, t.moment, row(s.moment is not null, s.status, coalesce(l.items, 0), coalesce(l.units, 0), coalesce(l.value, 0)) as state,
        s.moment is not null as there, s.status, coalesce(l.items, 0) as items, coalesce(l.units, 0) as units, coalesce(l.value, 0) as value
      from t left join s using (order_id, moment) left join l using (order_id, moment)),
c as (select * from x qualify state is distinct from lag(state) over (partition by order_id order by moment)),
e as (select *, lead(moment) over (partition by order_id order by moment) as ends_at from c)
select order_id, moment as starts_at, ends_at, status, items, units, value from e where there
"""
