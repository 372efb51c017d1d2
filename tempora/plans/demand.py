"""What moves sales: unusual days, responses to price, and products that are bought together in threes and more."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.versions import ts_lit
from tempora.plans.catalog import catalog_price_history
from tempora.plans.reports import DAILY_REVENUE_SQL, baskets, daily_revenue, pairs_in
from tempora.schemas import TOTAL_MONEY
from tempora.session import cut, discard, stored
from tempora.sources.tables import ShopTables

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-12-31"
#: Weeks on each side that tell what a day should bring, and how many spreads make a day unusual.
WEEKS, UNUSUAL = 4, 3.5


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(revenue: DataFrame, first: str = FIRST_DAY, last: str = LAST_DAY) -> DataFrame:
    """``sale_date, revenue, expected, score`` of days far from the median of the same weekday in the weeks around them.

    ``revenue`` has a row for each ``order_date`` with sales.  The spread comes from the median difference too, so a few
    unusual days don't hide each other.  The calendar is small whatever the sales.
    """
    spark = revenue.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("sale_date"))
    days = days.join(revenue.select(F.col("order_date").alias("sale_date"), "revenue"), "sale_date", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(TOTAL_MONEY))
    weekday = Window.partitionBy(F.dayofweek("sale_date")).orderBy("sale_date")
    value = F.col("revenue").cast("double")
    around = F.concat(F.collect_list(value).over(weekday.rowsBetween(-WEEKS, -1)), F.collect_list(value).over(weekday.rowsBetween(1, WEEKS)))
    days = cut(days.withColumn("expected", _median(around)))
    spread = days.agg((1.4826 * F.median(F.abs(value - F.col("expected")))).alias("spread"))
    far = days.crossJoin(F.broadcast(spread)).where(F.abs(value - F.col("expected")) > UNUSUAL * F.col("spread"))
    return far.select("sale_date", "revenue", "expected", F.try_divide(value - F.col("expected"), F.col("spread")).alias("score"))


def unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of 2024 whose revenue is far from what the weekday and the weeks around it lead one to expect."""
    return unusual_days(daily_revenue(spark, tables_dir))


UNUSUAL_SALES_DAYS_SQL = f"""
with r as (select order_date, revenue from ({DAILY_REVENUE_SQL})),
d as (select x::date as sale_date, coalesce(r.revenue, 0)::double as v
      from range(date '{FIRST_DAY}', date '{LAST_DAY}' + 1, interval 1 day) t(x) left join r on r.order_date = x::date),
e as (select a.sale_date, a.v, median(b.v) as expected from d a join d b
      on b.sale_date <> a.sale_date and abs(b.sale_date - a.sale_date) <= 28 and (b.sale_date - a.sale_date) % 7 = 0 group by all),
s as (select 1.4826 * median(abs(v - expected)) as spread from e)
select sale_date, v as revenue, expected, case when spread > 0 then (v - expected) / spread end as score from e, s where abs(v - expected) > 3.5 * spread
"""

# ---------------------------------------------------------------- response to price

PRICES_UNTIL = "2025-01-01T00:00:00+00:00"


def responses(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """How daily sales follow the price: ``product_id, periods, units, slope, elasticity``.

    ``periods`` has ``product_id, price, begins, ends``, ``sales`` has ``product_id, sold_at, units``.  The line goes
    through the rate of each period, weighted by its length.
    """
    spans = periods.where("ends > begins")
    per_instant = sales.groupBy("product_id", "sold_at").agg(F.sum("units").alias("units"))
    inside = (F.col("sold_at") >= F.col("begins")) & (F.col("sold_at") < F.col("ends"))
    sold = spans.join(per_instant, "product_id").where(inside).groupBy("product_id", "begins").agg(F.sum("units").alias("units"))
    days = (F.unix_micros("ends") - F.unix_micros("begins")) / 86_400_000_000
    rows = spans.join(sold, ["product_id", "begins"], "left").select("product_id", F.col("price").cast("double").alias("price"), F.coalesce("units", F.lit(0)).alias("units"), days.alias("days"))
    # Differences from the weighted means keep the sums exact enough.
    all_of = Window.partitionBy("product_id")
    mean = lambda c: F.sum(c).over(all_of) / F.sum("days").over(all_of)
    rows = rows.withColumns({"mean_price": mean(F.col("price") * F.col("days")), "mean_rate": mean("units")})
    off = F.col("price") - F.col("mean_price")
    sums = rows.groupBy("product_id").agg(
        F.count("price").alias("periods"), F.sum("units").cast("long").alias("units"), F.first("mean_price").alias("mean_price"), F.first("mean_rate").alias("mean_rate"),
        F.sum(off * (F.col("units") - F.col("mean_rate") * F.col("days"))).alias("both"), F.sum(off * off * F.col("days")).alias("square"), (F.min("price") < F.max("price")).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.col("both") / F.col("square"))
    return sums.select("product_id", "periods", "units", slope.alias("slope"), F.when(F.col("units") > 0, F.try_divide(slope * F.col("mean_price"), F.col("mean_rate"))).alias("elasticity"))


def price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's daily sales respond to its catalog price, over all periods up to 2025."""
    runs = catalog_price_history(spark, tables_dir)
    following = F.lead("first_seen").over(Window.partitionBy("product_id").orderBy("run_no"))
    end = ts_lit(PRICES_UNTIL)
    periods = runs.select("product_id", "price", F.col("first_seen").alias("begins"), F.least(F.coalesce(following, end), end).alias("ends"))
    first = ShopTables(spark, tables_dir).item_versions.groupBy("entity_id").agg(F.min_by(F.struct("product_id", "valid_from", "quantity"), "id").alias("v"))
    return responses(periods, first.select("v.product_id", F.col("v.valid_from").alias("sold_at"), F.coalesce("v.quantity", F.lit(0)).alias("units")))


# ---------------------------------------------------------------- sets of products

MIN_SET_ORDERS = 5


def frequent_sets(bought: DataFrame, min_orders: int) -> DataFrame:
    """``products, size, orders``: sets of three and more products that at least ``min_orders`` baskets hold.

    Level by level: a basket's frequent set is extended by a later product of the basket that forms frequent pairs with
    its first and its last member.  Sets below the limit go before the next level, as no larger set can be frequent.
    """
    pairs = stored(pairs_in(bought, min_orders).select("product_a", "product_b"), "pairs")
    paired = bought.join(pairs.select(F.explode(F.array("product_a", "product_b")).alias("product_id")).distinct(), "product_id", "left_semi")
    side = lambda name: paired.select("order_id", F.col("product_id").alias(name))
    # Pairs are formed inside each basket, never from all partners that a product has elsewhere.
    held = side("product_a").join(side("product_b"), "order_id").where("product_a < product_b")
    held = stored(held.join(pairs, ["product_a", "product_b"], "left_semi").select("order_id", "product_a", "product_b"), "held_pairs")
    level = held.select("order_id", F.array("product_a", "product_b").alias("products"))
    out = last = None
    while True:
        ends = level.withColumns({"product_a": F.element_at("products", -1), "first": F.get("products", F.lit(0))})
        wider = ends.join(held, ["order_id", "product_a"]).join(pairs.select(F.col("product_a").alias("first"), "product_b"), ["first", "product_b"])
        wider = wider.select("order_id", F.concat("products", F.array("product_b")).alias("products"))
        counts = stored(wider.groupBy("products").agg(F.count("order_id").alias("orders")).where(F.col("orders") >= min_orders), "product_sets")
        out = counts if out is None else out.union(counts)
        if counts.isEmpty():
            discard(pairs, held, *([] if last is None else [last]))
            return out.select("products", F.size("products").alias("size"), "orders")
        level = stored(wider.join(counts, "products", "left_semi"), "held_sets")
        if last is not None:
            discard(last)
        last = level


def product_sets(spark: SparkSession, tables_dir: str, min_orders: int = MIN_SET_ORDERS) -> DataFrame:
    """Sets of three and more products that are often bought together, with support and lift."""
    bought = stored(baskets(ShopTables(spark, tables_dir)), "baskets")
    total = bought.agg(F.count_distinct("order_id").alias("n"))
    sets = frequent_sets(bought, min_orders)
    share = bought.groupBy("product_id").agg(F.count("order_id").alias("c")).crossJoin(F.broadcast(total)).select("product_id", F.ln(F.col("c") / F.col("n")).alias("log_share"))
    chance = sets.select("products", F.explode("products").alias("product_id")).join(share, "product_id").groupBy("products").agg(F.sum("log_share").alias("log_chance"))
    support = F.col("orders") / F.col("n")
    return sets.join(chance, "products").crossJoin(F.broadcast(total)).select("products", "size", "orders", support.alias("support"), F.exp(F.ln(support) - F.col("log_chance")).alias("lift"))
