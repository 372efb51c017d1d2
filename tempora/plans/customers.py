"""Who a shop's customers are, how much they will order, what they may like, and whose data has to go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.versions import BLANK, current_versions, is_current, not_cancelled
from tempora.operators.components import components
from tempora.operators.snapshots import read_snapshot, write_snapshot
from tempora.plans.reports import MIN_ORDERS, baskets, pairs_in
from tempora.session import cut, new_location
from tempora.sources.tables import ShopTables

PERSONAL = ("first_name", "last_name", "email", "telephone")
INACTIVE_SINCE = dt.date(2022, 1, 1)


def contact_keys(users: DataFrame) -> DataFrame:
    """``entity_id, contact``: emails without surrounding white space and case, telephones by their digits without a leading 372."""
    email = F.lower(F.trim("email", F.lit(BLANK)))
    digits = F.regexp_replace(F.regexp_replace("telephone", "[^0-9]", ""), "^372", "")
    contacts = F.array(F.concat(F.lit("e"), F.nullif(email, F.lit(""))), F.concat(F.lit("t"), F.nullif(digits, F.lit(""))))
    return users.select("entity_id", F.explode(F.array_compact(contacts)).alias("contact")).distinct()


def identities(users: DataFrame) -> DataFrame:
    """``user_id, customer_id, accounts`` for every user of a history.

    Users that ever had the same email or telephone are one customer, also over other users; its id is the smallest
    of theirs.  Each contact links its users to the smallest of them, so a common contact makes no pairs.
    """
    keys = cut(contact_keys(users))
    smallest = keys.groupBy("contact").agg(F.min("entity_id").alias("b"))
    found = components(keys.join(smallest, "contact").select(F.col("entity_id").alias("a"), "b"))
    everyone = users.select(F.col("entity_id").alias("user_id")).distinct()
    known = everyone.join(found, F.col("user_id") == F.col("id"), "left").select("user_id", F.coalesce("component", "user_id").alias("customer_id"))
    accounts = known.groupBy("customer_id").agg(F.count("user_id").alias("accounts"))
    return known.join(accounts, "customer_id").select("user_id", "customer_id", "accounts")


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts that belong to one customer, linked through shared emails and telephones."""
    return identities(ShopTables(spark, tables_dir).user_versions)


def erased_history(users: DataFrame, orders: DataFrame, since: dt.date = INACTIVE_SINCE) -> DataFrame:
    """The users history, one row for each id, with ``erased`` and without the personal data of inactive customers.

    A customer is active if any of their users registered or ordered on or after ``since``.
    """
    users = users.dropDuplicates(["id"])
    known = cut(identities(users))
    active = users.where(F.col("registration_date") >= since).select(F.col("entity_id").alias("user_id"))
    active = active.union(orders.where(F.col("order_date") >= since).select("user_id")).distinct()
    kept = known.join(known.join(active, "user_id").select("customer_id").distinct(), "customer_id").select(F.col("user_id").alias("entity_id"), F.lit(True).alias("_kept"))
    out = users.join(kept, "entity_id", "left").withColumn("erased", F.col("_kept").isNull())
    return out.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL}).select(*users.columns, "erased")


def erase_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the users history without the names, emails and telephones of customers who have long been inactive."""
    t = ShopTables(spark, tables_dir)
    place = write_snapshot(spark, new_location(spark, "erased"), {"users": erased_history(t.user_versions, t.order_versions)})
    return read_snapshot(spark, place, "users").select("id", "entity_id", "erased", *PERSONAL)


# ---------------------------------------------------------------- expected orders

#: The quarter to predict, and how many quarters before it teach the rates.  While a shop grows, the last one teaches best.
QUARTER, LESSONS = dt.date(2024, 10, 1), 1
#: Customers' worth of weight that a wider group's rate has in a narrower one.
WEIGHT = 20


def _months_before(day: dt.date, months: int) -> dt.date:
    n = day.year * 12 + day.month - 1 - months
    return dt.date(n // 12, n % 12 + 1, 1)


def order_counts(users: DataFrame, orders: DataFrame, quarter: dt.date, lessons: int) -> DataFrame:
    """``user_id, lesson, year, recent, orders``: orders in a quarter, in the year and in the three months before it.

    Lesson 0 is the quarter itself, the others end one quarter earlier each.
    """
    day = F.col("order_date")
    count = lambda start, end: F.count(F.when((day >= start) & (day < end), 1))
    named = {}
    for k in range(lessons + 1):
        start = _months_before(quarter, 3 * k)
        named |= {f"year{k}": count(_months_before(start, 12), start), f"recent{k}": count(_months_before(start, 3), start), f"orders{k}": count(start, _months_before(start, -3))}
    counted = orders.groupBy("user_id").agg(*(c.alias(name) for name, c in named.items()))
    rows = users.select(F.col("entity_id").alias("user_id")).join(counted, "user_id", "left").fillna(0)
    parts = [F.struct(F.lit(k).alias("lesson"), *(F.col(f"{c}{k}").alias(c) for c in ("year", "recent", "orders"))) for k in range(lessons + 1)]
    return rows.select("user_id", F.inline(F.array(*parts)))


def expected_rates(counts: DataFrame) -> DataFrame:
    """``year, recent, expected``: the mean number of orders that followed such a past in the lessons.

    For counts that follow a Poisson law the mean is the likeliest rate.  Small groups lean on all with as many orders
    in the year, and those on everyone.
    """
    taught = counts.where("lesson > 0").groupBy("year", "recent").agg(F.sum("orders").alias("a"), F.count("orders").alias("n"))
    total = lambda c, *by: F.sum(c).over(Window.partitionBy(*by))  # one row for each pair of small counts
    overall = (total("a", F.lit(0)) + 1) / (total("n", F.lit(0)) + 1)
    by_year = (total("a", "year") + WEIGHT * overall) / (total("n", "year") + WEIGHT)
    return taught.select("year", "recent", ((F.col("a") + WEIGHT * by_year) / (F.col("n") + WEIGHT)).alias("expected"), by_year.alias("by_year"), overall.alias("overall"))


def expected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders each current user will place in the quarter from October 2024, learned from the quarters before."""
    t = ShopTables(spark, tables_dir)
    orders = current_versions(t.order_versions).where(not_cancelled() & F.col("order_date").isNotNull())
    counts = cut(order_counts(current_versions(t.user_versions), orders, QUARTER, LESSONS))
    rates = cut(expected_rates(counts))
    # A past that no lesson has seen gets the rate of the busiest past below it.
    pasts = counts.where("lesson = 0").select("year", "recent").distinct()
    below = rates.select(F.col("year").alias("_year"), F.col("recent").alias("_recent"), "expected")
    best = pasts.join(below, (F.col("_year") <= F.col("year")) & (F.col("_recent") <= F.col("recent")), "left").groupBy("year", "recent").agg(F.max_by("expected", F.struct("_year", "_recent")).alias("expected"))
    return counts.where("lesson = 0").join(best, ["year", "recent"]).select(
        "user_id", F.col("year").alias("past_orders"), F.col("orders").alias("actual_orders"), F.greatest(F.coalesce("expected", F.lit(0.1)), F.lit(0.001)).alias("expected_orders")
    )


# ---------------------------------------------------------------- recommendations

NEIGHBOURS, RECOMMENDED = 20, 10
#: Owned products whose neighbours one task adds up; each has up to twenty, which take far more memory than it does.
OWNED_AT_ONCE = 50_000


def scores_of(owned: DataFrame, nearest: DataFrame) -> DataFrame:
    """``user_id, product_id, score``: the similarities of each product to those that a user owns, summed; without owned ones.

    An owned product travels with the list of its neighbours, which is taken apart where all of the user's are together.
    """
    tasks = owned.count() // OWNED_AT_ONCE + 1
    near = nearest.groupBy("owned").agg(F.collect_list(F.struct("product_id", "similarity")).alias("near"))
    known = owned.join(near.withColumnRenamed("owned", "product_id"), "product_id", "left").repartition(tasks, "user_id")
    own = F.array(F.struct("product_id", F.lit(None).cast("bigint").alias("similarity")))
    each = known.select("user_id", F.inline(F.concat(own, F.coalesce("near", F.array()))))
    scores = each.groupBy("user_id", "product_id").agg(F.sum("similarity").alias("score"), F.bool_or(F.col("similarity").isNull()).alias("_own"))
    return scores.where("not _own").drop("_own")


def recommend_products(spark: SparkSession, tables_dir: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Up to ten products for each current user that were often bought together with theirs, and that they don't have."""
    t = ShopTables(spark, tables_dir)
    bought = cut(baskets(t))
    holders = bought.groupBy("product_id").agg(F.count("order_id").alias("n"))
    pairs = pairs_in(bought, min_orders)
    both = pairs.select(F.inline(F.array(F.struct(F.col("product_a").alias("owned"), F.col("product_b").alias("product_id"), "orders"), F.struct(F.col("product_b").alias("owned"), F.col("product_a").alias("product_id"), "orders"))))
    similar = both.join(holders, "product_id").join(holders.select(F.col("product_id").alias("owned"), F.col("n").alias("owned_n")), "owned").withColumn("similarity", F.expr("1000000 * orders div (owned_n + n - orders)"))
    nearest = similar.withColumn("place", F.row_number().over(Window.partitionBy("owned").orderBy(F.desc("similarity"), "product_id"))).where(F.col("place") <= NEIGHBOURS)

    users = t.user_versions.where(is_current()).select(F.col("entity_id").alias("user_id")).distinct()
    orders = current_versions(t.order_versions).select(F.col("entity_id").alias("order_id"), "user_id")
    owned = cut(bought.join(orders, "order_id").join(users, "user_id", "left_semi").select("user_id", "product_id").distinct())
    offered = scores_of(owned, nearest.join(t.products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    ranked = offered.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")))
    return ranked.where(F.col("rank") <= RECOMMENDED).select("user_id", "product_id", "rank", "score")
