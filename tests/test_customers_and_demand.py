"""Customer identities, erasure, expected orders, recommendations, unusual days, price responses and product sets against plain readings."""

import glob
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.plans import customers, demand
from tempora.session import workspace
from tempora.sources.tables import ShopTables
from tests.oracle import assert_same, duck

BOTH = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


@pytest.fixture
def tables(spark, request, which):
    return request.getfixturevalue(which), ShopTables(spark, request.getfixturevalue(which))


def customers_of(users):
    """Each user's smallest linked user, by union-find."""
    parent = {u.entity_id: u.entity_id for u in users}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    holder = {}
    for u in users:
        email = (u.email or "").strip(" \t\n\v\f\r").lower()
        phone = re.sub("^372", "", re.sub("[^0-9]", "", u.telephone or ""))
        for key in (("e", email), ("t", phone)):
            if key[1]:
                low, high = sorted((root(holder.setdefault(key, u.entity_id)), root(u.entity_id)))
                parent[high] = low
    return {i: root(i) for i in parent}


@BOTH
def test_identities_and_erasure_equal_union_find(spark, tables):
    tables_dir, t = tables
    users, orders = t.user_versions.distinct().collect(), t.order_versions.collect()
    want = customers_of(users)
    sizes = Counter(want.values())
    assert {tuple(r) for r in customers.customer_identities(spark, tables_dir).collect()} == {(i, c, sizes[c]) for i, c in want.items()}
    day = date(2022, 1, 1)
    active = {want[u.entity_id] for u in users if u.registration_date and u.registration_date >= day}
    active |= {want[o.user_id] for o in orders if o.user_id in want and o.order_date and o.order_date >= day}
    got = customers.erase_inactive_customers(spark, tables_dir).collect()
    gone = {u.id: want[u.entity_id] not in active for u in users}
    personal = lambda u: (u.first_name, u.last_name, u.email, u.telephone)
    assert len(got) == len(gone) and {r.id: (r.erased, *personal(r)) for r in got} == {u.id: (gone[u.id], *([None] * 4 if gone[u.id] else personal(u))) for u in users}


def test_long_chains_and_a_common_contact_are_one_customer(spark):
    # Made-up accounts: a chain over changing emails, a thousand with one telephone, and some without contacts.
    rows = [(i, f" A{i}@x.ee ", None) for i in range(100)] + [(i + 1, f"a{i}@X.ee", "n/a") for i in range(100)]
    rows += [(i, None, "+372 555-123" if i % 2 else "555123") for i in range(1000, 2000)] + [(i, " ", "+372") for i in range(3000, 3005)]
    got = customers.identities(spark.createDataFrame(rows, "entity_id long, email string, telephone string")).collect()
    assert Counter((r.customer_id, r.accounts) for r in got) == {(0, 101): 101, (1000, 1000): 1000, **{(i, 1): 1 for i in range(3000, 3005)}}


def test_expected_orders_beat_plain_guesses(spark, small_dir):
    rows = customers.expected_orders(spark, small_dir).collect()
    loss = lambda guess: sum(guess(r) - r.actual_orders * math.log(guess(r)) for r in rows)
    mean = sum(r.past_orders for r in rows) / 4 / len(rows)
    assert min(r.expected_orders for r in rows) > 0
    assert loss(lambda r: r.expected_orders) < min(loss(lambda r: max(r.past_orders / 4, 0.1)), loss(lambda r: mean))


def test_later_orders_teach_nothing(spark):
    # Made-up orders; only those of the predicted quarter differ.
    users = spark.range(50).withColumnRenamed("id", "entity_id")
    early = spark.range(400).select((F.col("id") * F.col("id") % 50).alias("user_id"), F.expr("date_add(date'2023-01-01', int(id * 1.5))").alias("order_date"))
    late = spark.range(90).select(F.lit(1).cast("long").alias("user_id"), F.expr("date_add(date'2024-10-01', int(id))").alias("order_date"))
    learn = lambda orders: sorted(map(tuple, customers.expected_rates(customers.order_counts(users, orders, customers.QUARTER, 4)).collect()))
    assert learn(early) == learn(early.union(late))


def plain_baskets(t):
    newest = lambda rows: {r.entity_id: r for r in sorted(rows, key=lambda r: r.id) if r.valid_until is None}
    orders = newest(t.order_versions.collect())
    found = defaultdict(set)
    for i in newest(t.item_versions.collect()).values():
        if i.order_id in orders and (orders[i.order_id].status or "").strip().lower() != "cancelled":
            found[i.order_id].add(i.product_id)
    return found, orders


@BOTH
def test_product_sets_equal_intersections(spark, tables):
    tables_dir, t = tables
    found, _ = plain_baskets(t)
    holders = defaultdict(set)
    for order, products in found.items():
        for p in products:
            holders[p].add(order)
    want = {}

    def extend(products, orders):
        for p in holders:
            if p > products[-1] and len(both := orders & holders[p]) >= 5:
                if len(products) >= 2:
                    want[(*products, p)] = len(both)
                extend((*products, p), both)

    for p, orders in holders.items():
        if len(orders) >= 5:
            extend((p,), orders)
    got = demand.product_sets(spark, tables_dir).collect()
    assert {tuple(r.products): r.orders for r in got} == want and len(got) == len(want)
    for r in got:
        chance = math.prod(len(holders[p]) / len(found) for p in r.products)
        assert r.size == len(r.products) and math.isclose(r.support, r.orders / len(found)) and math.isclose(r.lift, r.support / chance)


def test_product_sets_of_many_sizes(spark):
    # Made-up baskets: five hold the same seven products, five more hold four of them.
    rows = [(o, p) for o in range(10) for p in range(7 if o < 5 else 4)]
    got = demand.frequent_sets(spark.createDataFrame(rows, "order_id long, product_id long"), 5).collect()
    assert len(got) == sum(math.comb(7, k) for k in range(3, 8)) and {r.orders for r in got if max(r.products) < 4} == {10}


def test_product_sets_delete_the_baskets_pairs(spark):
    files = lambda: {f for job in ("held_pairs", "held_sets") for f in glob.glob(f"{workspace(spark).removeprefix('file:')}/tempora/{job}/*/*.parquet")}
    # Made-up baskets.
    rows = spark.createDataFrame([(o, p) for o in range(5) for p in range(5)], "order_id long, product_id long")
    sets = demand.frequent_sets(rows, 5)
    assert sets.count() == 16 and not files()


@BOTH
def test_recommendations_equal_a_plain_reading(spark, tables):
    tables_dir, t = tables
    found, orders = plain_baskets(t)
    holders, pairs = Counter(p for b in found.values() for p in b), Counter((a, b) for basket in found.values() for a in basket for b in basket if a != b)
    near = defaultdict(list)
    for (a, b), n in pairs.items():
        if n >= 3:
            near[a].append((-(1_000_000 * n // (holders[a] + holders[b] - n)), b))
    owned, catalog = defaultdict(set), {p.id for p in t.products.collect()}
    users = {u.entity_id for u in t.user_versions.collect() if u.valid_until is None}
    for order, products in found.items():
        owned[orders[order].user_id] |= products
    want = set()
    for user in users & owned.keys():
        scores = Counter()
        for p in owned[user]:
            for s, b in sorted(near[p])[:20]:
                scores[b] -= s
        ranked = sorted((-s, p) for p, s in scores.items() if p in catalog and p not in owned[user])[:10]
        want |= {(user, p, k + 1, -s) for k, (s, p) in enumerate(ranked)}
    assert want and {tuple(r) for r in customers.recommend_products(spark, tables_dir).collect()} == want


def test_neighbours_are_added_up_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(customers, "OWNED_AT_ONCE", 10)
    owned = spark.range(100).select((F.col("id") % 20).alias("user_id"), (F.col("id") % 5 + F.col("id") % 4 * 5).alias("product_id")).distinct()
    nearest = spark.createDataFrame([(p, q, 10 * p + q) for p in range(20) for q in (p + 1, 50)], "owned long, product_id long, similarity long")
    scores = customers.scores_of(owned, nearest)
    want = Counter()
    have = {tuple(r) for r in owned.collect()}
    for user, p in have:
        want.update({(user, q): 10 * p + q for q in (p + 1, 50) if (user, q) not in have})
    assert {(r.user_id, r.product_id): r.score for r in scores.collect()} == want
    assert scores.rdd.getNumPartitions() == len(have) // 10 + 1


@BOTH
def test_unusual_days_match_sql(spark, tables):
    assert_same(demand.unusual_sales_days(spark, tables[0]), duck(tables[0]), demand.UNUSUAL_SALES_DAYS_SQL, "unusual_sales_days")


def test_planted_days_are_found_and_weekends_are_not(spark):
    # Made-up revenue: weekends bring five times as much; one day fails and one doubles.
    rows = spark.range(366).select(F.expr("date_add(date'2024-01-01', int(id))").alias("order_date")).withColumn("revenue", F.when(F.weekday("order_date") > 4, 500).otherwise(100) + F.day("order_date") % 7)
    rows = rows.withColumn("revenue", F.when(F.col("order_date") == "2024-05-15", 0).when(F.col("order_date") == "2024-08-10", 1000).otherwise(F.col("revenue")))
    got = {str(r.sale_date): r.score for r in demand.unusual_days(rows).collect()}
    assert got.keys() == {"2024-05-15", "2024-08-10"} and got["2024-05-15"] < 0 < got["2024-08-10"]
    tenfold = {str(r.sale_date): r.score for r in demand.unusual_days(rows.withColumn("revenue", F.col("revenue") * 10)).collect()}
    assert all(math.isclose(tenfold[d], score) for d, score in got.items())
