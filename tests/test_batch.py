"""The batch apply against a plain reading of its rules, and the loaders."""

import pytest

from tempora.functions.ids import dense_ids
from tempora.operators import batch_state
from tempora.plans import batch as b
from tempora.schemas import SPECS
from tempora.sources.tables import ShopTables
from tests.batches import read_batches
from tests.oracle import assert_same, duck


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(spark, request):
    """A tables folder with a plain reading of all its batches, and of the earliest one."""
    tables_dir = request.getfixturevalue(request.param)
    t = ShopTables(spark, tables_dir)
    rows = lambda df: [r.asDict() for r in df.collect()]
    stored = {spec.name: rows(getattr(t, spec.history)) for spec in SPECS}
    feeds = {spec.name: rows(getattr(t, spec.feed)) for spec in SPECS}
    prices = {r.id: r.price for r in t.products.collect()}
    first = min(c["batch_at"] for changes in feeds.values() for c in changes)
    earliest = {name: [c for c in changes if c["batch_at"] == first] for name, changes in feeds.items()}
    return tables_dir, read_batches(stored, feeds, prices), read_batches(stored, earliest, prices)


def _values(dicts, cols):
    return sorted((tuple(d[c] for c in cols) for d in dicts), key=repr)


REFUSED = ["table_name", "change_id", "entity_id", "op", "reason"]


def test_earliest_batch_jobs_are_consistent(spark, small_dir):
    users = b.apply_batch_users(spark, small_dir)
    assert users.count() == users.select("id").distinct().count()
    items = b.apply_batch_items(spark, small_dir)
    assert items.where("valid_until is null").groupBy("entity_id").count().where("count > 1").count() <= (
        ShopTables(spark, small_dir).item_versions.where("valid_until is null").groupBy("entity_id").count().where("count > 1").count()
    )


@pytest.mark.parametrize(
    "job,sql",
    [
        (b.assign_ids, b.ASSIGN_IDS_SQL),
        (b.initial_load_users, b.INITIAL_LOAD_USERS_SQL),
        (b.initial_load_orders, b.INITIAL_LOAD_ORDERS_SQL),
        (b.initial_load_items, b.INITIAL_LOAD_ITEMS_SQL),
        (b.snapshot_write, b.SNAPSHOT_WRITE_SQL),
    ],
    ids=["assign_ids", "initial_load_users", "initial_load_orders", "initial_load_items", "snapshot_write"],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_loaders_match_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, job.__name__)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_ids_equal_a_global_numbering(spark, partitions):
    # keys spread unevenly, with a far outlier, to stress the range cut
    keys = [(k,) for k in list(range(1, 500, 7)) + list(range(10_000, 10_050)) + [2**40]]
    df = spark.createDataFrame(keys, "k bigint").repartition(partitions)
    got = sorted((r.k, r.id) for r in dense_ids(df, key="k", start=10).collect())
    assert got == [(k, 10 + i) for i, (k,) in enumerate(sorted(keys))]


def test_numbering_spreads_common_and_far_values(spark):
    # Made-up keys: half of the rows share one value, and one lies far out.
    rows = [(1 if i % 2 else i, i) for i in range(4000)] + [(2**50, 4000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint")
    got = sorted((r.k, r.t, r.id) for r in dense_ids(df, key="k", ties=["t"]).collect())
    assert got == [(k, t, i + 1) for i, (k, t) in enumerate(sorted(rows))]


def test_applying_a_batch_moves_no_whole_history(spark, small_dir):
    t = ShopTables(spark, small_dir)
    after = batch_state.histories(spark, b.earliest_batch_state(spark, small_dir))
    touched = batch_state.touched(after, b.feed_rows(t))
    assert 0 < touched.items.count() < after.items.count()
    plan = after.items._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_repeated_rows_go_without_moving_the_others(spark):
    rows = spark.createDataFrame([(i % 90, f"city {i % 90}") for i in range(100)], "id long, city string")
    (once,) = batch_state.one_per_id([rows])
    assert sorted(tuple(r) for r in once.collect()) == [(i, f"city {i}") for i in range(90)]
    plan = once._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "LeftAnti" in plan and plan.count("Exchange hashpartitioning") == 1  # that of the rows that repeat
