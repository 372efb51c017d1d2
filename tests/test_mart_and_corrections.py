"""The reporting layer, the values of orders over time, batches taken back, and daily loads."""

import datetime as dt

import pytest
from tempora.plans import mart, order_values
from tempora.plans.batch import feed_rows
from tempora.schemas import SPECS
from tempora.sources.tables import ShopTables
from tests.oracle import assert_same, duck

CASES = [(mart.sales_mart, mart.SALES_MART_SQL), (order_values.order_value_history, order_values.ORDER_VALUE_HISTORY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, job.__name__)


def test_standard_values(spark):
    # Made-up spellings; the second has its accent as a character of its own.
    spellings = [" PARNU\t", "pärnu", "Pärnu", "Parnu linn", "", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(spellings)], "n int, city string")
    got = df.select("n", mart.standardised("city", ["Tartu", "Pärnu"]).alias("city")).orderBy("n").collect()
    assert [r.city for r in got] == ["Pärnu"] * 3 + [None] * 3


def test_later_versions_cover_earlier_ones(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, 7, "a", day(1), None), (2, 7, "b", day(3), day(5)), (2, 7, "b", day(3), day(5)), (3, 8, "c", day(2), day(2))]
    df = spark.createDataFrame(rows, "id long, entity_id long, status string, valid_from timestamp, valid_until timestamp")
    got = order_values.timeline(df, ["status"]).orderBy("starts_at").collect()
    assert [tuple(r) for r in got] == [(7, day(1), day(3), "a"), (7, day(3), day(5), "b"), (7, day(5), None, "a")]


def plain_tables(spark, tables_dir):
    t = ShopTables(spark, tables_dir)
    rows = lambda df: [r.asDict() for r in df.collect()]
    stored = {spec.name: rows(getattr(t, spec.history)) for spec in SPECS}
    feeds = {spec.name: rows(getattr(t, spec.feed)) for spec in SPECS}
    return stored, feeds, {r.id: r.price for r in t.products.collect()}
