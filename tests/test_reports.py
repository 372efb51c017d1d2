"""Reports against their DuckDB statements, on clean and dirty tables."""

import glob

import pytest
from pyspark.sql import functions as F

from tempora.functions.versions import month_starts
from tempora.plans import reports as r
from tempora.session import workspace
from tests.oracle import assert_same, duck

CASES = [
    (r.sales_performance, r.SALES_PERFORMANCE_SQL),
    (r.customer_behavior, r.CUSTOMER_BEHAVIOR_SQL),
    (r.product_performance, r.PRODUCT_PERFORMANCE_SQL),
    (r.order_revenue, r.ORDER_REVENUE_SQL),
    (r.daily_revenue, r.DAILY_REVENUE_SQL),
    (r.revenue_by_category_month, r.REVENUE_BY_CATEGORY_MONTH_SQL),
    (r.order_lines_current, r.ORDER_LINES_CURRENT_SQL),
    (r.cancellation_rate, r.CANCELLATION_RATE_SQL),
    (r.revenue_as_of, r.REVENUE_AS_OF_SQL),
    (r.order_book_movements, r.ORDER_BOOK_MOVEMENTS_SQL),
    (r.monthly_status_snapshot, r.MONTHLY_STATUS_SNAPSHOT_SQL),
    (r.basket_size_distribution, r.BASKET_SIZE_DISTRIBUTION_SQL),
    (r.repeat_customers, r.REPEAT_CUSTOMERS_SQL),
    (r.rfm_scores, r.RFM_SCORES_SQL),
    (r.inactive_users, r.INACTIVE_USERS_SQL),
    (r.cohort_retention, r.COHORT_RETENTION_SQL),
    (r.top_products_by_category, r.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (r.basket_pairs, r.BASKET_PAIRS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, job.__name__)


def test_customer_segments_cover_every_current_user(spark, small_dir):
    seg = r.customer_segments(spark, small_dir)
    behaviour = r.customer_behavior(spark, small_dir)
    assert seg.count() == behaviour.count()
    assert seg.where("segment is null").count() == 0


def test_states_are_those_of_the_highest_valid_version(spark):
    rows = [(1, 1, "a", "2024-01-05", "2024-03-01"), (2, 1, "b", "2024-02-01", None), (3, 2, "c", "2024-02-02", "2024-03-01"), (3, 2, "c", "2024-02-02", "2024-03-01")]
    versions = spark.createDataFrame(rows, "id long, entity_id long, name string, valid_from string, valid_until string")
    versions = versions.withColumns({c: F.col(c).cast("timestamp") for c in ("valid_from", "valid_until")})
    got = {e.entity_id: [s and s.name for s in e.states] for e in r._at_each(versions, month_starts("2024-01-01", "2024-03-01"), "name").collect()}
    assert got == {1: [None, "b", "b"], 2: [None, None, None]}


def test_order_book_movements_keep_no_row_for_each_month(spark, small_dir):
    kept = lambda: set(glob.glob(f"{workspace(spark)}/tempora/cut/*"))
    before = kept()
    assert r.order_book_movements(spark, small_dir).count() and kept() == before
