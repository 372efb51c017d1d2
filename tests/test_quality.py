"""Quality checks against their DuckDB statements, on clean and dirty tables."""

import pytest

from tempora.plans import quality as q
from tests.oracle import assert_same, duck

CASES = [
    (q.domain_violations, q.DOMAIN_VIOLATIONS_SQL),
    (q.duplicate_emails, q.DUPLICATE_EMAILS_SQL),
    (q.order_size_violations, q.ORDER_SIZE_VIOLATIONS_SQL),
    (q.history_violations, q.HISTORY_VIOLATIONS_SQL),
    (q.change_feed_violations, q.CHANGE_FEED_VIOLATIONS_SQL),
    (q.redelivered_changes, q.REDELIVERED_CHANGES_SQL),
    (q.late_changes, q.LATE_CHANGES_SQL),
    (q.item_price_drift, q.ITEM_PRICE_DRIFT_SQL),
    (q.unknown_references, q.UNKNOWN_REFERENCES_SQL),
    (q.repair_histories, q.REPAIR_HISTORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, job.__name__)
