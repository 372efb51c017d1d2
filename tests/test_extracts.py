"""Loading full extracts: versions open, close and return; loads repeat safely."""

from datetime import datetime

import pytest

from tempora.plans.extracts import history, load_extracts
from tempora.session import new_location

COLUMNS = "entity_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2)"


def test_versions_follow_the_extracts(spark):
    # Made-up order items: 1 stays, 2 changes, 3 leaves and returns, 4 comes late with missing values; one has no key.
    months = [
        [(1, 1, 1, 1, None), (2, 1, 1, 1, None), (3, 1, 1, 1, None), (3, 1, 1, 1, None), (None, 1, 1, 1, None)],
        [(1, 1, 1, 1, None), (2, 1, 1, None, None)],
        [],
        [(1, 1, 1, 1, None), (3, 1, 1, 1, None), (4, None, None, None, None)],
    ]
    state = new_location(spark, "test_extracts")
    day = [datetime(2024, m, 1) for m in range(1, 5)]
    for at, rows in zip(day, months):
        for _ in range(2):
            load_extracts(spark, state, at, {"item_versions": spark.createDataFrame(rows, COLUMNS)})
    with pytest.raises(ValueError):
        load_extracts(spark, state, datetime(2024, 2, 15), {"item_versions": spark.createDataFrame([], COLUMNS)})
    got = [(r.id, r.entity_id, r.quantity, r.valid_from, r.valid_until) for r in history(spark, state, "item_versions").orderBy("id").collect()]
    assert got == [
        (1, 1, 1, day[0], day[2]), (2, 2, 1, day[0], day[1]), (3, 3, 1, day[0], day[1]), (4, 2, None, day[1], day[2]),
        (5, 1, 1, day[3], None), (6, 3, 1, day[3], None), (7, 4, None, day[3], None),
    ]
