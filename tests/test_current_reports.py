"""Reports kept up to date by changes against full reports on the histories after a batch."""

import datetime as dt

import pytest

from tempora.operators import batch_state
from tempora.plans import current_reports, reports
from tempora.schemas import SPECS
from tempora.session import new_location
from tempora.sources.tables import ShopTables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_equal_full_ones_after_batches(spark, request, which, monkeypatch):
    tables_dir, state = request.getfixturevalue(which), new_location(spark, "kept")
    write, stored = current_reports.write_snapshot, []

    def stop(spark, place, tables):
        if len(stored) == 2:
            raise RuntimeError("stopped")
        stored.append(write(spark, place, tables))

    monkeypatch.setattr(current_reports, "write_snapshot", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        current_reports.keep_reports_current(spark, tables_dir, state, at_once=24)
    monkeypatch.setattr(current_reports, "write_snapshot", write)
    changes = current_reports.keep_reports_current(spark, tables_dir, state, at_once=24)
    assert changes.count() == changes.select("batch_at", *current_reports.KEYS).distinct().count() > 100

    done = [c.batch for c in batch_state.commits(spark, state)]
    values = current_reports.stored_reports(spark, state).collect()
    for n in (9, 30, len(done) - 1):
        place, upto = new_location(spark, "tables"), dt.datetime.strptime(done[n], "%Y%m%dT%H%M%S%f")
        after = batch_state.histories(spark, state, before=done[n + 1] if n + 1 < len(done) else None)
        for spec in SPECS:
            getattr(after, spec.name).write.parquet(f"{place}/{spec.history}.parquet")
        ShopTables(spark, tables_dir).products.write.parquet(f"{place}/products.parquet")
        kept = {}
        for r in sorted(values, key=lambda r: r["at"]):
            if r["at"] <= upto:
                kept[tuple(r[k] for k in current_reports.KEYS)] = tuple(r[f] for f in current_reports.FIGURES)
        full = {("sales", r.month, r.shipping_city, None, None): (r.orders, r.units, r.revenue) for r in reports.sales_performance(spark, place).collect()}
        full |= {("customers", None, None, r.user_id, None): (r.orders, None, r.spend) for r in reports.customer_behavior(spark, place).where("orders > 0").collect()}
        full |= {("products", None, None, None, r.product_id): (None, r.units, r.revenue) for r in reports.product_performance(spark, place).collect() if r.units or r.revenue}
        assert {k: v for k, v in kept.items() if any(v)} == full
