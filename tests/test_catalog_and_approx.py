"""Catalog parsing against a JSON reading of the same responses, and approximate aggregates against exact ones."""

import json
from decimal import Decimal

import duckdb
import pytest

from tempora.plans import approx
from tempora.streaming import arrivals
from tests.oracle import assert_same, duck


def _python_records(tables_dir):
    """Brute-force reading of catalog_responses with Python's json module."""
    con = duckdb.connect()
    rows = con.execute(
        f"select distinct response_id, fetched_at, status, body from read_parquet('{tables_dir}/catalog_responses.parquet')"
    ).fetchall()
    verdicts, records = {}, []
    for rid, fetched, status, body in rows:
        if status != 200:
            verdicts[rid] = "http_status"
            continue
        try:
            doc = json.loads(body, parse_float=Decimal)
        except ValueError:
            doc = None
        if not isinstance(doc, list) or not all(isinstance(x, dict) for x in doc):
            verdicts[rid] = "bad_json"
            continue
        for pos, rec in enumerate(doc):
            rid_ok = isinstance(rec.get("id"), int) and not isinstance(rec.get("id"), bool)
            price = rec.get("price")
            price_ok = isinstance(price, (int, Decimal)) and not isinstance(price, bool) and price >= 0
            text_ok = isinstance(rec.get("title"), str) and isinstance(rec.get("category"), str)
            reason = None if rid_ok and price_ok and text_ok else ("missing_id" if not rid_ok else "bad_price" if not price_ok else "bad_text")
            records.append((rid, fetched, pos, rec.get("id") if rid_ok else None, reason, rec, price))
    return verdicts, records


def test_change_volume_matches_sql(spark, odd_dir):
    assert_same(arrivals.change_volume(spark, odd_dir), duck(odd_dir), arrivals.CHANGE_VOLUME_SQL, "change_volume")


EXACT_BUYERS = """
with co as (select * from (select distinct * from order_versions) where valid_until is null
            qualify row_number() over (partition by entity_id order by id desc) = 1),
ci as (select * from (select distinct * from item_versions) where valid_until is null
       qualify row_number() over (partition by entity_id order by id desc) = 1)
select i.product_id, count(distinct o.user_id) as buyers, sum(i.quantity) as units from ci i join co o on o.entity_id = i.order_id
where lower(trim(o.status)) is distinct from 'cancelled' group by 1
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_buyers_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = {r[0]: r[1] for r in duck(tables_dir).execute(EXACT_BUYERS).fetchall()}
    got = {r.product_id: r.buyers for r in approx.approx_distinct_buyers(spark, tables_dir).collect()}
    for pid, n in exact.items():
        if n < 100:
            assert got[pid] == n
        else:
            assert abs(got[pid] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    units = {r[0]: r[2] for r in duck(tables_dir).execute(EXACT_BUYERS).fetchall() if r[2] is not None}
    total = sum(units.values())
    got = {r.product_id: r.units for r in approx.approx_top_products(spark, tables_dir).collect()}
    for pid, u in units.items():
        if u >= 0.01 * total:
            assert abs(got[pid] - u) <= 0.02 * u
        if u < 0.005 * total:
            assert pid not in got
