"""The reporting layer: a sales fact table with standardised values, and its user and product dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.versions import BLANK, current_versions, line_revenue
from tempora.operators.snapshots import read_snapshot, write_snapshot
from tempora.plans.history import ORDERS_USER_AS_OF_SQL, orders_user_as_of
from tempora.schemas import CITIES, ORDER_STATUSES, PAYMENT_METHODS, SHIPPING_CITIES
from tempora.session import new_location
from tempora.sources.tables import ShopTables

#: The columns that are standardised, and their allowed values.
STANDARD = {"status": ORDER_STATUSES, "payment_method": PAYMENT_METHODS, "shipping_city": SHIPPING_CITIES, "user_city": CITIES}


def standardised(column: str, allowed: list[str]) -> Column:
    """The allowed value that the column's text equals but for case, accents and surrounding white space, or NULL."""
    text = F.col(column)
    plain = F.collate(F.trim(text, F.lit(BLANK)), "UNICODE_CI_AI")
    out = F.when(text.isin(allowed), text)
    for value in allowed:
        out = out.when(plain == F.lit(value), F.lit(value))
    return out


def build_mart(spark: SparkSession, tables_dir: str) -> str:
    """Write ``users`` (every version), ``products``, ``sales`` and ``not_standard`` as one snapshot.

    ``not_standard`` counts the fact rows behind each stored value that has no standard form.
    """
    t = ShopTables(spark, tables_dir)
    orders = current_versions(t.order_versions).select(F.col("entity_id").alias("order_id"), "order_date", "status", "payment_method", "shipping_city")
    buyers = orders_user_as_of(spark, tables_dir).select("order_id", "user_version_id", "user_city")
    known = t.products.select(F.col("id").alias("product_id"), F.lit(True).alias("in_catalog")).distinct()
    # Orders meet their buyers and get their standard values before the far more numerous items join them.
    orders = orders.join(buyers, "order_id", "left").withColumns({f"{c}_as_stored": F.col(c) for c in STANDARD})
    orders = orders.withColumns({c: standardised(c, allowed) for c, allowed in STANDARD.items()})
    lines = current_versions(t.item_versions).join(orders, "order_id").join(known, "product_id", "left")
    sales = lines.select(
        F.col("entity_id").alias("item_id"), "order_id", "user_version_id", "product_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        "order_date", *STANDARD, "quantity", "unit_price", line_revenue().alias("revenue"), *(f"{c}_as_stored" for c in STANDARD),
    )
    location = write_snapshot(spark, new_location(spark, "sales_facts"), {"sales": sales})
    sales = read_snapshot(spark, location, "sales")
    odd = F.array(*(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.col(f"{c}_as_stored").alias("value"))) for c in STANDARD))
    report = sales.select(F.explode(odd).alias("x")).where("x.value is not null").groupBy("x.column", "x.value").agg(F.count("*").alias("rows"))
    return write_snapshot(
        spark,
        new_location(spark, "sales_mart"),
        {
            "users": t.user_versions.dropDuplicates(["id"]).withColumnRenamed("id", "user_version_id"),
            "products": t.products.withColumnRenamed("id", "product_id"),
            "sales": sales.drop(*(f"{c}_as_stored" for c in STANDARD)),
            "not_standard": report,
        },
    )


def sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the reporting layer and return its fact table: one row per current item of a current order."""
    return read_snapshot(spark, build_mart(spark, tables_dir), "sales")


def _standard_sql(column: str, source: str) -> str:
    plain = lambda x: f"strip_accents(lower({x}))"
    cases = " ".join(f"when {plain(f'''trim({source}, ' \t\n\v\f\r')''')} = {plain(repr(v))} then '{v}'" for v in STANDARD[column])
    return f"case {cases} end as {column}"


_CUR = "(select * from (select distinct * from {t}) where valid_until is null qualify row_number() over (partition by entity_id order by id desc) = 1)"
SALES_MART_SQL = f"""
select i.entity_id as item_id, i.order_id, b.user_version_id, i.product_id, i.product_id is not null and i.product_id in (select id from products) as in_catalog,
  o.order_date, {_standard_sql('status', 'o.status')}, {_standard_sql('payment_method', 'o.payment_method')},
  {_standard_sql('shipping_city', 'o.shipping_city')}, {_standard_sql('user_city', 'b.user_city')},
  i.quantity, i.unit_price, i.quantity * i.unit_price as revenue
from {_CUR.format(t='item_versions')} i join {_CUR.format(t='order_versions')} o on o.entity_id = i.order_id
left join ({ORDERS_USER_AS_OF_SQL}) b on b.order_id = o.entity_id
"""
