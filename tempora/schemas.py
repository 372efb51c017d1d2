"""Schemas of the stored tables and the per-table rules of the type 2 histories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Allowed values of the enumerated attributes, as the shop defines them.
GENDERS = ["M", "W", "not defined"]
CITIES = ["Tallinn", "Tartu", "Narva", "Pärnu", "Viljandi", "Võru", "Kuressaare", "Jõhvi"]
ORDER_STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled"]
PAYMENT_METHODS = ["card", "bank_transfer", "cash_on_delivery"]
SHIPPING_CITIES = ["Tallinn", "Tartu", "Narva", "Pärnu", "Jõhvi"]

MONEY = T.DecimalType(12, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

_KEYS = [T.StructField("id", T.LongType()), T.StructField("entity_id", T.LongType())]
_VALIDITY = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_until", T.TimestampType())]

USER_ATTRS = [
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("telephone", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registration_date", T.DateType()),
]
ORDER_ATTRS = [
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_city", T.StringType()),
]
ITEM_ATTRS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
]

USER_VERSIONS = T.StructType(_KEYS + USER_ATTRS + _VALIDITY)
ORDER_VERSIONS = T.StructType(_KEYS + ORDER_ATTRS + _VALIDITY)
ITEM_VERSIONS = T.StructType(_KEYS + ITEM_ATTRS + _VALIDITY)

_CHANGE_HEAD = [
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("entity_id", T.LongType()),
]
USER_CHANGES = T.StructType(_CHANGE_HEAD + USER_ATTRS)
ORDER_CHANGES = T.StructType(_CHANGE_HEAD + ORDER_ATTRS)
ITEM_CHANGES = T.StructType(_CHANGE_HEAD + ITEM_ATTRS[:3])

RATING = T.StructType([T.StructField("rate", T.DoubleType()), T.StructField("count", T.LongType())])
PRODUCTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("rating", RATING),
    ]
)
CATALOG_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_at", T.TimestampType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

SCHEMAS = {
    "user_versions": USER_VERSIONS,
    "order_versions": ORDER_VERSIONS,
    "item_versions": ITEM_VERSIONS,
    "user_changes": USER_CHANGES,
    "order_changes": ORDER_CHANGES,
    "item_changes": ITEM_CHANGES,
    "products": PRODUCTS,
    "catalog_responses": CATALOG_RESPONSES,
}


@dataclass(frozen=True)
class TableSpec:
    """What the batch apply needs to know about one history table."""

    name: str  # short name used in snapshots: users, orders, items
    history: str  # stored history table
    feed: str  # change feed table
    columns: tuple[str, ...]  # history columns, in stored order
    mutable: tuple[str, ...]  # attributes an update may set
    required: tuple[str, ...]  # attributes an insert must carry
    parent: str | None  # foreign key that must point at a current parent on insert
    droppable: bool


USERS = TableSpec(
    name="users",
    history="user_versions",
    feed="user_changes",
    columns=tuple(USER_VERSIONS.fieldNames()),
    mutable=("email", "telephone", "city"),
    required=("first_name", "last_name", "email", "age", "gender", "city", "registration_date"),
    parent=None,
    droppable=False,
)
ORDERS = TableSpec(
    name="orders",
    history="order_versions",
    feed="order_changes",
    columns=tuple(ORDER_VERSIONS.fieldNames()),
    mutable=("status", "shipping_city"),
    required=("user_id", "order_date", "status", "payment_method", "shipping_city"),
    parent="user_id",
    droppable=True,
)
ITEMS = TableSpec(
    name="items",
    history="item_versions",
    feed="item_changes",
    columns=tuple(ITEM_VERSIONS.fieldNames()),
    mutable=("quantity", "product_id"),
    required=("order_id", "product_id", "quantity"),
    parent="order_id",
    droppable=True,
)
SPECS = (USERS, ORDERS, ITEMS)
