"""The rules by which a batch of changes is applied to the three type 2 histories.

Phases run in this order, each seeing the earlier ones: user inserts, user
updates, order inserts, item inserts, order updates, order drops with their
cascade to items, item updates, item drops.  A change is refused with the
first matching reason:

  invalid_change      NULL entity_id, an op other than exactly insert/update/drop, or a user drop
  duplicate_change    another change in the same feed and batch has the same op and entity_id (all copies)
  entity_exists       insert of an entity_id the history already holds
  not_current         update or drop of an entity with no current version at its phase
  parent_not_current  order insert whose user, or item insert whose order, is not current then
  unknown_product     item insert without a known product, or an update naming an unknown one

Accepted inserts open a version; updates close every current version of the
entity and open a successor that takes the change's non-NULL values and
carries the rest from the highest-id current version; drops close without a
successor.  New versions start at the batch instant and are numbered after the
largest existing id: inserts first, then updates, each by entity_id.

:mod:`tempora.operators.replay` carries them out; here are the types it shares
with its callers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.schemas import ITEM_VERSIONS, ITEMS, ORDER_VERSIONS, ORDERS, USER_VERSIONS, USERS, TableSpec

OPS = ("insert", "update", "drop")


@dataclass(frozen=True)
class Histories:
    users: DataFrame
    orders: DataFrame
    items: DataFrame


def attributes(spec: TableSpec) -> list[str]:
    return [c for c in spec.columns if c not in ("id", "entity_id", "valid_from", "valid_until")]


#: Every change of the three feeds with its decision: ``reason`` is NULL when it was accepted.
DECISION_COLUMNS = (
    ["table_name", "change_id", "batch_at", "received_at", "op", "entity_id"]
    + attributes(USERS)
    + attributes(ORDERS)
    + attributes(ITEMS)
    + ["reason"]
)


def typed(decisions: DataFrame) -> DataFrame:
    """Decisions with the attribute types of the histories."""
    types = {f.name: f.dataType for s in (USER_VERSIONS, ORDER_VERSIONS, ITEM_VERSIONS) for f in s.fields}
    return decisions.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in decisions.columns])


def rejects_of(decisions: DataFrame) -> DataFrame:
    """Refused changes with their first reason."""
    return decisions.where(F.col("reason").isNotNull()).select("table_name", "change_id", "batch_at", "entity_id", "op", "reason")
