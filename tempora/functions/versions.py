"""Expressions and helpers for type 2 version tables.

Every history has ``id`` (one version), ``entity_id`` (the business key) and
the validity ``[valid_from, valid_until)``; ``valid_until`` is NULL while the
version is current.  Rows that repeat an ``id`` are exact copies and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.schemas import TOTAL_MONEY


def is_current() -> Column:
    return F.col("valid_until").isNull()


def valid_at(ts: Column) -> Column:
    """Half-open validity: starts at ``valid_from``, ends just before ``valid_until``."""
    return (F.col("valid_from") <= ts) & (F.col("valid_until").isNull() | (ts < F.col("valid_until")))


def ts_lit(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


#: What counts as white space around a value.
BLANK = " \t\n\v\f\r"


def normalized(col: str | Column) -> Column:
    """Trimmed, lower-cased text, the form statuses and cities are compared in."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(BLANK)))


def not_cancelled(col: str = "status") -> Column:
    """True unless the status reads 'cancelled' once trimmed and lower-cased (NULL is not cancelled)."""
    return ~normalized(col).eqNullSafe(F.lit("cancelled"))


def line_revenue() -> Column:
    """quantity * unit_price as an exact decimal; NULL when either is NULL."""
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(TOTAL_MONEY)


def money_sum(c: Column) -> Column:
    """Exact decimal sum that reads 0.00 when nothing was summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_MONEY)


def by_entity(versions: DataFrame) -> DataFrame:
    """Versions hash-clustered on ``entity_id`` with repeated rows removed.

    The de-duplication runs inside the ``entity_id`` exchange, so a following
    per-entity window or aggregate needs no second shuffle.
    """
    return versions.repartition("entity_id").dropDuplicates(["entity_id", "id"])


def highest_id(df: DataFrame, keys: list[str] | str = "entity_id", order: str = "id") -> DataFrame:
    """The row with the highest ``order`` per key (one row, also among copies)."""
    keys = [keys] if isinstance(keys, str) else keys
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_versions(versions: DataFrame) -> DataFrame:
    """Per entity with a current row, that current row with the highest id.

    The filter on ``valid_until`` reaches the Parquet scan; the top-1 per
    entity is pre-aggregated before the shuffle by Spark's window group limit.
    """
    return highest_id(versions.where(is_current()))


def iso_instant(c: str | Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss+00:00``, truncated to whole seconds (session in UTC)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.date_trunc("second", c), "yyyy-MM-dd'T'HH:mm:ssxxx")


def month_starts(first: str, last: str) -> list[dt.datetime]:
    """First instants of each month from ``first`` to ``last`` (ISO dates, inclusive)."""
    start = dt.date.fromisoformat(first)
    end = dt.date.fromisoformat(last)
    out = []
    y, m = start.year, start.month
    while dt.date(y, m, 1) <= end:
        out.append(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
