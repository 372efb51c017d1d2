"""Shared pieces of the text operators: Arrow passes over documents, word hashes, stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import stored

#: Documents handed to Python at a time; keeps a worker's memory bounded when texts are long.
ROWS_PER_BATCH = 1000
#: Entries of a worker's word caches; a full cache is emptied, so only speed depends on it.
CACHED_WORDS = 300_000

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 2**64)


def arrow_pass(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` in small batches (sets the session's Arrow batch size)."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return df.mapInArrow(work, schema)


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; a missing text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


class Cache(dict):
    """Remembers ``make(key)``; :meth:`trim` empties it once it is full."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value

    def trim(self, most: int = CACHED_WORDS) -> None:
        if len(self) > most:
            self.clear()


_HASHES = Cache(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    _HASHES.trim()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


class _Powers:
    """Powers of an odd constant and of its inverse modulo 2**64, as far as needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 4096)
            up, down = np.full(size, _ODD, np.uint64), np.full(size, _ODD_INVERSE, np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences of 64-bit numbers over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for every run of ``width`` consecutive words, in one pass whatever the width."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _Powers.upto(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mixed((sums[width:] - sums[:n]) * down[:n])


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any span ``[start, start + length)``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:n]) > 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most ``limit`` documents that have a label: ``doc_id, text, label``, stored.

    Which ones is decided by a hash of the id, so the choice repeats.  Only their ids (a bounded number) are broadcast.
    """
    ids = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return stored(documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), "labelled")


def slot_sums(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], rows: int, slots: int) -> np.ndarray:
    """Add up a table of ``rows x slots`` counters that each task fills from its documents.

    Tasks send their non-zero counters, Spark adds them, and the driver gets the table, whose size is fixed.
    """

    def work(batches):
        table = count(batches).ravel()
        at = np.flatnonzero(table)
        for i in range(0, len(at), 65536):
            part = at[i : i + 65536]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(table[part], pa.int64())], ["slot", "n"])

    total = np.zeros(rows * slots, np.int64)
    sums = arrow_pass(df, work, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return total.reshape(rows, slots)


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into one table for each run of equal ``key, block, ask``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("key", "block", "ask")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
        for i, j in zip(cuts, cuts[1:]):
            if last is not None and (keys[i] != last).any():
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            last = keys[i]
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that rows with equal ``keys`` come together, with a number for each such run."""
    held: list[pa.RecordBatch] = []

    def together():
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table.column(c).to_numpy() for c in keys]
        return table, np.cumsum(np.append(0, np.any([c[1:] != c[:-1] for c in columns], axis=0)))

    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(c).to_numpy() for c in keys]
        # Where the batch's last run begins; what came before is complete.
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        begun = bool(held) and all(held[-1].column(c)[-1].as_py() == batch.column(c)[0].as_py() for c in keys)
        cut = changes[-1] if len(changes) else 0
        if cut or held and not begun:
            held.append(batch.slice(0, cut))
            yield together()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield together()
