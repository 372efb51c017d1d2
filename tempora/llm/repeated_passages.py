"""Remove passages that an earlier document already holds, found by suffixes dealt out by prefix.

A suffix is the text from one word on, of which only the first ``width`` words count, as a hash.  Suffixes are dealt out
by their first words: a prefix that too many suffixes share is extended by another word, up to three, and then split
by the hash.  In each group, called a subtree, equal hashes are a passage that repeats.

A block is a range of document ids with about equally much text.  It sends each different suffix once, however often it
holds it, so a passage that a third of all documents share reaches its subtree once a block.

Suffixes travel in packs, each with the block of every suffix.  A task deals what it has gathered to at most ``FAN``
packs; if there are more subtrees or blocks than that, packs are gathered and dealt again.  So the number of packs follows
the amount of text, in whatever order the documents come.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tempora.llm.common import arrow_pass, covered, slot_sums, stored, utf8, window_hashes, word_hashes

WIDTH = 13
#: Suffixes that a subtree holds, and characters that a block of documents holds, about.
SUBTREE, BLOCK = 500_000, 4_000_000
#: Packs that a task deals to at a time, and suffixes that it gathers before.
FAN, GATHERED = 1024, 2_000_000
#: Up to three words tell prefixes apart, each by five bits of its hash.
_WORDS, _BITS = 3, 5
_CELLS = 1 << (_WORDS * _BITS)
_LOW = np.uint64(48)
_CHUNK = re.compile(rb"[\x20\t-\r]*[^\x20\t-\r]+")


def suffixes(text: bytes, width: int) -> np.ndarray:
    """Each suffix of at least ``width`` words as a number: the upper bits are its prefix, the lower hash ``width`` words."""
    hashes = word_hashes(text.split())
    whole = window_hashes(hashes, width)
    n = len(whole)
    cell = np.zeros(n, np.uint64)
    for i in range(min(_WORDS, width)):
        cell = (cell << np.uint64(_BITS)) | (hashes[i : i + n] >> np.uint64(64 - _BITS))
    return (cell << _LOW) | (whole >> np.uint64(16))


def subtrees(counts: np.ndarray, most: int) -> np.ndarray:
    """The first subtree of each cell, and at the end the number of subtrees.

    A prefix with over ``most`` suffixes is extended; small neighbours share a subtree.  A cell that is still too large
    has several subtrees: all numbers up to the next cell's.
    """
    sums = np.concatenate([[0], np.cumsum(counts)])
    nodes = [(0, _CELLS)]
    cuts = []
    while nodes:
        a, b = nodes.pop()
        if sums[b] - sums[a] <= most or b - a == 1:
            cuts.append(a)
        else:
            size = (b - a) >> _BITS
            nodes += [(i, i + size) for i in range(a, b, size)]
    cuts = sorted(cuts) + [_CELLS]
    tree, number, held, parts = np.zeros(_CELLS + 1, np.int64), 0, 0, 1
    for a, b in zip(cuts, cuts[1:]):
        n = sums[b] - sums[a]
        if held and held + n > most:
            number, held = number + parts, 0
        tree[a:b] = number
        held += n
        parts = max(1, -(-held // most))
    tree[_CELLS] = number + parts
    return tree


def without_repeats(documents: DataFrame, width: int = WIDTH, subtree: int = SUBTREE, block: int = BLOCK, fan: int = FAN) -> DataFrame:
    """``document struct, remaining string, n_words long, n_removed long`` for every row; the struct holds all its columns.

    A word goes if it lies in a run of ``width`` words that also stands in a document with a smaller id.  What repeats
    is judged on the texts as they came.  ``remaining`` keeps the white space before each word that stays; a text that
    loses nothing is unchanged, a missing one stays missing.  A row without an id is left as it is and spares no other.
    Rows with equal ids don't count against each other.
    """

    def count(batches):
        table = np.zeros(_CELLS, np.int64)
        for batch in batches:
            cells = [suffixes(t, width) >> _LOW for t in utf8(batch.column("text"))]
            table += np.bincount(np.concatenate(cells).astype(np.int64), minlength=_CELLS) if cells else 0
        return table

    named = documents.where("doc_id is not null").select("doc_id", "text")
    tree = subtrees(slot_sums(named, count, 1, _CELLS)[0], subtree)
    edges = first_ids(named, block)
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    rows = in_blocks(rows.withColumn("id", F.col("document.doc_id").cast("double")), edges)

    texts = rows.where("id is not null").select("block", F.col("document.text").alias("text"))
    found = dealt(sent(texts, tree, width, fan), lambda keys, owners: subtree_of(keys, tree), int(tree[-1]), fan)
    repeated = found.groupBy("to").applyInArrow(lambda table: _repeats(table, steps(len(edges) + 1, fan)[0]), PACK)
    repeated = dealt(repeated, lambda keys, owners: owners, len(edges) + 1, fan)
    schema = StructType([rows.schema["document"], StructField("remaining", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return rows.select("document", "block").groupBy("block").cogroup(repeated.groupBy("to")).applyInArrow(lambda left, right: _removed(left, right, width), schema)


def first_ids(named: DataFrame, size: int) -> list[float]:
    """The ids at which blocks begin, but for the first block: one number for each ``size`` characters of text.

    A running sum of text lengths in the order of ids decides, so a block holds about ``size`` characters or one longer
    document, wherever the long documents are.
    """
    lengths = named.groupBy("doc_id").agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0)).alias("n"))
    lengths = stored(lengths.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "lengths")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = lengths.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    end = F.col("base") + F.sum("n").over(Window.partitionBy("part").orderBy("doc_id"))
    blocks = lengths.join(F.broadcast(bases), "part").select("doc_id", F.floor(end / size).alias("block"))
    return sorted(set(map(float, blocks.groupBy("block").agg(F.min("doc_id").alias("first")).toArrow()["first"].to_pylist())))[1:]


def in_blocks(rows: DataFrame, edges: list[float]) -> DataFrame:
    """Replace the number ``id`` by the ``block`` it belongs to; rows without an id are spread over all blocks."""
    anywhere = F.pmod(F.xxhash64("document"), F.lit(len(edges) + 1))
    if not edges:
        return rows.withColumn("block", F.lit(0).cast("long"))
    found = Bucketizer(splits=[float("-inf"), *edges, float("inf")], inputCol="id", outputCol="place", handleInvalid="keep").transform(rows)
    return found.withColumn("block", F.when(F.col("id").isNull(), anywhere).otherwise(F.col("place").cast("long"))).drop("place")


#: Suffixes under way to ``to``, with the block of each.
PACK = "to long, keys binary, owners binary"


def steps(targets: int, fan: int) -> list[int]:
    """How many neighbouring targets share a pack after each dealing; one in the end."""
    sizes = [1]
    while sizes[0] * fan < targets:
        sizes.insert(0, sizes[0] * fan)
    return sizes


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, which compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _packs(keys: list[np.ndarray], owners: list[np.ndarray], target: Callable, step: int) -> Iterator[pa.RecordBatch]:
    """One pack for each ``step`` targets; what a block holds several times goes once."""
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))
    keys, owners = keys[new], owners[new]
    to = target(keys, owners) // step
    order = np.argsort(to, kind="stable")
    keys, owners, to = keys[order], owners[order], to[order]
    cuts = [0, *(np.flatnonzero(np.diff(to)) + 1), len(keys)]
    for i in range(0, len(cuts) - 1, 256):
        part = list(zip(cuts[i : i + 256], cuts[i + 1 : i + 257]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([to[a] for a, _ in part], pa.int64()), pa.array([_planes(keys[a:b]) for a, b in part], pa.binary()), pa.array([_planes(owners[a:b]) for a, b in part], pa.binary())],
            ["to", "keys", "owners"],
        )


def _gathered(found: Iterable[tuple[np.ndarray, np.ndarray]], target: Callable, step: int) -> Iterator[pa.RecordBatch]:
    keys, owners, held = [], [], 0
    for key, owner in found:
        if len(key):
            keys.append(key)
            owners.append(owner)
            held += len(key)
        if held >= GATHERED:
            yield from _packs(keys, owners, target, step)
            keys, owners, held = [], [], 0
    if held:
        yield from _packs(keys, owners, target, step)


def subtree_of(keys: np.ndarray, tree: np.ndarray) -> np.ndarray:
    """The subtree of each suffix: a cell has all numbers up to the next one's, chosen by the hash's upper bits."""
    cells = (keys >> _LOW).astype(np.int64)
    parts = (tree[np.searchsorted(tree, tree[:-1], side="right")] - tree[:-1]).astype(np.uint64)
    part = (((keys >> np.uint64(16)) & np.uint64(0xFFFFFFFF)) * parts[cells]) >> np.uint64(32)
    return tree[cells] + part.astype(np.int64)


def sent(texts: DataFrame, tree: np.ndarray, width: int, fan: int) -> DataFrame:
    """The suffixes of ``block, text``, dealt for the first time."""

    def work(batches):
        found = (
            (keys, np.full(len(keys), number, np.int32))
            for batch in batches
            for number, text in zip(batch.column("block").to_pylist(), utf8(batch.column("text")))
            for keys in [suffixes(text, width)]
        )
        return _gathered(found, lambda keys, owners: subtree_of(keys, tree), steps(int(tree[-1]), fan)[0])

    return arrow_pass(texts, work, PACK)


def dealt(packs: DataFrame, target: Callable, targets: int, fan: int) -> DataFrame:
    """Gather and deal packs again until each is for one target."""
    for step in steps(targets, fan)[1:]:

        def work(batches, step=step):
            found = ((_numbers(k, np.uint64), _numbers(o, np.int32)) for batch in batches for k, o in zip(batch.column("keys").to_pylist(), batch.column("owners").to_pylist()))
            return _gathered(found, target, step)

        packs = arrow_pass(packs.repartition("to"), work, PACK)
    return packs


def _repeats(table: pa.Table, step: int) -> pa.Table:
    """Of one subtree, the suffixes that begin like one of an earlier block, in packs for the blocks that hold them."""
    keys = np.concatenate([_numbers(k, np.uint64) for k in table["keys"].to_pylist()])
    owners = np.concatenate([_numbers(o, np.int32) for o in table["owners"].to_pylist()])
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    # A run of equal keys is a node as deep as the width; all blocks but its first hold a repeat.
    later = np.flatnonzero((keys[1:] == keys[:-1])) + 1
    run = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    least = owners[run[np.searchsorted(run, later, side="right") - 1]]
    later = later[owners[later] > least]
    packs = _packs([keys[later]], [owners[later]], lambda keys, owners: owners.astype(np.int64), step) if len(later) else []
    return pa.Table.from_batches(packs, pa.schema([("to", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary())]))


def _removed(rows: pa.Table, repeated: pa.Table, width: int) -> pa.Table:
    """A block's documents without what an earlier document of this or another block holds."""
    documents = rows["document"].combine_chunks()
    if isinstance(documents, pa.ChunkedArray):
        documents = pa.concat_arrays(documents.chunks) if documents.num_chunks else pa.array([], documents.type)
    ids = np.array([-1 if i is None else i for i in documents.field("doc_id").to_pylist()], np.int64)
    named = np.array([i is not None for i in documents.field("doc_id").to_pylist()], bool)
    texts = utf8(documents.field("text"))
    order = np.argsort(ids, kind="stable")
    keys = [suffixes(texts[i], width) if named[i] else np.empty(0, np.uint64) for i in order]
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
    owner = np.repeat(ids[order], sizes)
    elsewhere = np.unique(np.concatenate([np.empty(0, np.uint64), *(_numbers(k, np.uint64) for k in repeated["keys"].to_pylist())]))
    again = np.zeros(len(keys), bool)
    if len(elsewhere):
        again = elsewhere[np.minimum(np.searchsorted(elsewhere, keys), len(elsewhere) - 1)] == keys
    if len(keys):
        by_key = np.argsort(keys, kind="stable")
        new = np.append(True, keys[by_key][1:] != keys[by_key][:-1])
        first = owner[by_key][np.flatnonzero(new)[np.cumsum(new) - 1]]
        again[by_key] |= first < owner[by_key]
    ends = np.cumsum(sizes)
    remaining, n_words, n_removed = [None] * len(ids), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for place, i in enumerate(order):
        text = texts[i]
        n_words[i] = len(text.split())
        starts = np.flatnonzero(again[ends[place] - sizes[place] : ends[place]])
        if len(starts):
            gone = covered(starts, width, n_words[i])
            n_removed[i] = gone.sum()
            text = b"".join(chunk for chunk, out in zip(_CHUNK.findall(text), gone) if not out)
        remaining[i] = text
    missing = documents.field("text").is_null().to_numpy(zero_copy_only=False)
    remaining = pa.array(remaining, pa.binary(), mask=missing).cast(pa.string())
    return pa.table({"document": documents, "remaining": remaining, "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)})
