"""Join documents whose sets of word n-grams are nearly equal, exactly, by what is known of other sets.

1. All n-grams are ordered, those in many documents last.  Two sets that are similar enough share one among their first
   few, so only those are put into an index: a list for each n-gram of the sets that hold it and at which position.
2. In a list, sets at the same position form a block.  From its position and sizes follows how much a block's sets can
   still share with a given set, so whole blocks are skipped.
3. Each set is first compared with one other set of its lists, the hub.  What it lacks of the hub and has beyond it is
   kept.  Sets with the same hub are then compared by these few differences instead of their whole contents.
4. Sets that are known to be connected aren't compared again.  Rounds go on until no pair is open.

Before any comparison, bitmaps of parities bound a pair's similarity from above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.common import arrow_pass, slot_sums, stored, utf8, whole_runs
from tempora.llm.graph import joined
from tempora.llm.near_duplicates import full_sets, parity, runs, shingles
from tempora.operators.components import components
from tempora.session import discard

#: Counters that tell frequent n-grams from rare ones.  Others that share a counter only cost time.
_COUNTER_BITS = 18
#: Members of a list that are compared at a time.
BLOCK = 2048


def prefix_size(n: int, percent: int) -> int:
    """How many of a set's first n-grams surely hold one of any similar set's first n-grams."""
    return n - -(-percent * n // 100) + 1


def indexed(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Stored: ``doc_id, n_shingles``, a digest of the set (``same``), its first n-grams in order and its ``parity``."""
    slot = lambda grams: (grams >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)

    def count(batches):
        table = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            # Repeats within a text count too: the order only has to be the same for all sets.
            grams = [runs(t, width) for t in utf8(batch.column("text"))]
            table += np.bincount(slot(np.concatenate(grams)), minlength=len(table)) if grams else 0
        return table

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    common = slot_sums(texts.select("text"), count, 1, 1 << _COUNTER_BITS)[0].astype(np.int32)

    def work(batches):
        for batch in batches:
            sets = [shingles(t, width) for t in utf8(batch.column("text"))]
            firsts = []
            for grams in sets:
                # The n-grams are sorted, so a stable sort breaks ties alike in every set.
                order = np.argsort(common[slot(grams)], kind="stable")[: prefix_size(len(grams), percent)]
                firsts.append(grams[order].view(np.int64) if len(grams) else None)
            made = lambda make, kind: pa.array([make(g) if len(g) else None for g in sets], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), made(lambda g: xxhash.xxh3_128_digest(g.tobytes()), pa.binary()), pa.array(firsts, pa.list_(pa.int64())), made(parity, pa.binary())],
                ["doc_id", "n_shingles", "same", "firsts", "parity"],
            )

    return stored(arrow_pass(texts, work, "doc_id long, n_shingles long, same binary, firsts array<long>, parity binary"), "indexed")


def similar_sets(documents: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents are linked if ``100 * intersection >= percent * union`` of their sets of ``width`` words, A-Z in lower case; a
    shorter text is one n-gram.  ``component_id`` is the smallest id that links lead to.  Missing, empty and blank texts
    and rows without an id are linked with nothing.  Repeated rows get equal results; an id that stands for several
    texts gets the smallest component of any.
    """
    whole = indexed(documents, width, percent)
    rows = stored(whole.select("doc_id", "n_shingles", "same"), "rows")
    named = rows.where("doc_id is not null and same is not null")
    first = F.min_by(F.struct("n_shingles", "firsts", "parity"), "doc_id")
    heads = whole.where("doc_id is not null and same is not null").groupBy("same").agg(F.min("doc_id").alias("id"), first.alias("first"))
    heads = stored(heads.select("same", "id", F.col("first.n_shingles").alias("n"), "first.firsts", "first.parity"), "heads")
    discard(whole)
    shared, known = _lists(heads), stored(heads.drop("firsts"), "known")
    discard(heads)
    firsts = known.select("same", "id")
    labels = _connected(documents, shared, known.drop("same"), width, percent)
    placed = firsts.join(labels, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    found = named.select(F.col("doc_id").alias("id"), "same").join(placed, "same").groupBy("id").agg(F.min("component").alias("component"))
    return rows.join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _lists(heads: DataFrame) -> DataFrame:
    """Stored: ``id, place, gram, hub`` for the first n-grams that several sets have among theirs."""
    postings = heads.select("id", F.posexplode("firsts").alias("place", "gram"))
    # A window moves each posting once; most n-grams are in one set only and go here.
    of = Window.partitionBy("gram")
    return stored(postings.withColumns({"hub": F.min("id").over(of), "most": F.max("id").over(of)}).where("hub < most").drop("most"), "lists")


def _connected(documents: DataFrame, shared: DataFrame, known: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, component`` of the different sets that are linked with another one."""
    folded = stored(_folded(known), "folded")
    pairs = shared.where("id != hub").select("id", "hub").distinct()
    pairs = stored(_possible(_with_parity(pairs, folded), percent), "pairs").select("id", "hub")
    hubs = _possible(_with_parity(pairs, known), percent).groupBy("id").agg(F.max_by("hub", F.struct("shared", -F.col("hub"))).alias("hub"))
    differences = _differences(documents, stored(hubs, "hubs"), width)
    close = 100 * (F.col("hub_n") - F.col("n_less")) >= percent * (F.col("hub_n") + F.col("n_more"))
    labels = stored(components(differences.where(close).select(F.col("id").alias("a"), F.col("hub").alias("b"))), "components")

    most = 16
    while True:
        found = stored(_open_pairs(shared, folded, labels, percent, most), "pairs")
        pairs = found.where("a is not null").distinct().select(F.col("a").alias("id"), F.col("b").alias("hub"))
        pairs = stored(_possible(_with_parity(pairs, known), percent).select(F.col("id").alias("a"), F.col("hub").alias("b")), "pairs")
        if pairs.isEmpty():
            return labels
        links = _linked(documents, pairs, differences, width, percent)
        labels = joined(labels, links) if not links.isEmpty() else labels
        if found.where("a is null").isEmpty():
            return labels
        most *= 16


def _at_most(n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """An upper bound of what sets of ``n`` and ``m`` n-grams share: each bit in which parities differ costs one."""
    return (n + m - np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64)) // 2


def _bits(column: pa.Array, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(rows, -1)


def _with_parity(pairs: DataFrame, known: DataFrame) -> DataFrame:
    return pairs.join(known, "id").join(known.select(F.col("id").alias("hub"), F.col("n").alias("hub_n"), F.col("parity").alias("hub_parity")), "hub")


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """``id, hub`` that may be similar, with the most they can have in common."""

    def work(batches):
        for batch in batches:
            if len(batch):
                n, m = batch.column("n").to_numpy(), batch.column("hub_n").to_numpy()
                most = _at_most(n, m, _bits(batch.column("parity"), len(n)), _bits(batch.column("hub_parity"), len(n)))
                out = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hub"), pa.array(most / (n + m - most))], ["id", "hub", "shared"])
                yield out.filter(pa.array(100 * most >= percent * (n + m - most)))

    return arrow_pass(pairs.select("id", "n", "parity", "hub", "hub_n", "hub_parity"), work, "id long, hub long, shared double")


def _sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Stored: ``id, grams``, the whole sets of the documents in ``ids``."""
    return stored(full_sets(documents, ids, width), "sets")


def _differences(documents: DataFrame, hubs: DataFrame, width: int) -> DataFrame:
    """Stored for each ``id, hub``: what the set lacks of its hub (``less``) and has beyond it (``more``), with their sizes."""
    sets = _sets(documents, hubs.select(F.explode(F.array("id", "hub")).alias("id")), width)

    def work(batches):
        for batch in batches:
            found = []
            for x, h in zip(batch.column("grams").to_pylist(), batch.column("hub_grams").to_pylist()):
                x, h = np.frombuffer(x, np.uint64), np.frombuffer(h, np.uint64)
                less, more = np.setdiff1d(h, x, assume_unique=True), np.setdiff1d(x, h, assume_unique=True)
                found.append((len(h), len(less), len(more), less.tobytes(), more.tobytes()))
            columns = zip(*found) if found else [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hub"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", "hub", "hub_n", "n_less", "n_more", "less", "more"])

    both = hubs.join(sets, "id").join(sets.select(F.col("id").alias("hub"), F.col("grams").alias("hub_grams")), "hub")
    found = arrow_pass(both.select("id", "hub", "grams", "hub_grams"), work, "id long, hub long, hub_n long, n_less long, n_more long, less binary, more binary")
    found = stored(found, "differences")
    discard(sets)
    return found


def _linked(documents: DataFrame, pairs: DataFrame, differences: DataFrame, width: int, percent: int) -> DataFrame:
    """Stored: the pairs ``a, b`` that are similar enough, by their differences from a common hub, else by their whole sets."""
    of = lambda side: differences.select(F.col("id").alias(side), F.col("hub").alias(f"hub_{side}"), F.col("hub_n").alias(f"n_{side}"), F.col("less").alias(f"less_{side}"), F.col("more").alias(f"more_{side}"))
    near = pairs.join(of("a"), "a").join(of("b"), "b").where("hub_a = hub_b")
    near = stored(near.select("a", "b", F.col("n_a").alias("n"), "less_a", "less_b", "more_a", "more_b"), "near")

    def derived(batches):
        for batch in batches:
            close = []
            for n, *parts in zip(*(c.to_pylist() for c in batch.columns[2:])):
                less_a, less_b, more_a, more_b = (np.frombuffer(x, np.uint64) for x in parts)
                common = lambda x, y: len(np.intersect1d(x, y, assume_unique=True))
                both = n - len(less_a) - len(less_b) + common(less_a, less_b) + common(more_a, more_b)
                union = 2 * n - len(less_a) - len(less_b) + len(more_a) + len(more_b) - both
                close.append(100 * both >= percent * union)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(close, pa.bool_()))

    def compared(batches):
        for batch in batches:
            close = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                close.append(100 * both >= percent * (len(x) // 8 + len(y) // 8 - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(close, pa.bool_()))

    far = stored(pairs.join(near, ["a", "b"], "left_anti"), "far")
    links = arrow_pass(near, derived, "a long, b long")
    if far.isEmpty():
        return stored(links.distinct(), "links")
    sets = _sets(documents, far.select(F.explode(F.array("a", "b")).alias("id")), width)
    whole = far.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")
    links = stored(links.union(arrow_pass(whole.select("a", "b", "x", "y"), compared, "a long, b long")).distinct(), "links")
    discard(sets, near, far)
    return links


def _open_pairs(shared: DataFrame, folded: DataFrame, labels: DataFrame, percent: int, most: int) -> DataFrame:
    """Pairs ``a, b`` of a list that may be similar and aren't connected yet, at most ``most`` for each set and block.

    A row of nulls says that some were left for a later round.  The members of a list's largest component are never
    compared with each other.  The bitmaps in ``folded`` are short: few bits tell most sets apart.
    """
    member = shared.join(labels, "id", "left").select("id", "gram", "place", F.coalesce("component", "id").alias("component"))
    sizes = member.groupBy("gram", "component").agg(F.count("id").alias("size"))
    mixed = sizes.groupBy("gram").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("all"), F.max("size").alias("top")).where("all > top")
    rows = member.join(mixed, "gram").join(folded, "id")
    blocks, asks = F.ceil(F.col("all") / BLOCK), F.ceil((F.col("all") - F.col("top")) / BLOCK)
    other, whole = F.col("component") != F.col("main"), F.col("all") <= BLOCK
    zero = F.lit(0).cast("long")
    # A member of a short list goes once, whether it asks or not.  Long lists are dealt out as blocks that ask and are asked.
    short = rows.where(whole).withColumns({"block": zero, "ask": zero, "asks": other, "asked": F.lit(True)})
    asked = rows.where(~whole).withColumns({"block": F.pmod(F.xxhash64("id"), blocks), "ask": F.explode(F.sequence(zero, asks - 1)), "asks": F.lit(False), "asked": F.lit(True)})
    asking = rows.where(~whole & other).withColumns({"block": F.explode(F.sequence(zero, blocks - 1)), "ask": F.pmod(F.xxhash64("id", F.lit(1)), asks), "asks": F.lit(True), "asked": F.lit(False)})
    columns = ["gram", "block", "ask", "asks", "asked", "id", "component", "place", "n", "parity"]
    keys = columns[:3]
    dealt = short.select(columns).union(asked.select(columns)).union(asking.select(columns)).repartition(*keys).sortWithinPartitions(*keys)

    def work(batches):
        for table, run in whole_runs(batches, keys):
            ids, component, place, n = (table.column(c).to_numpy() for c in ("id", "component", "place", "n"))
            bits = _bits(table.column("parity"), len(ids))
            q, d = (np.flatnonzero(table.column(c).to_numpy(zero_copy_only=False)) for c in ("asks", "asked"))
            d = d[np.lexsort((n[d], place[d], run[d]))]
            left = False
            for i in range(0, len(q), 256):
                part = q[i : i + 256]
                row, column = _not_skipped(run[part], place[part], n[part], run[d], place[d], n[d], percent)
                x, y = part[row], d[column]
                apart = component[x] != component[y]
                row, x, y = row[apart], x[apart], y[apart]
                both = _at_most(n[x], n[y], bits[x], bits[y])
                good = 100 * both >= percent * (n[x] + n[y] - both)
                row, x, y, both = row[good], x[good], y[good], (both / (n[x] + n[y] - both))[good]
                order = np.lexsort((-both, row))
                row, x, y = row[order], x[order], y[order]
                number = np.arange(len(row)) - np.searchsorted(row, row)
                left |= bool((number >= most).any())
                x, y = ids[x[number < most]], ids[y[number < most]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])
            if left:
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], ["a", "b"])

    return arrow_pass(dealt, work, "a long, b long")


def _folded(known: DataFrame) -> DataFrame:
    """``id, n, parity`` with an eighth of the bits: parities of merged cells."""

    def work(batches):
        for batch in batches:
            if len(batch):
                few = np.bitwise_xor.reduce(_bits(batch.column("parity"), len(batch)).reshape(len(batch), 8, -1), axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([x.tobytes() for x in few], pa.binary())], ["id", "n", "parity"])

    return arrow_pass(known.select("id", "n", "parity"), work, "id long, n long, parity binary")


def _not_skipped(run: np.ndarray, place: np.ndarray, n: np.ndarray, runs: np.ndarray, places: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which members of its list each asking set has to be compared with; members are sorted by list, position and size.

    If the list's n-gram is the first that two sets have in common, they share at most it and what follows it in both.  A
    pair is found in the list of its first common n-gram, so it can be skipped wherever that is too little.
    """
    new = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (runs[1:] != runs[:-1])))
    counts = np.diff(np.append(new, len(places)))
    smallest, largest = sizes[new], sizes[new + counts - 1]
    first, last = (np.searchsorted(runs[new], run, side) for side in ("left", "right"))
    ask, block = _ranges(first, last - first)
    rest = np.minimum(n[ask] - place[ask], largest[block] - places[new][block])
    enough = (100 + percent) * rest >= percent * (n[ask] + smallest[block])
    ask, block = ask[enough], block[enough]
    among, column = _ranges(new[block], counts[block])
    row = ask[among]
    rest = np.minimum(n[row] - place[row], sizes[column] - places[column])
    enough = (100 + percent) * rest >= percent * (n[row] + sizes[column])
    return row[enough], column[enough]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``start, start + 1, ...`` of all ranges, each with the number of its range."""
    which = np.repeat(np.arange(len(starts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
