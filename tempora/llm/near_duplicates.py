"""Near duplicates by MinHash, with odd sketches to judge candidates before full sets are compared.

1. Each document's distinct word shingles give MinHash samples.  Bands of samples are bucket keys; all samples, folded
   into a bitmap by parity, are its odd sketch.  The bits in which two sketches differ count the samples that differ.
2. Documents with equal sets form one class; only its first member goes on.
3. In every bucket each document is compared with the first one.  Of those whose sketches agree well enough, the best is
   confirmed on the full sets.  That joins nearly all members of a large group without looking at its pairs.
4. What is left are documents that share a bucket but not yet a component.  Only such pairs are compared, sketches
   first, in blocks of bounded size; the likeliest are confirmed first, and joined components need no more comparisons.
   A second parity bitmap, of the full sets, bounds their similarity from above, so hardly any pair fails later on.
   Rounds go on until no likely pair is untested.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.ids import dense_ids
from tempora.llm.common import arrow_pass, sorted_runs, stored, utf8, window_hashes, word_hashes
from tempora.llm.graph import joined
from tempora.operators.components import components

#: 40 bands of 6 samples find a pair at similarity 0.8 with probability 0.99999.
BANDS, ROWS = 40, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: A sketch may underrate a pair by this much (four standard deviations) before it is ruled out.
DOUBT = 0.1
BLOCK = 2048
PARITY_BITS = 2048
#: Parts that the copies of one text are dealt into.
SHARES = 256
_FILTER_BITS = 1 << 24

_rng = np.random.default_rng(20240501)
_FACTORS = (_rng.integers(0, 2**32, SAMPLES, np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, SAMPLES, np.uint32)[:, None]
_BAND_FACTORS = _rng.integers(0, 2**63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLE_SALT = _rng.integers(0, 2**63, SAMPLES, np.uint64)


def runs(text: bytes, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, A-Z in lower case; a shorter text is one run."""
    words = text.lower().split()
    return window_hashes(word_hashes(words), min(width, len(words))) if words else np.empty(0, np.uint64)


def shingles(text: bytes, width: int) -> np.ndarray:
    """The sorted distinct hashes of :func:`runs`."""
    return np.unique(runs(text, width))


def minhash(grams: np.ndarray) -> np.ndarray:
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    x = (grams >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(low, (_FACTORS * x[None, i : i + 1024] + _SHIFTS).min(axis=1), out=low)
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    return (samples.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    """One bit for each of ``SKETCH_BITS`` cells: whether an odd number of samples fell into it."""
    mixed = (samples.astype(np.uint64) ^ _SAMPLE_SALT) * np.uint64(0x9E3779B97F4A7C15)
    cells = (mixed >> np.uint64(64 - 10)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=SKETCH_BITS) & 1).tobytes()


def sketch_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Similarity estimated from the number of bits in which two odd sketches differ."""
    share = np.minimum(2 * np.asarray(differing_bits, float) / SKETCH_BITS, 0.999)
    return 1 + SKETCH_BITS * np.log(1 - share) / (4 * SAMPLES)


def parity(grams: np.ndarray) -> bytes:
    """Whether an odd number of the set's shingles fell into each of ``PARITY_BITS`` cells.

    Every bit in which two such bitmaps differ takes at least one shingle that only one of the sets has.
    """
    return np.packbits(np.bincount((grams >> np.uint64(53)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def signatures(documents: DataFrame, width: int) -> DataFrame:
    def work(batches):
        for batch in batches:
            sizes, digests, bands, sketches, parities = [], [], [], [], []
            for text in utf8(batch.column("text")):
                grams = shingles(text, width)
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                samples = minhash(grams) if len(grams) else None
                bands.append(band_keys(samples) if len(grams) else None)
                sketches.append(odd_sketch(samples) if len(grams) else None)
                parities.append(parity(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()), pa.array(parities, pa.binary())],
                ["doc_id", "n_shingles", "same", "bands", "sketch", "parity"],
            )

    return arrow_pass(documents.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_shingles long, same binary, bands array<long>, sketch binary, parity binary")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked if ``100 * intersection >= percent * union`` of their shingle sets; ``component_id`` is the
    smallest id that links lead to, and the document with that id is kept.  Texts that are missing, empty or blank
    have no shingles and are linked with nothing.  Rows without an id are linked with nothing and kept.  Repeated
    rows get equal results.
    """
    rows = stored(signatures(documents, width), "signatures")
    named = rows.where("doc_id is not null and same is not null").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    # A class is gathered by shares, so one with very many copies is no task's job alone.
    classes = named.groupBy("same", "share").agg(F.min("doc_id").alias("first")).groupBy("same").agg(F.min("first").alias("first"), F.collect_list("share").alias("shares"))
    classes = stored(classes, "classes")
    firsts = classes.select("same", F.col("first").alias("doc_id"))
    heads = stored(
        named.select("doc_id", "n_shingles", "same", "bands", "sketch", "parity").join(firsts, ["same", "doc_id"]).dropDuplicates(["same", "doc_id"])
        .select(F.col("doc_id").alias("id"), "n_shingles", "bands", "sketch", "parity"),
        "heads",
    )
    merged = _components(documents, heads, width, percent).withColumnRenamed("id", "first")
    placed = classes.join(merged, "first", "left").select("same", F.explode("shares").alias("share"), F.coalesce("component", "first").alias("component_id"))
    # A repeated id may stand for several texts; the lowest of their components is then its own.
    result = named.select(F.col("doc_id").alias("id"), "same", "share").join(placed, ["same", "share"]).groupBy("id").agg(F.min("component_id").alias("component_id"))
    out = rows.select("doc_id", "n_shingles").join(result, F.col("doc_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _components(documents: DataFrame, heads: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, component`` of the heads that are linked with another one."""
    least = percent / 100 - DOUBT
    keys = heads.select("id", F.explode("bands").alias("key"))
    full = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("most")).where("hub < most").select("key", "hub")
    shared = stored(keys.join(full, "key"), "buckets")
    sketches = heads.select("id", "sketch")

    stars = shared.where("id != hub").select("id", "hub").distinct()
    stars = stars.join(sketches, "id").join(sketches.select(F.col("id").alias("hub"), F.col("sketch").alias("other")), "hub")
    likely = _judged(stars, least).groupBy("id").agg(F.max_by("hub", F.struct("likeness", -F.col("hub"))).alias("hub"))
    likely = stored(likely.select(F.col("id").alias("a"), F.col("hub").alias("b")), "pairs")
    links = _confirmed(documents, likely, width, percent)
    labels = stored(components(links), "components")

    full = heads.select("id", "n_shingles", "sketch", "parity")
    most = 2
    while True:
        found = stored(_open_pairs(shared, full, labels, percent, most), "pairs")
        pairs = found.where("a is not null").select("a", "b").distinct()
        if pairs.isEmpty():
            return labels
        more = not found.where("a is null").isEmpty()
        fresh = stored(_confirmed(documents, pairs, width, percent), "links")
        if not fresh.isEmpty():
            labels = joined(labels, fresh)
        if not more:
            return labels
        most *= 16


def _judged(pairs: DataFrame, least: float) -> DataFrame:
    """Pairs ``id, hub`` with a ``likeness`` of at least ``least`` by their sketches (``sketch``, ``other``)."""

    def work(batches):
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("sketch", "other"))
                likeness = sketch_similarity(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64))
                out = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hub"), pa.array(likeness)], ["id", "hub", "likeness"])
                yield out.filter(pa.array(likeness >= least))

    return arrow_pass(pairs.select("id", "hub", "sketch", "other"), work, "id long, hub long, likeness double")


def _open_pairs(shared: DataFrame, sketches: DataFrame, labels: DataFrame, percent: int, most: int) -> DataFrame:
    """Likely pairs ``a, b`` within a bucket whose components differ, at most ``most`` a document and block.

    A row of nulls says that some were left for a later round.  The members of a bucket's largest component are never
    compared with each other; all others are compared with the whole bucket, block by block.
    """
    member = shared.join(labels, "id", "left").select("id", "key", F.coalesce("component", "id").alias("component"))
    sizes = member.groupBy("key", "component").agg(F.count("id").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    rows = member.join(mixed, "key").join(sketches, "id")
    blocks, asks = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("most")) / BLOCK)
    own, asking = F.pmod(F.xxhash64("id"), blocks), F.pmod(F.xxhash64("id", F.lit(1)), asks)
    data = rows.select("key", own.alias("block"), F.explode(F.sequence(F.lit(0), asks - 1)).alias("ask"), "id", "component", "n_shingles", "sketch", "parity", F.lit(False).alias("asks"))
    queries = rows.where("component != main").select("key", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), asking.alias("ask"), "id", "component", "n_shingles", "sketch", "parity", F.lit(True).alias("asks"))

    def work(batches):
        for table in sorted_runs(batches):
            asks = table.column("asks").to_numpy(zero_copy_only=False)
            ids, component = table.column("id").to_numpy(), table.column("component").to_numpy()
            sizes = table.column("n_shingles").to_numpy()
            sketch, parities = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64).reshape(len(ids), -1) for c in ("sketch", "parity"))
            q, d = np.flatnonzero(asks), np.flatnonzero(~asks)
            a, b, left = [], [], False
            for i in range(0, len(q), 64):
                part = q[i : i + 64]
                bits = np.zeros((len(part), len(d)), np.int64)
                for w in range(sketch.shape[1]):
                    bits += np.bitwise_count(sketch[part, w][:, None] ^ sketch[d, w][None, :])
                row, column = np.nonzero((sketch_similarity(bits) >= percent / 100 - DOUBT) & (component[part][:, None] != component[d][None, :]))
                apart = np.bitwise_count(parities[part[row]] ^ parities[d[column]]).sum(axis=1, dtype=np.int64)
                both = sizes[part[row]] + sizes[d[column]]
                good = 100 * (both - apart) >= percent * (both + apart)
                row, column, likeness = row[good], column[good], ((both - apart) / (both + apart))[good]
                order = np.lexsort((-likeness, row))
                row, column = row[order], column[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                left |= bool((place >= most).any())
                row, column = row[place < most], column[place < most]
                a.append(ids[part[row]])
                b.append(ids[d[column]])
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                low, high = pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))
                yield pa.RecordBatch.from_arrays([low, high], ["a", "b"])
            if left:
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], ["a", "b"])

    ordered = data.union(queries).repartition("key", "block", "ask").sortWithinPartitions("key", "block", "ask")
    return arrow_pass(ordered.select("key", "block", "ask", "id", "component", "n_shingles", "sketch", "parity", "asks"), work, "a long, b long")


def _confirmed(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar enough by their full shingle sets."""
    sets = stored(full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("id")), width), "sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")

    def work(batches):
        for batch in batches:
            same = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(same, pa.bool_()))

    return arrow_pass(both.select("a", "b", "x", "y"), work, "a long, b long").distinct()


def full_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, grams``: the shingle sets of the documents in ``ids``, and perhaps of a few more.

    A bitmap of fixed size says which documents may be among them, so texts are filtered where they are read and never
    shuffled.
    """
    cell = F.pmod(F.xxhash64("id"), F.lit(_FILTER_BITS))
    words = ids.select(F.floor(cell / 32).alias("word"), F.pmod(cell, F.lit(32)).alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 32, np.uint32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap)

    def work(batches):
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            there = (wanted.value[cells >> 5] >> (cells & 31).astype(np.uint32)) & 1
            batch = batch.filter(pa.array(there.astype(bool)))
            grams = [shingles(t, width).tobytes() for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(grams, pa.binary())], ["id", "grams"])

    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    return arrow_pass(texts.select("id", "text", cell.alias("cell")), work, "id long, grams binary").where("length(grams) > 0")


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, without near duplicates: of each group the one with the smallest id stays.

    Repeated rows count as duplicates, rows without an id stay.  If an id stands for several texts, all but one of them
    come after all other documents, so each stays unless another document is like it.
    """
    digest = F.xxhash64("text")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), digest.alias("digest"))
    several = texts.groupBy("doc_id").agg(F.min("digest").alias("first"), F.max("digest").alias("most")).where("first < most")
    more = texts.join(several, "doc_id").where("digest > first").select("doc_id", "digest").distinct()
    more = dense_ids(stored(more, "more_texts"), key="doc_id", ties=["digest"], start=texts.agg((F.max("doc_id") + 1).alias("start")), id_col="key")
    more = stored(more, "more_texts")

    rows = documents.where("doc_id is not null").select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), F.col("doc_id").cast("long"), digest.alias("digest"), "text")
    rows = rows.join(more, ["doc_id", "digest"], "left").select("document", F.coalesce("key", "doc_id").alias("key"), "text")
    kept = near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), width, percent).where("kept").select(F.col("doc_id").alias("key")).distinct()
    left = rows.select("document", "key").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
    return left.union(documents.where("doc_id is null"))
