"""Mine hard negatives: for each anchor and each of its best positives, the best rows of other labels in a window of scores.

Anchors meet the other vectors block by block, and each meeting is a threshold join by partial scores:

1. Dimensions are taken in the order of their weight.  Those at the end, over which no pair can gain much by the norms
   of what is left, are not indexed.
2. Scores are summed over the indexed dimensions.  A pair goes on only if its sum and the product of the remaining norms
   reach the anchor's threshold; then the rest is added.
3. Thresholds start at the top of the window of scores and are lowered until an anchor's windows are full.  From then on
   they rise with what has been found.

Only the best of each meeting leave it, so what Spark sorts in the end is a few rows for each anchor and block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.common import arrow_pass, stored

#: Anchors and other vectors in a block, and how many of the latter are compared at a time.
ANCHORS, ROWS, CHUNK = 1024, 16384, 2048
#: Steps in which a threshold falls from the top of the window to its bottom.
STEPS = 8


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: components as ``floor(scale * x)``, without rows that lack a label, a vector or a finite component."""
    numbers = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector"))


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors each; columns other than ``vector`` become arrays."""
    names = [c for c in vectors.columns if c != "vector"]

    def work(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                yield block(held)
                held = []
        if sum(map(len, held)):
            yield block(held)

    def block(held):
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["vector"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        matrix = np.zeros((len(sizes), max(1, sizes.max())))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        return pa.RecordBatch.from_pylist([{name: table[name].to_pylist() for name in names} | {"width": matrix.shape[1], "matrix": matrix.tobytes()}], pa.schema(fields))

    kinds = dict(vectors.dtypes)
    arrow = {"bigint": pa.int64(), "array<double>": pa.list_(pa.float64())}
    fields = [(name, pa.list_(arrow[kinds[name]])) for name in names] + [("width", pa.int64()), ("matrix", pa.binary())]
    return arrow_pass(vectors.select(*names, "vector"), work, ", ".join(f"{name} array<{kinds[name]}>" for name in names) + ", width long, matrix binary")


def best_first(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` best of each owner; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, owner))
    sorted_owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owner, sorted_owner) < most]


def search(anchors: dict, rows: dict, low: np.ndarray, high: np.ndarray, most: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor number, id and score of the ``most`` best rows in each of an anchor's windows ``low <= score <= high``.

    Both sides hold ``vec_id``, ``label`` and a ``matrix`` of whole numbers.  ``same`` tells whether labels have to agree or
    to differ.  No row is its own anchor's partner, and a repeated row counts once.
    """
    width = max(anchors["matrix"].shape[1], rows["matrix"].shape[1])
    a, y = (np.pad(side["matrix"], ((0, 0), (0, width - side["matrix"].shape[1]))) for side in (anchors, rows))
    once = np.unique(rows["vec_id"], return_index=True)[1]
    y, ids, labels = y[once], rows["vec_id"][once], rows["label"][once]
    weight = np.argsort(-(y**2).sum(axis=0), kind="stable")
    a, y = a[:, weight], y[:, weight]
    rest = lambda m: np.sqrt(np.pad(np.cumsum((m**2)[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1))))  # norms from each dimension on
    a_rest, y_rest = rest(a), rest(y)
    reach = np.ceil(a_rest[:, 0] * y_rest[:, 0].max(initial=0)) + 1
    floor, top = np.maximum(low.min(axis=1), -reach), np.minimum(high.max(axis=1), reach)
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    full = np.full(len(a), False)
    threshold = top.copy()
    for start in range(0, len(y), CHUNK):
        part = slice(start, start + CHUNK)
        above = np.full(len(a), np.inf)
        asking = np.flatnonzero(floor <= top)
        threshold[~full] = top[~full]
        for step in range(STEPS + 1):
            if step:
                asking = asking[~full[asking] & (threshold[asking] > floor[asking])]
                above[asking] = threshold[asking]
                threshold[asking] = np.maximum(floor, top - (top - floor) * step / STEPS)[asking]
            if not len(asking):
                break
            gain = a_rest[asking].max(axis=0) * y_rest[part].max(axis=0)
            indexed = int(np.argmax(gain <= max(0.0, threshold[asking].min()) / 2))
            sums = a[asking, :indexed] @ y[part, :indexed].T
            likely = sums + a_rest[asking, indexed][:, None] * y_rest[part, indexed] >= threshold[asking][:, None] - 1
            likely &= (anchors["label"][asking][:, None] == labels[part]) == same
            i, j = np.nonzero(likely)
            scores = sums[i, j] + np.einsum("ij,ij->i", a[asking[i], indexed:], y[part][j, indexed:])
            i = asking[i]
            good = (scores >= threshold[i]) & (scores < above[i]) & (ids[part][j] != anchors["vec_id"][i])
            new = (i[good], ids[part][j[good]], scores[good])
            found = [np.concatenate(pair) for pair in zip(found, new)]
            found, full, least = _kept(found, low, high, most)
        threshold = np.where(full, np.maximum(least, floor), threshold)
    return tuple(found)


def _kept(found: list[np.ndarray], low: np.ndarray, high: np.ndarray, most: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """What is among the best of a window; which anchors have all windows full; their lowest score that still counts."""
    owner, ids, scores = found
    keep, full, least = np.zeros(len(owner), bool), np.ones(len(low), bool), np.full(len(low), np.inf)
    for lows, highs in zip(low.T, high.T):
        inside = np.flatnonzero((scores >= lows[owner]) & (scores <= highs[owner]))
        best = inside[best_first(owner[inside], ids[inside], scores[inside], most)]
        keep[best] = True
        # A window that can hold nothing is as good as full.
        full &= (np.bincount(owner[best], minlength=len(low)) >= most) | ~(lows <= highs)
        np.minimum.at(least, owner[best], scores[best])
    return [x[keep] for x in found], full, least


def _meetings(rows: DataFrame, anchors: DataFrame, most: int, same: bool, low: float | None = None, high: float | None = None) -> DataFrame:
    """``anchor_id, vec_id, score`` of the best rows of each block for each anchor; windows are shares of its ``scores``."""

    def side(row, kind):
        return {c: np.array(row[f"{kind}_{c}"]) for c in ("vec_id", "label")} | {"matrix": np.frombuffer(row[f"{kind}_matrix"]).reshape(-1, row[f"{kind}_width"])}

    def work(batches):
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1).to_pylist()[0]
                a, y = side(row, "a"), side(row, "y")
                if same:
                    lows, highs = np.full((len(a["vec_id"]), 1), -np.inf), np.full((len(a["vec_id"]), 1), np.inf)
                else:
                    scores = np.full((len(a["vec_id"]), max(map(len, row["a_scores"]))), np.nan)
                    for i, own in enumerate(row["a_scores"]):
                        scores[i, : len(own)] = own
                    lows, highs = (np.nan_to_num(fill(scores * share / 100), nan=nothing) for share, fill, nothing in ((low, np.ceil, np.inf), (high, np.floor, -np.inf)))
                i, ids, found = search(a, y, lows, highs, most, same)
                yield pa.RecordBatch.from_arrays([pa.array(a["vec_id"][i], pa.int64()), pa.array(ids, pa.int64()), pa.array(found.astype(np.int64))], ["anchor_id", "vec_id", "score"])

    # Each row is a block of thousands of vectors, and each anchor has to meet all of them.
    named = lambda df, kind: df.select(*(F.col(c).alias(f"{kind}_{c}") for c in df.columns))
    return arrow_pass(named(rows, "y").crossJoin(named(anchors, "a")), work, "anchor_id long, vec_id long, score long")


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that the condition ``anchors`` names.

    ``vectors`` has ``vec_id, embedding, label``.  Scores are inner products of components taken as ``floor(scale * x)``;
    ties go to the smaller id.  An anchor's positives are its ``positives`` best rows of the same label; for each, the
    ``negatives`` best rows of other labels that score between ``low`` and ``high`` percent of it are returned, fewer if
    there are fewer.  Rows without a label, a vector or a finite component take no part.  Repeated rows count once, and a
    vector that is shorter than others ends in zeros.
    """
    usable = stored(whole_numbers(vectors, scale), "vectors")
    rows = stored(blocks(usable, ROWS), "blocks")
    asking = usable.where(anchors).dropDuplicates(["vec_id"])
    parts = usable.where(anchors).count() // ANCHORS + 1
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")

    found = _meetings(rows, stored(blocks(asking.repartition(parts, "vec_id"), ANCHORS), "anchors"), positives, same=True).distinct()
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = stored(found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.col("positive_score").cast("double")).alias("scores"))
    scored = stored(blocks(asking.join(scores, "vec_id").repartition(parts, "vec_id"), ANCHORS), "anchors")
    found = _meetings(rows, scored, negatives, same=False, low=low, high=high).distinct()
    inside = (F.col("score") * 100 >= F.col("positive_score") * low) & (F.col("score") * 100 <= F.col("positive_score") * high)
    ranked = found.join(chosen, "anchor_id").where(inside).withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
