"""Importance resampling: pick the texts that look most like the target, by the ratio of two generative models.

Both models are bags of hashed words and word pairs, one counted on target documents, one on the whole corpus.  A text's
weight is the ratio of its probabilities.  Adding Gumbel noise to its logarithm and taking the top k draws k texts without
replacement in proportion to their weights.

Words of one text depend on each other, so the plain ratio of a long text is far more certain than it should be, and noise
would change nothing.  Each text's log ratio is therefore that of an average word, counted ``EVIDENCE`` times.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.common import arrow_pass, labelled_sample, slot_sums, stored, utf8, window_hashes, word_hashes

SLOTS = 1 << 16
#: Labelled documents that the target model is counted on, at most.
SAMPLE = 20_000
#: As many independent words as a text counts for, however long it is.  More of them follow the models more strictly.
EVIDENCE = 20.0
_CELLS = 4096


def features(text: bytes) -> np.ndarray:
    """Slots of the words and word pairs of a text."""
    hashes = word_hashes(text.split())
    return (np.concatenate([hashes, window_hashes(hashes, 2)]) >> np.uint64(48)).astype(np.int64)


def counts(documents: DataFrame) -> np.ndarray:
    """How often each slot occurs in all the texts."""

    def count(batches):
        table = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 100):
                found = [features(t) for t in utf8(batch.column("text").slice(i, 100))]
                table += np.bincount(np.concatenate(found), minlength=SLOTS)
        return table

    return slot_sums(documents.select("text"), count, 1, SLOTS)[0]


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per slot, the log of its share in the target over its share in the corpus, both smoothed towards the corpus."""
    share = (raw + 1) / (raw.sum() + len(raw))
    return np.log((target + 200_000 * share) / (target.sum() + 200_000)) - np.log(share)


def weighted(documents: DataFrame, ratio: np.ndarray, evidence: float = EVIDENCE) -> DataFrame:
    """``doc_id, log_weight`` of every document; 0 for a missing or empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(ratio)

    def work(batches):
        for batch in batches:
            found = (features(t) for t in utf8(batch.column("text")))
            means = np.array([shared.value[f].mean() if len(f) else 0 for f in found], float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(evidence * means)], ["doc_id", "log_weight"])

    kind = dict(documents.dtypes)["doc_id"]
    return arrow_pass(documents.select("doc_id", "text"), work, f"doc_id {kind}, log_weight double")


def with_draw(rows: DataFrame, seed: int | Column = 0) -> DataFrame:
    """Add ``draw``: the log weight plus Gumbel noise that depends on the id and the seed only; a missing id counts as 0."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    bits = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.lit(0)), seed), 12)
    uniform = (bits + 0.5) / float(1 << 52)
    return rows.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))


def top_k(rows: DataFrame, k: int, by: str = "draw", tie: str = "doc_id", out: str = "selected") -> DataFrame:
    """Mark the ``k`` rows with the highest ``by`` (ties: lowest ``tie``; rows equal in both are taken or left together).

    No sort of the whole table: the value at place k is narrowed down by counting rows in equal cells, which takes a few
    short passes over two numbers a row.
    """
    limit, left = _value_at(rows.select(F.col(by).cast("double").alias("v")), k)
    if limit is None:
        return rows.withColumn(out, F.lit(k > 0))
    edge = rows.where(F.col(by) == limit).select((-F.col(tie)).cast("double").alias("v"))
    last, _ = _value_at(edge, left)
    inside = (F.col(by) == limit) & (F.lit(True) if last is None else -F.col(tie) >= last) if left else F.lit(False)
    return rows.withColumn(out, F.coalesce((F.col(by) > limit) | inside, F.lit(False)))


def _value_at(values: DataFrame, k: int) -> tuple[float | None, int]:
    """The k-th highest ``v`` and how many of the rows equal to it belong to the first k; None if there are no more than k."""
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if n <= k:
        return None, 0
    if k <= 0:
        return high, 0
    while low < high:
        width = (high - low) / _CELLS
        if width == 0 or low + width == low:
            break
        cell = F.least(F.floor((F.col("v") - low) / width), F.lit(_CELLS - 1))
        inside = values.where(F.col("v").between(low, high))
        found = inside.groupBy(cell.alias("cell")).agg(F.count("v").alias("n"), F.min("v").alias("a"), F.max("v").alias("b")).collect()
        for r in sorted(found, key=lambda r: -r["cell"]):
            if k <= r["n"]:
                low, high = r["a"], r["b"]
                break
            k -= r["n"]
    return high, k


def resample(documents: DataFrame, target: DataFrame, share: float, seed: int = 0, evidence: float = EVIDENCE) -> DataFrame:
    """Draw ``share`` of the documents: ``doc_id, log_weight, draw, selected`` for every one."""
    ratio = log_ratio(counts(target), counts(documents))
    rows = stored(with_draw(weighted(documents, ratio, evidence), seed), "weights")
    return top_k(rows, round(share * rows.count()))


def resample_like_good(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE, seed: int = 0) -> DataFrame:
    """Take documents labelled ``quality`` 1 as the target and draw as large a share as they are of the labelled sample.

    Without labels everything is drawn.
    """
    sample = labelled_sample(documents, labels, "quality", limit)
    good, n = sample.agg(F.sum("label"), F.count("label")).first()
    return resample(documents, sample.where("label = 1"), good / n if n else 1.0, seed)
