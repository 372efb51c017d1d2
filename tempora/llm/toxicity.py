"""Toxicity as an ordered severity: a cumulative-link (proportional-odds) regression on sparse text features.

One weight vector is shared by all thresholds: ``P(grade >= k) = sigmoid(w.x - threshold_k)``.  Features are hashed
words and word beginnings (so inflected forms share evidence), kept only if they separate toxic from clean documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tempora.llm.common import Cache, arrow_pass, labelled_sample, slot_sums

SLOTS = 1 << 20
#: Labelled documents used for fitting, at most.
SAMPLE = 20_000
#: Features kept, at most, and how clearly each must separate the classes (standard deviations).  Chance alone seldom
#: reaches four; with a few hundred labels, a term that only some toxic documents hold doesn't reach much more.
FEATURES, CLEARLY = 3000, 4.0

_WORD = re.compile(r"[^\W\d_]+")


def slots_of(word: str) -> tuple[int, ...]:
    """Feature slots of a lower-case word: the word, and its first 4, 5 and 6 letters."""
    keys = {word + "$", *(word[:k] for k in (4, 5, 6) if len(word) >= k)}
    return tuple(xxhash.xxh3_64_intdigest(k) % SLOTS for k in sorted(keys))


@dataclass
class SeverityModel:
    """``slots`` and their ``weights``; ``thresholds`` rise with the grade."""

    slots: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for each score and each k from 1."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds[None, :], -60, 60)))


class Features:
    """Counts of the kept features in a text."""

    def __init__(self, slots: np.ndarray):
        place = {int(s): i for i, s in enumerate(slots)}
        self.places = Cache(lambda word: tuple(place[s] for s in slots_of(word) if s in place))

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and ``log2(1 + occurrences)``."""
        self.places.trim()
        found = [i for hit in filter(None, map(self.places.__getitem__, _WORD.findall((text or "").lower()))) for i in hit]
        at, n = np.unique(np.array(found, np.int64), return_counts=True)
        return at, np.log2(1.0 + n)


def telling_slots(sample: DataFrame) -> np.ndarray:
    """Slots that occur in clearly more toxic than clean documents of the sample (``text, label``)."""

    def count(batches):
        table = np.zeros((2, SLOTS + 1), np.int64)
        seen = Cache(slots_of)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen.trim()
                words = set(_WORD.findall((text or "").lower()))
                here = {s for w in words for s in seen[w]}
                table[int(label > 0), np.fromiter(here, np.int64, len(here))] += 1
                table[int(label > 0), SLOTS] += 1
        return table

    clean, toxic = slot_sums(sample.select("text", "label"), count, 2, SLOTS + 1)
    n0, n1 = max(clean[-1], 1), max(toxic[-1], 1)
    share = (clean + toxic) / (n0 + n1)
    with np.errstate(divide="ignore", invalid="ignore"):
        z = (toxic / n1 - clean / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    good = np.flatnonzero((np.nan_to_num(z)[:-1] >= CLEARLY) & (toxic[:-1] >= 0.01 * n1))
    return good[np.argsort(-z[good], kind="stable")][:FEATURES]


def fit_severity(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, slots: np.ndarray, steps: int = 400) -> SeverityModel:
    """Maximum likelihood with a lasso penalty, by full-batch Adam steps.

    ``grades`` are 0, 1, ... ; the thresholds stay in order because their gaps are exponentials.
    """
    top = max(1, int(grades.max(initial=0)))
    doc = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
    at = np.concatenate([r[0] for r in rows]) if rows else np.empty(0, np.int64)
    x = np.concatenate([r[1] for r in rows]) if rows else np.empty(0)
    d = len(slots)
    p = np.zeros(d + top)
    p[d] = 2.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    n = max(1, len(grades))
    for step in range(1, steps + 1):
        limits = p[d] + np.concatenate([[0.0], np.cumsum(np.exp(p[d + 1 :]))])
        score = np.bincount(doc, p[at] * x, minlength=len(rows)) if d else np.zeros(len(rows))
        edges = np.concatenate([[-np.inf], limits, [np.inf]])
        below, above = (1 / (1 + np.exp(-np.clip(edges[grades + k] - score, -60, 60))) for k in (0, 1))
        below, above = np.where(grades == 0, 0.0, below), np.where(grades == top, 1.0, above)
        chance = np.maximum(above - below, 1e-12)
        by_score = above + below - 1  # derivative of the log-likelihood by the score
        by_limit = np.zeros(top)
        np.add.at(by_limit, np.minimum(grades, top - 1), np.where(grades < top, above * (1 - above) / chance, 0))
        np.add.at(by_limit, np.maximum(grades - 1, 0), np.where(grades > 0, -below * (1 - below) / chance, 0))
        gradient = np.zeros_like(p)
        if d:
            gradient[:d] = -np.bincount(at, by_score[doc] * x, minlength=d) / n
        tails = np.cumsum(by_limit[::-1])[::-1]
        gradient[d:] = -tails / n
        gradient[d + 1 :] *= np.exp(p[d + 1 :])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        rate = 0.1
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        p[:d] = np.sign(p[:d]) * np.maximum(np.abs(p[:d]) - rate * 1e-3, 0)
    limits = p[d] + np.concatenate([[0.0], np.cumsum(np.exp(p[d + 1 :]))])
    kept = np.flatnonzero(p[:d])
    return SeverityModel(slots[kept], p[kept], limits)


def graded(labels: np.ndarray, amounts: np.ndarray, grades: int = 3) -> np.ndarray:
    """Severity grades from yes/no labels: clean is 0; toxic documents are split evenly by how much evidence they hold."""
    toxic = labels > 0
    if not toxic.any():
        return np.zeros(len(labels), np.int64)
    cuts = np.unique(np.quantile(amounts[toxic], np.arange(1, grades) / grades))
    return np.where(toxic, 1 + np.searchsorted(cuts, amounts, side="left"), 0)


def train(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> SeverityModel:
    """Fit on at most ``limit`` documents whose ``toxic`` label (0, 1, or already a higher grade) is known.

    Without any labelled toxic document nothing is ever called toxic.
    """
    sample = labelled_sample(documents, labels, "toxic", limit)
    slots = telling_slots(sample)

    def work(batches):
        features = Features(slots)
        for batch in batches:
            rows = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int64()), pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.list_(pa.float64()))],
                ["label", "at", "x"],
            )

    got = arrow_pass(sample.orderBy("doc_id").select("text", "label"), work, "label long, at array<long>, x array<double>").toArrow()
    rows = [(np.array(a, np.int64), np.array(x, float)) for a, x in zip(got["at"].to_pylist(), got["x"].to_pylist())]
    label = got["label"].to_numpy()
    if not (label > 0).any():
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.array([60.0]))
    grades = label if label.max() > 1 else graded(label, np.array([x.sum() for _, x in rows]))
    return fit_severity(rows, grades.astype(np.int64), slots)


def severity(documents: DataFrame, model: SeverityModel, keep: str = "doc_id") -> DataFrame:
    """``keep, toxic boolean, severity double`` (expected grade), ``p_toxic double``, one row per document.

    A missing or empty text has no features and so the severity of clean text; repeated rows get equal results.
    """
    kind = dict(documents.dtypes)[keep]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        score = scorer(shared.value)
        for batch in batches:
            chance = score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(keep), pa.array(chance[:, 0] >= 0.5), pa.array(chance.sum(1)), pa.array(chance[:, 0])],
                [keep, "toxic", "severity", "p_toxic"],
            )

    return arrow_pass(documents.select(keep, "text"), work, f"`{keep}` {kind}, toxic boolean, severity double, p_toxic double")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents, all columns, that are more likely clean than toxic."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def work(batches):
        score = scorer(shared.value)
        for batch in batches:
            yield batch.filter(pc.less(pa.array(score(batch.column(place))[:, 0]), 0.5))

    return arrow_pass(documents, work, documents.schema)


def scorer(model: SeverityModel):
    features = Features(model.slots)

    def score(texts: pa.Array) -> np.ndarray:
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts.to_pylist()):
            at, x = features(text)
            sums[i] = model.weights[at] @ x
        return model.at_least(sums)

    return score
