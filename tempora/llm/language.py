"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.common import arrow_pass, slot_sums

BITS = 16
SLOTS = 1 << BITS
UNKNOWN = "und"
_CHARS = 2_000_000


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all character trigrams of the texts, where each text's begin, and whether it has a letter.

    Case is folded and every run of other characters stands for a space.  Each text ends in two places whose slot is
    ``SLOTS``, which counts for nothing, so no trigram reaches into the next text.
    """
    lower = [" " + t.lower() + "  " for t in texts]
    ends = np.cumsum([len(t) for t in lower])
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32)) * np.uint32(0x9E3779B1)
    slots = np.full(len(codes), SLOTS, np.int64)
    mix = codes[:-2] * np.uint32(0x85EBCA6B) + codes[1:-1] * np.uint32(0xC2B2AE35) + codes[2:]
    mix = (mix ^ (mix >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    slots[:-2] = mix >> np.uint32(32 - BITS)
    blank = np.ones(len(codes), bool)
    blank[:-2] = ~(letter[:-2] | letter[1:-1] | letter[2:])
    slots[blank] = SLOTS
    slots[ends - 1] = slots[ends - 2] = SLOTS
    return slots, begins, np.logical_or.reduceat(letter, begins)


def slices(texts: list) -> list[tuple[int, int]]:
    """Cut a batch where its texts reach a few million characters."""
    out, start, size = [], 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= _CHARS:
            out.append((start, i + 1))
            start, size = i + 1, 0
    return out + ([(start, len(texts))] if start < len(texts) else [])


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # one row per slot and one for places that don't count, one column per language
    prior: np.ndarray


def train(documents: DataFrame) -> LanguageModel:
    """Learn from every row that has ``text`` and ``lang``.  The model's size is fixed but for the number of languages."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS + 1, 0), np.float32), np.zeros(0))
    number = {name: i for i, name in enumerate(languages)}

    def count(batches):
        table = np.zeros((len(number), SLOTS + 1), np.int64)
        for batch in batches:
            texts, which = batch.column("text").to_pylist(), np.array([number[x] for x in batch.column("lang").to_pylist()])
            for a, b in slices(texts):
                slots, begins, _ = trigrams(texts[a:b])
                of = np.repeat(which[a:b], np.diff(np.append(begins, len(slots))))
                table += np.bincount(of * (SLOTS + 1) + slots, minlength=table.size).reshape(table.shape)
        return table

    counts = slot_sums(labelled, count, len(languages), SLOTS + 1)[:, :SLOTS] + 0.1
    log_prob = np.zeros((SLOTS + 1, len(languages)), np.float32)
    log_prob[:SLOTS] = np.log(counts / counts.sum(1, keepdims=True)).T
    n = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, log_prob, np.log(n / n.sum()))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the most likely language of every whole text and its posterior probability.

    A missing text, or one without a letter, is ``und`` with score 0; so is everything if no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names, scores = [], []
            for a, b in slices(texts):
                slots, begins, known = trigrams(texts[a:b])
                if not model.languages:
                    known[:] = False
                    names += [UNKNOWN] * (b - a)
                    scores.append(np.zeros(b - a))
                    continue
                sums = np.stack([np.add.reduceat(column[slots], begins, dtype=np.float64) for column in np.ascontiguousarray(model.log_prob.T)], 1)
                sums += model.prior
                best = sums.argmax(1)
                names += [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
                scores.append(np.where(known, 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1), 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                ["doc_id", "lang_pred", "score"],
            )

    kind = dict(documents.dtypes)["doc_id"]
    return arrow_pass(documents.select("doc_id", "text"), work, f"doc_id {kind}, lang_pred string, score double")
