"""Quality rules for single documents, led by repetition: maximal repeated word runs found with a suffix array.

Neighbours in the suffix array share the longest prefixes, so the longest-common-prefix intervals are the repeated
substrings.  Their spans are united; a document fails if they cover too much of it or if one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tempora.llm.common import arrow_pass, covered, word_hashes

#: A repeat counts from this many words; the share of a text that repeats may cover; the longest one allowed.
#: All copies count as covered, so a fifth is a tenth of the text said twice.  Every word they cover also lies in a
#: repeated run of three words: a share near the base rules' half would refuse nothing that those let through.
SHORTEST, MOST_COVERED, LONGEST = 10, 0.2, 100
SYMBOLS = "#*$%&|<>"
_BLANK = " \t\n\v\f\r"
_WORDS_AT_ONCE = 400_000


def repeat_lengths(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each place, how many words from there on also stand elsewhere in the same document.

    ``words`` are the hashed words of documents laid end to end, ``doc`` each word's document.  The suffix array of
    all of them is sorted by prefix doubling.  A mark that occurs once ends each document, so no repeat crosses it.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(np.diff(doc)) + 1, n)
    keys = np.insert(words ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), ends, 0)
    is_mark = np.zeros(len(keys), bool)
    is_mark[ends + np.arange(len(ends))] = True
    size = len(keys)
    order = np.lexsort((keys, is_mark))
    new = np.ones(size, bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | is_mark[order][1:]
    rank = np.empty(size, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    levels, step = [rank], 1
    while True:
        # Only suffixes that still tie are sorted further; a group keeps the places it has in the order.
        tied = np.ones(size + 1, bool)
        tied[:size] = ~new
        open_places = np.flatnonzero(tied[:size] | tied[1:] & np.append(np.ones(size - 1, bool), False))
        if not len(open_places):
            break
        at = order[open_places]
        following = rank[np.minimum(at + step, size - 1)]
        sort = np.lexsort((following, rank[at]))
        at, following, group = at[sort], following[sort], rank[at][sort]
        order[open_places] = at
        fresh = np.ones(len(at), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (following[1:] != following[:-1])
        new[open_places] = fresh
        rank = rank.copy()
        rank[at] = open_places[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        levels.append(rank)
        step *= 2
    shared = np.zeros(size - 1, np.int64)
    a, b = order[:-1], order[1:]
    for k in range(len(levels) - 1, -1, -1):
        rank = levels[k]
        same = rank[np.minimum(a + shared, size - 1)] == rank[np.minimum(b + shared, size - 1)]
        shared += same * (1 << k)
    longest = np.zeros(size, np.int64)
    longest[a] = shared
    longest[b] = np.maximum(longest[b], shared)
    return longest[~is_mark]


def measure(texts: list[str | None], shortest: int = SHORTEST) -> dict[str, np.ndarray]:
    """The figures of each text that the rules need; a missing text counts as empty."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    words = [r.split() for r in raw]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    firsts = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(words)), sizes)
    hashes = word_hashes([w for ws in words for w in ws])
    lengths = repeat_lengths(hashes, doc)
    n = len(hashes)
    at = np.flatnonzero(lengths >= shortest)
    twice = np.flatnonzero(lengths >= 3)
    longest = np.zeros(len(words), np.int64)
    np.maximum.at(longest, doc[at], lengths[at])
    lines = [[x for x in r.split(b"\n") if x.strip()] for r in raw]
    return {
        "n_words": sizes,
        "word_chars": np.array([len(t or "") - sum(map((t or "").count, _BLANK)) for t in texts], np.int64),
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) if t else 0 for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.bincount(doc[covered(twice, 3, n)], minlength=len(words)).astype(np.int64),
        "n_covered": np.bincount(doc[covered(at, lengths[at], n)], minlength=len(words)).astype(np.int64),
        "longest_repeat": longest,
    }


def judge(documents: DataFrame, shortest: int = SHORTEST, most_covered: float = MOST_COVERED, longest: int = LONGEST) -> DataFrame:
    """One row per document with its figures, ``base_failed`` and ``kept``.

    The base rules refuse texts under 50 words, and those where runs of three words that occur again cover over half.
    Of the rest, a text is kept unless repeats of ``shortest`` words or more cover over ``most_covered`` of it or one
    repeat is over ``longest`` words.  A missing or empty text fails the base rules.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]

    def work(batches):
        for batch in batches:
            start = 0
            for stop in _stops(batch.column("text").to_pylist()):
                part = batch.slice(start, stop - start)
                start = stop
                m = measure(part.column("text").to_pylist(), shortest)
                failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
                kept = ~failed & (m["n_covered"] <= most_covered * m["n_words"]) & (m["longest_repeat"] <= longest)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(m[c]) for c in columns), pa.array(failed), pa.array(kept)],
                    ["doc_id", *columns, "base_failed", "kept"],
                )

    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in columns) + ", base_failed boolean, kept boolean"
    return arrow_pass(documents.select("doc_id", "text"), work, schema)


def _stops(texts: list[str | None]) -> list[int]:
    """Where to cut a batch so that each part holds a bounded number of words, or one longer text."""
    stops, size = [], 0
    for i, t in enumerate(texts):
        size += len(t or "") // 2
        if size >= _WORDS_AT_ONCE * 3:
            stops.append(i + 1)
            size = 0
    return stops if stops and stops[-1] == len(texts) else stops + [len(texts)] * bool(texts)
