"""Pack documents into fixed-length training sequences: lay all tokens end to end and cut.

The first pass tokenises and notes how many tokens each task's documents hold.  A running sum over those totals gives
every document its place in the whole stream, so the second pass cuts all documents into windows independently.  A
document that crosses a boundary gives a piece to each side.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.common import Cache, arrow_pass
from tempora.session import new_location

LENGTH = 2048
END_OF_TEXT = 1
#: Words a worker remembers before it starts anew.
CACHED = 1_000_000


class WordTokens:
    """Ids of a tokenizer that drops white space: each stretch between white space is encoded once and remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.byte_level = normalizers.ByteLevel().normalize_str
        self.known = Cache(self._encode)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogatepass")
        if word[-1:] in (b".", b",") and text[-2:-1].isalpha():
            return self.known[word[:-1]] + self.known[word[-1:]]
        lower = text.lower()
        if lower.isalpha() and max(lower) < "\u0250":
            # Latin letters are one piece and already composed, so the merges apply to them directly.
            ids = [t.id for t in self.tokenizer.model.tokenize(self.byte_level(lower))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        self.known.trim(CACHED)
        return b"".join(map(self.known.__getitem__, (text or "").encode("utf-8", "surrogatepass").lower().split()))


@lru_cache(2)
def load(path: str) -> WordTokens:
    return WordTokens(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenised(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """First pass, stored: ``doc_id, ids binary, tokens``, and each row's ``task`` and tokens ``before`` it in that task."""

    def work(batches):
        encode, task, before = load(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                ids = [encode(t) + end for t in part.column("text").to_pylist()]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                firsts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(np.full(len(ids), task)), pa.array(firsts)],
                    ["doc_id", "ids", "tokens", "task", "before"],
                )

    kind = dict(documents.dtypes)["doc_id"]
    rows = arrow_pass(documents.select("doc_id", "text"), work, f"doc_id {kind}, ids binary, tokens long, task long, before long")
    folder = new_location(documents.sparkSession, "tokens")
    rows.write.option("compression", "zstd").parquet(folder)
    return documents.sparkSession.read.schema(rows.schema).parquet(folder)


def pack(documents: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Cut the stream of all tokens into sequences of ``length``; only the very last one is shorter.

    One row for each piece: ``doc_id``; ``start``, its first token within the document; ``length``; ``ids`` (little-endian
    32-bit); ``doc_tokens`` (with the end-of-text token that follows each document); ``sequence_id`` and the piece's
    ``offset`` there.  An empty or missing text is the end-of-text token alone.  Repeated rows are packed each.
    """
    rows = tokenised(documents, tokenizer_path)
    totals = rows.groupBy("task").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass, however much text it read.
    bases = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = rows.join(F.broadcast(bases), "task").withColumn("first", F.col("base") + F.col("before"))
    last = F.col("first") + F.col("tokens") - 1
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"first div {length}"), F.floor(last / length))))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    end = F.least(last + 1, (F.col("sequence_id") + 1) * length)
    pieces = cut.withColumn("start", begin - F.col("first")).withColumn("length", end - begin).withColumn("offset", begin - F.col("sequence_id") * length)
    ids = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select("doc_id", "start", "length", ids.alias("ids"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")
