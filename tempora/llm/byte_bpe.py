"""Byte-level BPE in linear time: longest matches, taken back only where two neighbours couldn't have been merged so.

A token sequence is what the merges produce exactly if every two neighbours are, so a piece is encoded from left to
right by its longest token, and by shorter ones where a pair isn't compatible.  Whether two tokens may stand side by
side is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tempora.llm.common import Cache, arrow_pass

#: How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder for one table of ranks; every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.compatible = Cache(self._compatible)
        self.matcher = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) == 1 or self._learn(token, rank):
                self.matcher.add_word(token.decode("latin-1"), rank)
        self.compatible.clear()
        self.matcher.make_automaton()
        self.shorter = Cache(self._shorter)
        self.pieces = Cache(self._encode_piece)
        self._disputed, self._split_rare = _other_classes()

    def _learn(self, token: bytes, rank: int) -> bool:
        """Find the two tokens that merge into this one; a token that no merge makes is used only for a whole piece."""
        for cut in range(len(token) - 1, 0, -1):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is None or right is None or left >= rank or right >= rank:
                continue
            if (cut > 1 and left not in self.parts) or (len(token) - cut > 1 and right not in self.parts):
                continue
            if self._compatible((left, right)):
                self.parts[rank] = (left, right)
                self.merged[left, right] = rank
                return True
        return False

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of the two tokens leaves exactly these two.

        Undo merges at the seam, the latest first.  If two tokens that met there merge earlier than the
        one that was undone, the seam would not have survived.
        """
        left, right = pair
        before = len(self.ranks) + 1
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            own_left, own_right = self.parts.get(left), self.parts.get(right)
            if own_left is None and own_right is None:
                return True
            # Of two equal tokens the left one forms first, so the right one is undone first.
            if own_right is None or (own_left is not None and left > right):
                before, left = left, own_left[1]
            else:
                before, right = right + 1, own_right[0]

    def _shorter(self, rank: int) -> int | None:
        """The longest token that begins this one and isn't all of it."""
        token = self.bytes[rank].decode("latin-1")
        for cut in range(len(token) - 1, 0, -1):
            if self.matcher.exists(token[:cut]):
                return self.matcher.get(token[:cut])
        return None

    def _encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.encode_bytes(data)

    def encode_bytes(self, data: bytes) -> list[int]:
        """Tokens of one piece by backtracking from longest matches; a place found to be a dead end is never retried."""
        text, n = data.decode("latin-1"), len(data)
        if n == 0:
            return []
        longest = lambda at: next(self.matcher.iter_long(text, at))[1] if at < n else None
        out: list[int] = []
        dead = bytearray(n + 1)
        at, token = 0, longest(0)
        while token is not None:
            end = at + len(self.bytes[token])
            if not dead[end] and (not out or self.compatible[out[-1], token]):
                out.append(token)
                at, token = end, longest(end)
                continue
            token = self.shorter[token]
            if token is None:
                dead[at] = 1
                token = out.pop()
                at -= len(self.bytes[token])
                # the place after it is dead now, so a shorter token follows
        return out

    def split(self, text: str) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return _SPLIT.findall(text)
        return self._split_rare.findall(text)

    def encode(self, text: str) -> list[int]:
        self.pieces.trim(1_000_000)
        self.compatible.trim()
        return [i for ids in map(self.pieces.__getitem__, self.split(text)) for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


_SPLIT = regex.compile(PATTERN)


def _other_classes() -> tuple[frozenset[str], regex.Pattern]:
    """Characters that are letters, numbers or spaces here but not for tiktoken, or the other way round.

    The two libraries may hold different Unicode versions; the second value splits as tiktoken does.
    """
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([i]): i for i in range(256)}
    classes, disputed = {}, set()
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        probe = tiktoken.Encoding(name, pat_str=name + "+", mergeable_ranks=single, special_tokens={})
        theirs, ours = set(bytes(probe.encode_ordinary(text)).decode("utf-8")), set(regex.findall(name, text))
        disputed |= theirs ^ ours
        more, less = (_ranges(s) for s in (theirs - ours, ours - theirs))
        classes[name] = f"[{name}{more}]" if not less else f"[[{name}{more}]--[{less}]]"
    letter, number, space = classes[r"\p{L}"], classes[r"\p{N}"], classes[r"\s"]
    other = f"[^{space}{letter}{number}]"
    pattern = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|{space}+(?!(?!{space})(?s:.))|{space}+"
    return frozenset(disputed), regex.compile(pattern)


def _ranges(chars: set[str]) -> str:
    out, codes = [], sorted(map(ord, chars))
    for c in codes:
        if out and out[-1][1] == c - 1:
            out[-1][1] = c
        else:
            out.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in out)


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """The coder of a ranks file, made once in each Python worker."""
    return ByteBpe(read_ranks(path))


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids array<int>`` for every whole text; a missing text has none."""

    def work(batches):
        bpe = load(ranks_path)
        for batch in batches:
            ids = [bpe.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    kind = dict(documents.dtypes)["doc_id"]
    return arrow_pass(documents.select("doc_id", "text"), work, f"doc_id {kind}, ids array<int>")


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The ids' digest is over their decimal forms joined by commas, the other over the decoded bytes.
    """

    def work(batches):
        bpe = load(ranks_path)
        digits = Cache(str)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column("text").to_pylist():
                ids = bpe.encode(text or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = dict(documents.dtypes)["doc_id"]
    return arrow_pass(documents.select("doc_id", "text"), work, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
