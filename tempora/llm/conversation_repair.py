"""Repair the order of roles in conversations by the cheapest edits.

A conversation should read: perhaps a system turn, then user and assistant in turns, the assistant last; or nothing at
all.  Turns can be kept, given another role, deleted, or inserted without text.  The cheapest edits are found by
iterative-deepening A*: a depth-first search that tries edits in the order of their letters, under a cost limit that rises
until a path fits.  The first path that does is the answer, so of equally cheap repairs it is the first by its letters.
Places from which a search has failed are remembered with the cost that was left there.

The search sees one character a turn.  Long conversations are searched piece by piece, from each role to each role, and
the pieces are put together afterwards; inserted turns belong to the turn they precede, so no repair is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.common import arrow_pass, stored

#: What edits cost.  A truncated turn that isn't deleted adds to it.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns that are searched at a time; a search takes much longer the more edits it needs.
PIECE = 8
#: Turns whose characters are gathered in one row first.
_GATHERED = 4096

START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a changed or inserted turn gets after each role.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_BLANK = r"[^\x20\x09-\x0D]"


@lru_cache(100_000)
def piece_repair(turns: str, start: int, end: int | None) -> tuple[float, str]:
    """Cost and letters of the cheapest repair of ``turns`` after the role ``start``; cost is infinite if there is none.

    A turn is the first letter of its role (``x`` for others), a capital if it is truncated, or ``-`` if it has to go.
    ``end`` is the role that the last turn must have.  Without it the conversation ends here.
    """
    if end == START != start or end == SYSTEM != start and (start != START or "s" not in turns.lower()):
        return math.inf, ""
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i] == "-" or turns[i].isupper() else 0)
    exceeded = math.inf

    def search(i: int, role: int, inserted: int, left: float) -> str | None:
        nonlocal exceeded
        if least[i] > left:
            exceeded = min(exceeded, least[i] - left)
            return None
        if i == n and (role == end if end is not None else role in (START, ASSISTANT)):
            return ""
        if failed.get((i, role, inserted), -1) >= left:
            return None
        for letter, cost, step, then in edits(i, role, inserted):
            rest = search(i + step, then, 0 if step else inserted + 1, left - cost)
            if rest is not None:
                return letter + rest
        failed[i, role, inserted] = left
        return None

    def edits(i, role, inserted):
        turn = turns[i] if i < n else ""
        if turn:
            yield "D", DELETE, 1, role
        if inserted < 2 and (turn or end is None):
            yield "I", INSERT, 0, _NEXT[role]
        if turn and turn != "-":
            more = TRUNCATED * turn.isupper()
            if (role, turn.lower()) in _AFTER:
                yield "K", more, 1, _AFTER[role, turn.lower()]
            yield "R", REROLE + more, 1, _NEXT[role]

    limit = least[0]
    while True:
        failed: dict[tuple[int, int, int], float] = {}
        found = search(0, start, 0, limit)
        if found is not None:
            return limit, found
        if exceeded == math.inf:
            return math.inf, ""
        limit, exceeded = limit + exceeded, math.inf


def repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a whole conversation."""
    pieces = [turns[i : i + PIECE] for i in range(0, len(turns), PIECE)] or [""]
    cost, chosen = {role: piece_repair(pieces[-1], role, None) for role in range(4)}, []
    best = {role: c for role, (c, _) in cost.items()}
    chosen.append({role: (letters, None) for role, (_, letters) in cost.items()})
    for piece in reversed(pieces[:-1]):
        # Repairs of one piece that end in different roles differ in a letter, so the rest never decides a tie.
        ways = {role: min((c + best[end], letters, end) for end in range(4) for c, letters in [piece_repair(piece, role, end)]) for role in range(4)}
        best = {role: c for role, (c, *_) in ways.items()}
        chosen.append({role: (letters, end) for role, (_, letters, end) in ways.items()})
    out, role = [], START
    for ways in reversed(chosen):
        letters, end = ways[role]
        out.append(letters)
        role = end
    return int(best[START]), "".join(out)


def judged_turns(conversations: DataFrame) -> DataFrame:
    """Stored: ``conv_id, turn, place, role, text`` with each turn's first ``fault``: blank, duplicate, truncated or none.

    Turns are in the order of ``turn`` (missing ones first), then of role and text; ``place`` counts them from 0.  A missing
    role or text is a space.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", space("role"), space("text"))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")) - 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("place")) > 1
    fault = F.when(~F.col("text").rlike(_BLANK), "blank").when(again, "duplicate").when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return stored(rows.withColumn("fault", fault), "turns")


def _lines(turns: DataFrame, letter: Column) -> DataFrame:
    """``conv_id, letters``: one character for each turn, in order."""
    in_order = lambda key, value: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(key, value))), lambda x: x[value]), "").alias("letters")
    parts = turns.select("conv_id", "place", F.floor(F.col("place") / _GATHERED).alias("part"), letter.alias("letter"))
    return parts.groupBy("conv_id", "part").agg(in_order("place", "letter")).groupBy("conv_id").agg(in_order("part", "letters"))


def audits(turns: DataFrame) -> DataFrame:
    """Of each conversation in ``turns`` (see :func:`judged_turns`): its faults counted, and the ``cost`` and letters (``audit``) of its repair.

    ``gaps`` counts the numbers missing between the first and the last ``turn``, ``illegal`` the neighbours that can't
    follow each other.
    """
    first = F.substring("role", 1, 1)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(F.when(first.isin("s", "u", "a"), first).otherwise("x"))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    pair = F.concat(F.lag(first).over(Window.partitionBy("conv_id").orderBy("place")), first)
    counts = turns.withColumn("wrong", ~pair.isin("su", "ua", "au")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count(F.when(F.col("wrong"), 1)).alias("illegal"),
    )

    def work(batches):
        for batch in batches:
            costs, letters = zip(*map(repair, batch.column("letters").to_pylist())) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(letters, pa.string())], [*batch.schema.names[:-1], "cost", "audit"])

    rows = counts.join(_lines(turns, letter), "conv_id")
    schema = ", ".join(f"{c} {kind}" for c, kind in rows.dtypes[:-1])
    return stored(arrow_pass(rows, work, f"{schema}, cost long, audit string"), "audits")


def _steps(letters: str, roles: str) -> Iterator[tuple[int, int | None, str | None]]:
    """Place, old turn and new role of each turn that a repair leaves; ``roles`` are the old roles' first letters."""
    turn, role = 0, START
    for place, letter in enumerate(letters):
        if letter == "K":
            role = _AFTER[role, roles[turn]]
            yield place, turn, None
        elif letter != "D":
            role = _NEXT[role]
            yield place, None if letter == "I" else turn, _NAMES[role]
        turn += letter != "I"


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``; inserted turns have an empty text."""

    def work(batches):
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, letters, roles in zip(*(c.to_pylist() for c in batch.columns)):
                rows = list(_steps(letters, roles))
                for i in range(0, len(rows), 10_000):
                    place, turn, role = zip(*rows[i : i + 10_000])
                    columns = [pa.array([conv_id] * len(place), kind), pa.array(place, pa.int64()), pa.array(turn, pa.int64()), pa.array(role, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "turn", "role"])

    first = F.substring("role", 1, 1)
    rows = audits.select("conv_id", "audit").join(_lines(turns, F.when(first == "", " ").otherwise(first)), "conv_id")
    edits = arrow_pass(rows, work, f"conv_id {dict(turns.dtypes)['conv_id']}, place long, turn long, role string")
    own = turns.select("conv_id", F.col("place").cast("long").alias("turn"), F.col("role").alias("old"), "text")
    return edits.join(own, ["conv_id", "turn"], "left").select("conv_id", "place", F.coalesce("role", "old").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, in the order of ``place``.

    Texts pass by in order and are never gathered, however long a conversation is.
    """

    def work(batches):
        last, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if digest and conv_id == last:
                    digest.update(b"\n" + line)
                    continue
                done += [(last, digest.hexdigest())] if digest else []
                last, digest = conv_id, hashlib.sha256(line)
            yield rows_of(done, kind)
        if digest:
            yield rows_of([(last, digest.hexdigest())], kind)

    def rows_of(done, kind):
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return arrow_pass(rows, work, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
