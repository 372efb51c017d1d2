"""Hard negatives and conversation repair against brute-force readings of small, made-up inputs."""

import hashlib
import heapq
import random

import numpy as np
import pytest

from tempora.llm import conversation_repair, hard_negatives


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    # Made-up vectors with ties, a repeated row, a missing label, missing and broken vectors, and a short one.
    monkeypatch.setattr(hard_negatives, "CHUNK", 37)
    r = np.random.default_rng(4)
    centre = r.normal(size=(3, 8))
    rows = [(i, (centre[i % 3] * (i % 5 > 0) + r.normal(size=8) * 0.6).round(1).tolist(), i % 3) for i in range(300)]
    rows += [rows[7], (300, rows[0][1], None), (301, None, 1), (302, [1.0, None], 1), (303, [float("nan")] * 8, 1), (304, [1.0, 2.0], 1), (310, [0.0] * 8, 2), (320, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = [tuple(x) for x in hard_negatives.mine(df, "vec_id % 10 = 0").collect()]
    usable = {i: (np.floor(256 * np.array(v + [0.0] * (8 - len(v)))), label) for i, v, label in rows if label is not None and v is not None and all(x is not None and x == x for x in v)}
    want = []
    for a, (vector, label) in usable.items():
        if a % 10 == 0:
            ranked = sorted((-int(vector @ y), i) for i, (y, _) in usable.items() if i != a)
            for p, positive in [x for x in ranked if usable[x[1]][1] == label][:5]:
                negatives = [(s, i) for s, i in ranked if usable[i][1] != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
                want += [(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(negatives)]
    assert len(want) > 500 and sorted(got) == sorted(want)
    assert hard_negatives.mine(df.limit(0), "vec_id % 10 = 0").count() == 0


def cheapest(turns):
    """Cost and letters of the best repair, by trying all in the order of cost and letters."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap = [(0, "", 0, "")]
    while True:
        cost, letters, i, role = heapq.heappop(heap)
        if i == len(turns) and role in ("", "a"):
            return cost, letters
        heapq.heappush(heap, (cost + 5, letters + "I", i, following[role]))
        if i < len(turns):
            turn, more = turns[i], 5 * turns[i].isupper()
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, role))
            if turn != "-":
                heapq.heappush(heap, (cost + more + 1, letters + "R", i + 1, following[role]))
                if (role, turn.lower()) in after:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, after[role, turn.lower()]))


@pytest.mark.parametrize("piece", [2, 8])
def test_repairs_are_the_cheapest(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    r = random.Random(6)
    for _ in range(400):
        turns = "".join(r.choice("suauauaSUAx-") for _ in range(r.randint(0, 6)))
        assert conversation_repair.repair(turns) == cheapest(turns), turns


def test_long_conversations_are_repaired():
    r = random.Random(7)
    turns = "s" + "".join("ua"[i % 2] if r.random() < 0.9 else r.choice("uasx-UA") for i in range(3000))
    cost, letters = conversation_repair.repair(turns)
    roles = "".join({"user": "u", "assistant": "a", None: turns[t].lower() if t is not None else ""}[role] for _, t, role in conversation_repair._steps(letters, turns.lower()))
    assert len(letters.replace("I", "")) == len(turns) and 0 < cost < 3000 and roles == "s" + "ua" * (len(roles) // 2)


def test_conversations_are_judged_and_repaired(spark):
    # Made-up chats: a sound one, one with every fault, one without anything left, and rows without an id.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    rows += [(2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 7, "assistant", " \n"), (2, 8, "user", "So."), (2, None, "tool", "cut off"), (2, 9, None, None)]
    rows += [(3, 0, "user", ""), (None, 1, "user", "Lost.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "2 as fault")
    turns = conversation_repair.judged_turns(df)
    audits = conversation_repair.audits(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.digests(conversation_repair.repaired(turns, audits)).collect()}
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    # In order: tool "cut off", user "Why?", its copy, blank, user "So.", blank.  The last user becomes the assistant.
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 2, 1, 1, 3, 9, "DKDDRD"), 3: (0, 1, 0, 0, 0, 2, "D")}
    assert digests == {1: sha("system:Be kind.", "user:Hi!", "assistant:Hello."), 2: sha("user:Why?", "assistant:So.")}
    assert conversation_repair.audits(conversation_repair.judged_turns(df.limit(0))).count() == 0
