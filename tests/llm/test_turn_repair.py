"""Conversation repairs against a search through all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from keyshift.llm import turn_repair

FOLLOWS = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
SCHEMA = "conv_id int, turn int, role string, text string, cost int"


def _cheapest(rows: list[tuple]) -> tuple[int, str]:
    """The least cost and letters for rows of role, text and fault, from the end backwards."""
    @lru_cache(None)
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(rows) and last in ("", "assistant") else []

        def go(cost, letter, to, place=at + 1, new=0):
            rest = best(place, to, new)
            ways.append((cost + rest[0], letter + rest[1]))
        if inserted < 2:
            go(2, "I", FOLLOWS[last], at, inserted + 1)
        if at < len(rows):
            role, _, fault = rows[at]
            go(3, "D", last)
            if fault in (None, "truncated"):
                go(2 + (fault is not None), "R", FOLLOWS[last])
                if role == FOLLOWS[last] or (role, last) == ("system", ""):
                    go(int(fault is not None), "K", role)
        return min(ways, default=(10 ** 9, ""))
    for at in range(len(rows), 0, -50):
        best(at, "user", 0)
    return best(0, "", 0)


def _faults(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for _, _, role, text in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_a_full_search(spark):
    pick = random.Random(3)
    texts = ["Yes.", "No!", "cut off", " ", None, "So? \n", "…", "a\x85"]
    conversations = {}
    for conv_id in range(60):
        size = pick.choice([1, 2, 3, 5, 8, 20, 64, 65, 200])
        roles = pick.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None], ["user"], ["tool"]])
        rows = [(conv_id, turn, pick.choice(roles), pick.choice(texts[:3]) + f"{turn}." if pick.random() < .8 else pick.choice(texts))
                for turn in sorted(pick.choices(range(size * 2), k=size))]
        conversations[conv_id] = sorted(rows, key=lambda r: (r[1], r[2] or "", r[3] or ""))
    rows = [(*row, 7) for conv in conversations.values() for row in conv]
    pick.shuffle(rows)
    got = {r["conv_id"]: r for r in turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == conversations.keys()
    for conv_id, conv in conversations.items():
        faults = _faults(conv)
        row = got[conv_id]
        assert (row["cost"], row["audit"]) == _cheapest(faults)
        assert [row["blank"], row["duplicate"], row["truncated"]] == [
            sum(f == name for *_, f in faults) for name in ("blank", "duplicate", "truncated")]


def test_edits_in_order(spark):
    rows = [(1, None, "system", "Be kind."), (1, 3, "assistant", "Hello."), (1, 5, "assistant", "Hello."),
            (1, 6, "user", "And"), (1, 6, "user", "And")]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    edits = [(r["edit"], r["fault"], r["turn"], r["role"], r["text"]) for r in turn_repair.repair_turns(df).collect()]
    assert edits == [("K", None, None, "system", "Be kind."), ("I", None, None, "user", ""),
                     ("K", None, 3, "assistant", "Hello."), ("D", "duplicate", 5, None, "Hello."),
                     ("D", "truncated", 6, None, "And"), ("D", "duplicate", 6, None, "And")]
    report = turn_repair.repair_report(df).first()
    assert (report["gaps"], report["illegal"], report["cost"], report["audit"]) == (1, 3, 11, "KIKDDD")
    assert report["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:Hello.").hexdigest()


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(4,), (4,), (None,)], "conv_id int")
    assert turn_repair.repair_report(none).count() == 0
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert {tuple(r) for r in turn_repair.repair_report(none, ids).collect()} == {(4, *nothing), (None, *nothing)}
    rows = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")],
                                 "conv_id int, turn int, role string, text string")
    assert turn_repair.repair_report(rows, ids).filter("conv_id is null").first()["audit"] == "KK"
