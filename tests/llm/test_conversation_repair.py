"""Conversation repairs against a search over all edits. All messages are made up, their faults included."""

from __future__ import annotations

import heapq
import random
import re

from aquifer.llm.conversation_repair import cheapest_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, messages int"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def _search(signature: str) -> tuple[int, str]:
    """The cheapest edits, tried in order of their cost and then of their letters."""
    paths, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, state = heapq.heappop(paths)
        if at == len(signature) and state in ("", "a"):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        wanted = FOLLOWS[state]
        heapq.heappush(paths, (cost + 5, audit + "I", at, wanted))
        if at < len(signature):
            letter = signature[at]
            heapq.heappush(paths, (cost + 2, audit + "D", at + 1, state))
            if letter != "-":
                role, cut = letter.lower(), 5 * letter.isupper()
                heapq.heappush(paths, (cost + 1 + cut, audit + "R", at + 1, wanted))
                if role == wanted or role == "s" and state == "":
                    heapq.heappush(paths, (cost + cut, audit + "K", at + 1, role))


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(5)
    signatures = {"".join(draw.choices("suaoSUAO-", [2, 6, 6, 1, 1, 2, 2, 1, 2], k=draw.randint(0, 9))) for _ in range(1500)}
    found = cheapest_repairs(spark.createDataFrame([(s,) for s in signatures], "signature string")).collect()
    assert {r.signature: (r.cost, r.audit) for r in found} == {s: _search(s) for s in signatures}


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 1, "user", "Hello there."), (1, 3, "assistant", " \n"),
        (1, 4, "assistant", "Good day!  "), (1, 7, "user", "And the"),
        (2, 0, "assistant", "Hi."), (2, 1, "assistant", "How are you?"),
        (3, None, None, None), (3, None, "tool", "42"), (None, 0, "user", "Alone."),
    ]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (3, 1, 1, 1, 2)
    assert (first.cost, first.audit) == (6, "KKDDKD")
    assert [tuple(m) for m in first.repaired] == [("system", "Be kind."), ("user", "Hello there."), ("assistant", "Good day!  ")]
    assert (found[2].cost, found[2].audit) == (1, "RK") and [m.role for m in found[2].repaired] == ["user", "assistant"]
    assert (found[3].gaps, found[3].blank, found[3].truncated, found[3].audit, found[3].repaired) == (0, 1, 1, "DD", [])
    assert found[None].audit == "D"


def test_long_conversations_and_empty_tables(spark):
    rows = [(i, t, ("user", "assistant")[t % 2], f"Number {t}.", "x", 1) for i in (1, 2) for t in range(5000) if (i, t) != (2, 77)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].cost == 0 and found[1].audit == "K" * 5000
    assert found[2].cost == 2 and re.fullmatch("K*DK*", found[2].audit) and found[2].gaps == 1
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
