"""Repairs of made-up, deliberately damaged conversations against a shortest-path search."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tarmac.llm import conversations


def shortest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str]:
    """Dijkstra over (turns taken, last role); ties to the first audit."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, k, last = heapq.heappop(heap)
        if k == len(turns) and last in ("", "a"):
            return cost, audit
        if (k, last) in seen:
            continue
        seen.add((k, last))
        after = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", k, after))
        if k < len(turns):
            role, _, fault = turns[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last))
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                heapq.heappush(heap, (cost + 2 + more, audit + "R", k + 1, after))
                if role[:1] == after or role[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + more, audit + "K", k + 1, role[0]))


@pytest.mark.parametrize("stretch", [3, 64])
def test_cheapest_repair(stretch, monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    chooser = random.Random(stretch)
    for _ in range(400):
        turns = [(chooser.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), f"t{k}",
                  chooser.choice([None, None, None, "blank", "duplicate", "truncated"])) for k in range(chooser.randint(0, 14))]
        state = conversations.Repair()
        for at in range(0, len(turns), stretch):
            state.feed(turns[at:at + stretch], last=at + stretch >= len(turns))
        if not turns:
            state.feed([], last=True)
        (cost, audit, digest), = state.ways.values()
        assert (cost, audit) == shortest(turns)
        lines = [f"{r}:{t}" for r, t in conversations.edited([t[:2] for t in turns], audit, conversations.NOTHING)]
        assert digest.hexdigest() == hashlib.sha256("\n".join(lines).encode()).hexdigest()


TURNS = "conv_id string, turn int, role string, text string, place int, cost int"


def test_report_and_turns_by_hand(spark):
    rows = [("a", 0, "system", "Be brief."), ("a", 1, "user", "Hi?"), ("a", 1, "user", "Hi?"), ("a", 4, "assistant", "Hello"),
            ("b", None, None, None), ("b", None, "user", " \n"), ("c", 3, "assistant", "So."), ("c", 3, "assistant", "Yes.")]
    table = spark.createDataFrame([(*r, 9, 9) for r in rows], TURNS)
    report = {r.conv_id: tuple(r)[1:8] for r in conversations.repair_report(table).collect()}
    assert report == {"a": (2, 0, 1, 1, 1, 4, "KKDK"), "b": (0, 2, 0, 0, 1, 6, "DD"), "c": (0, 0, 0, 0, 1, 2, "RK")}
    turns = [tuple(r) for r in conversations.repaired_turns(table).orderBy("conv_id", "turn").collect()]
    assert turns == [("a", 0, "system", "Be brief.", "K"), ("a", 1, "user", "Hi?", "K"), ("a", 2, "assistant", "Hello", "K"),
                     ("c", 0, "user", "So.", "R"), ("c", 1, "assistant", "Yes.", "K")]
    assert conversations.repair_report(table.limit(0)).collect() == []


def test_one_very_long_conversation(spark):
    roles = ["user", "assistant"]
    rows = [("x", k, roles[k % 2], f"Turn {k}.", 0, 0) for k in range(5000) if k % 100 != 7]
    long = "word " * 200_000
    table = spark.createDataFrame(rows + [("x", 5000, "user", long + ".", 0, 0)], TURNS)
    found, = conversations.repair_report(table).collect()
    assert found.gaps == found.illegal == 50 and found.cost == 102 and found.audit.count("I") == 51
