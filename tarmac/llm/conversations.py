"""Repairs the turn structure of conversations.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, each with text. Turns are kept, deleted, given
another role or inserted, at the least total cost. The edits are found by
iterative-deepening A*: a depth-first search tries them in the order of their
letters under a cost bound that rises until a path ends well, so the first such
path is the cheapest and, of several, the first in the alphabet. States that
failed under a bound are remembered.

Only three states can follow a finished turn, so long conversations are searched in
stretches and the best way into each state is carried on. Memory stays bounded
by a stretch and one letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits. A truncated turn that stays costs ``TRUNCATED`` more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns that are searched together.
STRETCH = 64
#: What a conversation has had so far: nothing, a system turn, a user turn or an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_LETTERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FAULTS = ["blank", "duplicate", "truncated"]
_REPORT = "conv_id {id}, cost bigint, audit string, repaired_sha256 string"


def _next(state: int) -> int:
    """The turn that must come after ``state``, but for a first system turn."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[tuple[str, str | None], ...], state: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the edits (Delete, Insert, Keep, Rerole) that lead
    from ``state`` through ``turns``, pairs of role initial and fault, to one
    of ``goals``. None if nothing leads there."""
    n = len(turns)
    must = [fault in ("blank", "duplicate") for _, fault in turns]
    stays = [TRUNCATED * (fault == "truncated") for _, fault in turns]
    least = [0] * (n + 1)  # no path through the turns from here on is cheaper
    for k in range(n - 1, -1, -1):
        least[k] = least[k + 1] + (DELETE if must[k] else min(DELETE, stays[k]))
    failed = {}

    def search(k: int, state: int, left: int) -> str | None:
        if least[k] > left or failed.get((k, state), -1) >= left:
            return None
        if k == n and state in goals:
            return ""
        after = _next(state)
        steps = [("D", DELETE, k + 1, state)] if k < n else []
        steps.append(("I", INSERT, k, after))
        if k < n and not must[k]:
            kept = _LETTERS.get(turns[k][0])
            if kept == after or kept == SYSTEM and state == NOTHING:
                steps.append(("K", stays[k], k + 1, kept))
            steps.append(("R", REROLE + stays[k], k + 1, after))
        for letter, cost, turn, to in steps:
            if (rest := search(turn, to, left - cost)) is not None:
                return letter + rest
        failed[k, state] = left
        return None

    # Deleting every turn and inserting two reaches every goal that can be reached.
    for bound in range(least[0], DELETE * n + 2 * INSERT + 1):
        if (found := search(0, state, bound)) is not None:
            return bound, found
    return None


def edited(turns: list[tuple[str, str]], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the letters of ``edits`` leave."""
    rest = iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter == "K":
            state = _LETTERS[role[0]]
        else:
            state = _next(state)
            role = _NAMES[state]
        yield role, text


class Repair:
    """The cheapest repair of one conversation, fed in stretches of turns."""

    def __init__(self):
        self.ways = {NOTHING: (0, "", hashlib.sha256())}

    def feed(self, turns: list[tuple[str, str, str | None]], last: bool) -> None:
        """Takes turns (role, text, fault); ``last`` if none follow."""
        marks, ways = tuple((role[:1], fault) for role, _, fault in turns), {}
        for goals in [(NOTHING, ASSISTANT)] if last else [(x,) for x in range(4)]:
            for start, (cost, audit, digest) in self.ways.items():
                if found := cheapest_edits(marks, start, goals):
                    way = cost + found[0], audit + found[1], start, found[1], digest
                    if goals not in ways or way[:2] < ways[goals][:2]:
                        ways[goals] = way
        self.ways = {}
        for goals, (cost, audit, start, edits, digest) in ways.items():
            digest, first = digest.copy(), not set(audit[:len(audit) - len(edits)]) - {"D"}
            for role, text in edited([x[:2] for x in turns], edits, start):
                digest.update((f"{role}:{text}" if first else f"\n{role}:{text}").encode())
                first = False
            self.ways[goals[0]] = cost, audit, digest


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` with the ``place`` in the
    conversation and the first ``fault`` that holds: blank (white space only),
    duplicate (role and text came before), truncated (no ``.``, ``!`` or ``?``
    at the end). Null roles and texts are empty."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated"))
    return rows.withColumn("place", F.row_number().over(ordered)).withColumn("fault", fault)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``) with its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` each turn's first fault; ``illegal`` neighbours whose roles
    can't follow each other. ``audit`` has a letter for each edit: Delete,
    Insert, Keep, Rerole. ``repaired_sha256`` is of the repaired ``role:text``
    lines. Turns with equal numbers are taken in order of role and text, null
    numbers first; other columns are ignored. Without rows the result is empty.
    """
    marked, kind = marked_turns(turns), turns.schema["conv_id"].dataType.simpleString()
    before = F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("place"))
    steps = F.concat(before, F.substring("role", 1, 1))
    counts = (marked.withColumn("illegal", F.coalesce(~steps.isin("su", "ua", "au"), F.lit(False)))
              .groupBy("conv_id").agg(
                  F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
                  *(F.count_if(F.col("fault") == f).alias(f) for f in _FAULTS), F.count_if("illegal").alias("illegal")))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, state = None, [], None

        def report() -> dict:
            state.feed(held, last=True)
            (cost, audit, digest), = state.ways.values()
            return {"conv_id": now, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for conversation, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conversation != now:
                    if state:
                        done.append(report())
                    now, held, state = conversation, [], Repair()
                elif len(held) == STRETCH:
                    state.feed(held, last=False)
                    held = []
                held.append((role, text, fault))
            yield pa.RecordBatch.from_pylist(done, schema(batch))
        if state:
            yield pa.RecordBatch.from_pylist([report()], schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([("conv_id", batch.schema.field(0).type), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    repairs = (marked.sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text", "fault")
               .mapInArrow(repair, _REPORT.format(id=kind)))
    return (counts.join(repairs, counts["conv_id"].eqNullSafe(repairs["conv_id"])).drop(repairs["conv_id"])
            .select("conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` after their cheapest repair: ``conv_id``,
    ``turn`` (numbered from 0), ``role``, ``text`` and ``edit``, the letter of
    the edit that the turn comes from."""
    edits = (repair_report(turns).select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit <> ''"))
    steps = Window.partitionBy("conv_id").orderBy("step")
    edits = edits.withColumn("place", F.count_if(F.col("edit") != "I").over(steps)).withColumn(
        "place", F.when(F.col("edit") != "I", F.col("place")))
    rows = marked_turns(turns).select(F.col("conv_id").alias("of"), F.col("place").alias("at"), "role", "text")
    kept = edits.join(rows, edits["conv_id"].eqNullSafe(rows["of"]) & (edits["place"] == rows["at"]), "left").where("edit <> 'D'")
    turn = F.row_number().over(steps) - 1
    opens = F.first(F.col("role").startswith("s") & (F.col("edit") == "K")).over(steps.rowsBetween(Window.unboundedPreceding, 0))
    role = F.when(F.col("edit") == "K", F.col("role")).when((F.col("turn") - F.coalesce("opens", F.lit(False)).cast("int")) % 2 == 0, "user").otherwise("assistant")
    return (kept.withColumn("turn", turn).withColumn("opens", opens)
            .select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))
