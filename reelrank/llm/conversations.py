"""Repair of conversations by the cheapest edits, found as lightest derivations.

A sound conversation is empty, or user and assistant take turns in whole pairs, after a
system turn at most.  Edits keep a turn, give it another role, delete it or insert an
empty one.  Each edit of a turn is an item that holds from the start; a further item
says that the edits up to some turn lead to some state of a sound conversation.  Two
items, a state and an edit, derive the next state.  An item's value is its cost and then
its audit, the edits' initials in order, and a derived value is never below those it comes from.
So an agenda that hands out items by rising value (Knuth's generalisation of Dijkstra's
algorithm) gives every item its lightest derivation the first time, and the search ends
when the goal is handed out.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources import workspace

BLANKS = " \t\n\x0b\x0c\r"
#: What may follow in a conversation that is empty so far (0), after a system turn (1), a user (2), an assistant (3).
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND = (0, 3)
#: Stands in place of a state where an item is an edit.
EDIT = -1
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Turns that one agenda covers; longer conversations go from one agenda to the next.
PART = 64


def edits(code: str) -> Iterator[tuple[int, str, str]]:
    """The edits of a turn: cost, initial, and the role's initial that stands afterwards.

    ``code`` is the role's initial, in capitals if the text is truncated, or ``-`` if the
    turn must go.
    """
    yield DELETE, "D", ""
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        yield extra, "K", code.lower()
        yield from ((REROLE + extra, "R", role) for role in "ua")


def lightest(codes: str, starts: dict[int, tuple[int, int]], last: bool) -> dict[int, tuple[int, int, str]]:
    """The lightest way through ``codes`` to each state: its cost, the start's rank and the edits.

    ``starts`` gives states with a cost and the rank of their audits so far.  The search
    goes on to all states at the end, or if ``last``, only to the first sound one.
    """
    turns = [((cost, 0, ""), (at, EDIT, initial, role)) for at, code in enumerate(codes) for cost, initial, role in edits(code)]
    states = [((cost, rank, ""), (0, state, "", "")) for state, (cost, rank) in starts.items()]
    agenda = turns + states
    heapq.heapify(agenda)
    reached: list[dict[int, tuple[int, int, str]]] = [{} for _ in range(len(codes) + 1)]
    known: list[list[tuple[int, str, str]]] = [[] for _ in range(len(codes) + 1)]

    def derive(at: int, state: int, value: tuple[int, int, str], edit: tuple[int, str, str]) -> None:
        cost, initial, role = edit
        after = NEXT[state].get(role) if role else state
        if after is not None:
            total = (value[0] + cost, value[1], value[2] + initial)
            heapq.heappush(agenda, (total, (at + (initial != "I"), after, "", "")))

    while agenda:
        value, (at, state, initial, role) = heapq.heappop(agenda)
        if state == EDIT:
            known[at].append((value[0], initial, role))
            for before, so_far in reached[at].items():
                derive(at, before, so_far, known[at][-1])
        elif state not in reached[at]:
            reached[at][state] = value
            if last and at == len(codes) and state in SOUND:
                return {state: value}
            for edit in known[at]:
                derive(at, state, value, edit)
            if last or at < len(codes):
                for role in "ua":
                    derive(at, state, value, (INSERT, "I", role))
    return reached[-1]


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make ``codes`` sound; of equal costs, the first audit in ASCII order.

    A part ends with an edit of its last turn.  Then no audit continues another one, and
    their order so far is all that later parts need.
    """
    if len(codes) <= PART:
        return _short(codes)
    ways: dict[int, tuple[int, int, tuple]] = {0: (0, 0, ())}
    for at in range(0, len(codes), PART):
        found = lightest(codes[at : at + PART], {s: w[:2] for s, w in ways.items()}, at + PART >= len(codes))
        past = {rank: audits for _, rank, audits in ways.values()}
        order = sorted(found, key=lambda s: found[s][1:])
        ways = {s: (found[s][0], k, (past[found[s][1]], found[s][2])) for k, s in enumerate(order)}
    ((cost, _, audits),) = ways.values()
    parts = []
    while audits:
        audits, part = audits
        parts.append(part)
    return cost, "".join(reversed(parts))


@functools.lru_cache(maxsize=100_000)
def _short(codes: str) -> tuple[int, str]:
    ((cost, _, audit),) = lightest(codes, {0: (0, 0)}, True).values()
    return cost, audit


def edited(codes: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: their place before, if not inserted, and their role, if new."""
    turns: list[tuple[int | None, str | None]] = []
    at, state = 0, 0
    for edit in audit:
        if edit != "D":
            role = codes[at].lower() if edit == "K" else "a" if state == 2 else "u"
            turns.append((None if edit == "I" else at, None if edit == "K" else {"u": "user", "a": "assistant"}[role]))
            state = NEXT[state][role]
        at += edit != "I"
    return turns


def examine(marks: list[str]) -> dict:
    """Faults and repair of one conversation; a mark is a flag, a digest of role and text, and the role's initial."""
    faults, codes, seen = {"b": 0, "d": 0, "t": 0}, [], set()
    for mark in marks:
        fault, same, initial = mark[0], mark[1:33], mark[33:]
        if fault != "b" and same in seen:
            fault = "d"
        seen.add(same)
        if fault in faults:
            faults[fault] += 1
        code = initial if initial in ("s", "u", "a") else "x"
        codes.append("-" if fault in "bd" else code.upper() if fault == "t" else code)
    initials = [mark[33:] for mark in marks]
    cost, audit = cheapest("".join(codes))
    return {
        "blank": faults["b"],
        "duplicate": faults["d"],
        "truncated": faults["t"],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "edited": [{"at": at, "role": role} for at, role in edited("".join(codes), audit)],
    }


FOUND = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, edited array<struct<at int, role string>>"


def repair(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text), with its faults and its repaired turns.

    Returns conv_id, gaps (turn numbers that are missing), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbours that may not follow each other), cost, audit, and
    ``repaired``, an array of (role, text).  Turns stand in order of their number, null first, then
    of role and text.  A null role or text counts as one blank, and a null conv_id as a conversation
    of its own.  A turn is blank without a character other than white space, a duplicate if role and
    text stand earlier, and truncated if its last such character does not end a sentence.  Other
    columns are left out; an empty table gives an empty result.  Like a document, a conversation
    must fit into one row.
    """
    workspace.ensure_importable(rows.sparkSession)

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([examine(list(marks)) for marks in batch])

    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def mark(turn):
        written = F.rtrim(turn["text"], F.lit(BLANKS))
        flag = F.when(written == "", "b").when(F.right(written, F.lit(1)).isin(*".!?"), "-").otherwise("t")
        same = F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]).cast("binary"))
        return F.concat(flag, same, F.substring(turn["role"], 1, 1))

    def after(edit):
        turn = F.get("turns", edit["at"])
        return F.struct(F.coalesce(edit["role"], turn["role"]).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    numbers = F.filter("turns.turn", F.isnotnull)
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return whole.withColumn("found", found(F.transform("turns", mark))).select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")),
        F.transform("found.edited", after).alias("repaired"),
    )
