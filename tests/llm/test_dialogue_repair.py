"""Conversation repair against an exhaustive search over made-up conversations."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from retail_mart.llm import dialogue_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, copy string, step int"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(roles: list[str], must_go: list[bool], cut: list[bool]) -> tuple[int, str]:
    """The least (cost, letters) of all edit sequences, tried in order of cost and letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, at, result = heappop(heap)
        if at == len(roles) and SOUND.fullmatch(result):
            return cost, letters
        if len(result) < 2 * len(roles) + 2:
            for role in "ua":
                heappush(heap, (cost + 2, letters + "I", at, result + role))
        if at < len(roles):
            heappush(heap, (cost + 3, letters + "D", at + 1, result))
            if not must_go[at]:
                if roles[at]:
                    heappush(heap, (cost + cut[at], letters + "K", at + 1, result + roles[at]))
                for role in "ua":
                    heappush(heap, (cost + 2 + cut[at], letters + "R", at + 1, result + role))
    raise AssertionError


def made_up_turns() -> list[tuple]:
    """Invented short conversations with every kind of fault."""
    rnd = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(rnd.randrange(1, 6)):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rnd.choice(["Yes.", "No!", "Why?\n", "cut off", " \t", "", None, f"Line {conv} {turn}."])
            rows.append((conv, rnd.choice([turn, turn, turn, turn * 2, None]), role, text, "x", 1))
    return rows


def expected_report(rows: list[tuple]) -> dict[int, tuple]:
    """Each conversation's report, worked out row by row."""
    found = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((r[1] is not None, r[1] or 0), r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        seen, faults = set(), []
        for _, role, text in own:
            said = text.rstrip(" \t\n\x0b\f\r")
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
            seen.add((role, text))
        cost, audit = cheapest([role[:1] for _, role, _ in own], [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
        turns = {t for (known, t), _, _ in own if known}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        lines, at, left = [], "", iter(own)
        for letter in audit:
            turn = next(left) if letter != "I" else (None, "", "")
            if letter == "D":
                continue
            role = turn[1] if letter == "K" else "assistant" if at == "u" else "user"
            at = role[:1]
            lines.append(f"{role}:{turn[2]}")
        found[conv] = (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")),
                       sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())
    return found


def test_report_equals_exhaustive_search(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows + [(None, 0, "user", "Hi.", "x", 1)], SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(turns).collect()}
    assert found == expected_report(rows)


def test_repaired_turns_are_sound_and_keep_texts(spark):
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    steps = repair.repair_conversations(turns).orderBy("conv_id", "step").collect()
    roles: dict[int, str] = {}
    for row in steps:
        roles[row.conv_id] = roles.get(row.conv_id, "") + (row.role[0] if row.edit != "D" else "")
    assert all(SOUND.fullmatch(r) for r in roles.values())
    assert sum(r.edit != "I" for r in steps) == turns.count()


def test_long_conversation_spills_and_stays_the_same(spark, monkeypatch):
    """A made-up conversation of many turns gives the same edits whether or not it fits in memory."""
    roles = [random.Random(i).choice(["user", "assistant", "system"]) for i in range(70_000)]

    def edits() -> list[tuple]:
        conversation = repair.Conversation(1)
        for i, role in enumerate(roles):
            conversation.add(role, f"Turn {i}.", "truncated" if i % 7 == 0 else "", 0)
        return list(conversation.steps())

    whole = edits()
    monkeypatch.setattr(repair, "SPILL_BYTES", 1000)
    assert edits() == whole
    assert SOUND.fullmatch("".join(row[3][0] for row in whole if row[2] != "D"))


@pytest.mark.parametrize("job", [repair.repair_conversations, repair.repair_report])
def test_no_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
