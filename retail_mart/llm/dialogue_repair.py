"""Cheapest repair of damaged conversations, streamed turn by turn.

A sound conversation has roles that start with `s?(ua)+` by their initials: an optional
system turn, then user and assistant in turn. Conversations that lost, repeated or garbled
turns are brought to that form by the edits that cost least.
"""

from __future__ import annotations

import tempfile
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from pickle import dump, load

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Cost of each edit; a cut-off turn that stays costs TRUNCATED_COST more.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: What a conversation may hold in memory before it goes to the task's scratch file.
SPILL_BYTES = 16 << 20
OUT_ROWS, OUT_CHARS = 4096, 8 << 20

# Where a conversation stands: nothing yet, after its system turn, after a user turn, after an answer.
START, SYSTEM, USER, ANSWERED = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ANSWERED}, ANSWERED: {"u": USER}}
#: The place that an inserted or renamed turn leads to, and its role.
FREE = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ANSWERED, "assistant"), ANSWERED: (USER, "user")}
LETTERS = DELETE + KEEP + REROLE

Layer = tuple[tuple[int, int] | None, ...]
FIRST: Layer = ((0, 0), None, None, None)
STEPS_SCHEMA = ("conv_id long, step long, edit string, role string, text string, old_role string, fault string, "
                "missing_turns long, cost long")


@cache
def advance(layer: Layer, initial: str, must_go: bool, truncated: bool) -> tuple[Layer, int]:
    """The best ways to each place after one more turn, and packed backpointers.

    A layer holds for each place the cost above the cheapest one and the rank of its edits in
    ASCII order, or None if the place can't be reached. Both are small numbers, so few
    different layers exist and each is worked out once. A backpointer takes six bits: the
    place before, the turns inserted there (two at most, as three lead where one does), and
    the edit of this turn. No way's edits begin another's, since all have as many letters
    other than I and end in one; so ranks also order what is appended to them.
    """
    best: list = [None] * 4
    for before, way in enumerate(layer):
        if way is None:
            continue
        at = before
        for inserts in range(3):
            options = [(DELETE, at)]
            if not must_go:
                options.append((REROLE, FREE[at][0]))
                if initial in FOLLOWS[at]:
                    options.append((KEEP, FOLLOWS[at][initial]))
            for letter, place in options:
                cost = way[0] + inserts * COSTS[INSERT] + COSTS[letter] + (truncated and letter != DELETE) * TRUNCATED_COST
                found = (cost, way[1], INSERT * inserts + letter, before)
                if best[place] is None or found < best[place]:
                    best[place] = found
            at = FREE[at][0]
    least = min(way[0] for way in best if way)
    ranks = {way[1:3]: rank for rank, way in enumerate(sorted((w for w in best if w), key=lambda w: w[1:3]))}
    back = sum((way[3] | (len(way[2]) - 1) << 2 | LETTERS.index(way[2][-1]) << 4) << 6 * place for place, way in enumerate(best) if way)
    return tuple(way and (way[0] - least, ranks[way[1:3]]) for way in best), back


def final_way(layer: Layer) -> tuple[int, int]:
    """The place that the cheapest whole repair leaves after the last turn, and the turns appended there."""
    appended = {START: 0, SYSTEM: 2, USER: 1, ANSWERED: 0}
    return min((way[0] + appended[place] * COSTS[INSERT], way[1], place, appended[place]) for place, way in enumerate(layer) if way)[2:]


class Conversation:
    """One conversation's turns and backpointers, in memory up to a size and then in scratch files of this task."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.count, self.layer = conv_id, 0, FIRST
        self.turns = tempfile.SpooledTemporaryFile(SPILL_BYTES)
        self.ways = tempfile.SpooledTemporaryFile(SPILL_BYTES)
        self.recent = array("I")

    def add(self, role: str, text: str, fault: str, missing: int) -> None:
        """Take in the next turn."""
        self.layer, back = advance(self.layer, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        self.recent.append(back)
        self.count += 1
        dump((role, text, fault, missing), self.turns)
        if len(self.recent) == 1 << 16:
            self.flush()

    def flush(self) -> None:
        self.ways.write(self.recent.tobytes())
        self.recent = array("I")

    def edits(self) -> Iterator[tuple[int, str]]:
        """For each turn, the turns inserted before it and its edit; last, the turns appended.

        Walks the backpointers from the end, block by block, and writes each decision over them.
        """
        self.flush()
        place, appended = final_way(self.layer)
        blocks = range(0, self.count, 1 << 16)
        for start in reversed(blocks):
            self.ways.seek(4 * start)
            block = np.frombuffer(self.ways.read(4 << 16), np.uint32).tolist()
            for i in range(len(block) - 1, -1, -1):
                block[i] = block[i] >> 6 * place & 63
                place = block[i] & 3
            self.ways.seek(4 * start)
            self.ways.write(np.array(block, np.uint32).tobytes())
        for start in blocks:
            self.ways.seek(4 * start)
            for way in np.frombuffer(self.ways.read(4 << 16), np.uint32).tolist():
                yield way >> 2 & 3, LETTERS[way >> 4]
        yield appended, ""

    def steps(self) -> Iterator[tuple]:
        """The edits in order, as rows of STEPS_SCHEMA."""
        place, step = START, 0
        self.turns.seek(0)
        for inserts, letter in self.edits():
            for _ in range(inserts):
                place, role = FREE[place]
                yield self.conv_id, step, INSERT, role, "", None, None, 0, COSTS[INSERT]
                step += 1
            if letter:
                old, text, fault, missing = load(self.turns)
                role = old
                if letter == REROLE:
                    place, role = FREE[place]
                elif letter == KEEP:
                    place = FOLLOWS[place][old[:1]]
                cost = COSTS[letter] + (fault == "truncated" and letter != DELETE) * TRUNCATED_COST
                yield self.conv_id, step, letter, role, text, old, fault or None, missing, cost
                step += 1
        self.turns.close()
        self.ways.close()


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of conversations that arrive turn by turn; one may span any number of batches."""
    names = [field.split()[0] for field in STEPS_SCHEMA.split(", ")]
    out: list[tuple] = []
    size = 0

    def finished(conversation: Conversation) -> Iterator[pd.DataFrame]:
        nonlocal out, size
        for row in conversation.steps():
            out.append(row)
            size += len(row[4])
            if len(out) >= OUT_ROWS or size >= OUT_CHARS:
                yield pd.DataFrame(out, columns=names)
                out, size = [], 0

    current = None
    for batch in batches:
        for conv_id, role, text, fault, missing in zip(*(batch[name].tolist() for name in ("conv_id", "role", "text", "fault", "missing_turns"))):
            if current is None or current.conv_id != conv_id:
                if current:
                    yield from finished(current)
                current = Conversation(conv_id)
            current.add(role, text, fault, missing)
    if current:
        yield from finished(current)
    if out:
        yield pd.DataFrame(out, columns=names)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, role, text, fault, missing_turns) gathered by conversation and sorted by turn, nulls first.

    A turn's fault is the first that holds of: `blank` (nothing but whitespace), `duplicate`
    (same role and text as an earlier turn), `truncated` (doesn't end in `.`, `!` or `?`), else
    empty. `missing_turns` counts the turn numbers skipped before it. One exchange by
    conversation serves both windows and the repair; sorts spill.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    order = ["turn", "role", "text", "copy"]
    skipped = F.col("turn") - F.lag("turn").over(Window.partitionBy("conv_id").orderBy(*order)) - 1
    said = F.rtrim("text", F.lit(WHITESPACE))
    fault = (F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.withColumn("copy", copy).withColumn("missing_turns", F.greatest(F.coalesce(skipped, F.lit(0)), F.lit(0)))
            .sortWithinPartitions("conv_id", *order).select("conv_id", "role", "text", fault.alias("fault"), "missing_turns"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation sound roles, one row per edit in order.

    `turns` holds (conv_id, turn, role, text). Edits: K keeps a turn, R gives it the role user or
    assistant, D deletes it (always, if it is blank or a duplicate), I inserts an empty one. Of
    equally cheap repairs, the one whose edit letters come first in ASCII order is chosen.
    Rows out (STEPS_SCHEMA): all edits, with the turn's role after and before, its text and its
    fault; the repaired conversation is the rows other than D, by `step`.

    Rows without conv_id are left out. A null or empty role has no initial, so it never stays; a
    null text is blank. Turns that share a number go by role and text. Whole conversations may
    be deleted. A conversation passes through one task as a stream, since each decision rests on
    the ones before; what the task holds of it is bounded, as turns and backpointers spill.
    """
    return with_faults(turns).mapInPandas(_repaired, STEPS_SCHEMA)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation from its edits in order."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    out: list[list] = []
    conv, last, audit, digest = None, None, [], sha256()
    for batch in batches:
        for conv_id, edit, role, text, old, fault, missing, cost in zip(*(batch[name].tolist() for name in (
                "conv_id", "edit", "role", "text", "old_role", "fault", "missing_turns", "cost"))):
            if conv is None or conv[0] != conv_id:
                if conv:
                    out.append([*conv, "".join(audit), digest.hexdigest()])
                    if len(out) >= OUT_ROWS:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                conv, last, audit, digest, begun = [conv_id, 0, 0, 0, 0, 0, 0], None, [], sha256(), False
            audit.append(edit)
            conv[1] += missing
            conv[6] += cost
            if fault:
                conv[names.index(fault)] += 1
            if edit != INSERT:
                conv[5] += last is not None and last + old[:1] not in ("su", "ua", "au")
                last = old[:1]
            if edit != DELETE:
                digest.update(f"{'\n' if begun else ''}{role}:{text}".encode())
                begun = True
    if conv:
        out.append([*conv, "".join(audit), digest.hexdigest()])
    if out:
        yield pd.DataFrame(out, columns=names)


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation of `turns` and how it was repaired.

    Rows out: conv_id; gaps (missing turn numbers); blank, duplicate and truncated turns; illegal
    (neighbouring turns whose roles don't follow each other); cost; audit (the edit letters);
    repaired_sha256 (of the repaired `role:text` lines).
    """
    return repair_conversations(turns).mapInPandas(
        _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
