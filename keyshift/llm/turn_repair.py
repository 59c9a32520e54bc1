"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and assistant
turns in alternation, the assistant last.  Rows can be kept, given the role that fits,
or deleted, and empty turns can be inserted.  Every way to do so has one integer as its
weight: the high digits are its cost, the digits below spell its edits' letters from the
first place on, with zeros after the last.  The smallest integer therefore is the
cheapest repair and among equals the first in ASCII order, and a search along the rows
only ever compares integers.

Each task reads its conversations as sorted streams and solves them in blocks of rows, so
the integers stay short.  What it holds of a conversation is the part not yet decided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.llm.common import join_small, text_or_empty, with_library

SPACES = " \t\n\v\f\r"
ENDINGS = ".!?"

# What an edit costs; a truncated row that stays costs one more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
LETTERS = "DIKR"

# The role of the last turn so far, and the role that the next turn then has.
START, SYSTEM, USER, ASSISTANT = "", "system", "user", "assistant"
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (START, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")

# Rows solved at once, the digits that their edits may need, and where ranks and costs begin.
BLOCK = 64
DIGIT = 3
RANK_AT = DIGIT * (3 * BLOCK + 2)
COST_AT = RANK_AT + 2

EDITS = pa.schema([
    ("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
    ("fault", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()),
    ("text", pa.string())])
REPORT = pa.schema([
    ("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
TYPES = {pa.int64(): "bigint", pa.string(): "string"}
# Rows of a result that are sent to Spark at once, and the characters of their texts.
BATCH_ROWS = 5_000
BATCH_CHARS = 8_000_000


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {TYPES[field.type]}" for field in schema)


class _Paths(dict):
    """The lightest way to each role: its weight and the place of its next letter."""

    def offer(self, role: str, path: tuple[int, int], letter: str, more: int = 0) -> None:
        weight, place = path
        weight += (COSTS[letter] + more << COST_AT) + (LETTERS.index(letter) + 1 << place)
        if role not in self or weight < self[role][0]:
            self[role] = weight, place - DIGIT

    def insert(self) -> None:
        """Allow up to two new turns here."""
        for _ in range(2):
            for role, path in list(self.items()):
                self.offer(NEXT[role], path, "I")


def _keeps(last: str, role: str) -> str | None:
    """The role that counts as the last one if a row is kept, None if it doesn't fit."""
    if last == START and role[:1] == "s":
        return SYSTEM
    return NEXT[last] if role[:1] == NEXT[last][:1] else None


def _along(rows: list[tuple], paths: _Paths) -> _Paths:
    for _, role, _, fault in rows:
        paths.insert()
        after = _Paths()
        for last, path in paths.items():
            after.offer(last, path, "D")
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                after.offer(NEXT[last], path, "R", more)
                if kept := _keeps(last, role):
                    after.offer(kept, path, "K", more)
        paths = after
    return paths


def _letters(weight: int) -> str:
    digits = (weight >> place & 7 for place in range(RANK_AT - DIGIT, -1, -DIGIT))
    return "".join(LETTERS[digit - 1] for digit in digits if digit)


class _Repair:
    """The search through one conversation, block after block."""

    def __init__(self):
        # By last role: the cost so far, in the order of the edits so far.
        self.costs = {START: 0}
        # Blocks not yet decided: their rows, and by last role the role before and the letters.
        self.open: list[tuple[list, dict[str, tuple[str, str]]]] = []

    def add(self, rows: list[tuple], last: bool = False) -> Iterator[dict]:
        """Take the next rows; gives the edits that are certain by now."""
        ranked = list(self.costs)
        paths = _along(rows, _Paths({role: (self.costs[role] << COST_AT | rank << RANK_AT, RANK_AT - DIGIT)
                                     for rank, role in enumerate(ranked)}))
        if last:
            paths.insert()
            end = min((role for role in ENDS if role in paths), key=lambda role: paths[role][0])
            paths = {end: paths[end]}
        low = (1 << COST_AT) - 1
        in_order = sorted(paths, key=lambda role: paths[role][0] & low)
        self.costs = {role: paths[role][0] >> COST_AT for role in in_order}
        self.open.append((rows, {role: (ranked[weight >> RANK_AT & 3], _letters(weight))
                                 for role, (weight, _) in paths.items()}))
        yield from self._decided()

    def _decided(self) -> Iterator[dict]:
        roles = set(self.costs)
        for done in range(len(self.open), -1, -1):
            if len(roles) == 1:
                break
            roles = {self.open[done - 1][1][role][0] for role in roles}
        role, chosen = roles.pop(), []
        for rows, ways in reversed(self.open[:done]):
            role, letters = ways[role]
            chosen.append((rows, role, letters))
        del self.open[:done]
        for rows, role, letters in reversed(chosen):
            yield from _apply(rows, role, letters)


def _apply(rows: list[tuple], last: str, letters: str) -> Iterator[dict]:
    rows = iter(rows)
    for letter in letters:
        turn, old_role, text, fault = (None, None, "", None) if letter == "I" else next(rows)
        role = None
        if letter == "K":
            role, last = old_role, _keeps(last, old_role)
        elif letter != "D":
            role = last = NEXT[last]
        yield {"edit": letter, "cost": COSTS[letter] + (fault == "truncated" and letter != "D"), "fault": fault,
               "turn": turn, "old_role": old_role, "role": role, "text": text}


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "")
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _with_faults(rows: Iterable[tuple]) -> Iterator[tuple]:
    """turn, role, text and the first fault of a conversation's rows."""
    before = None
    for _, turn, role, text, fault, later, key in rows:
        # Equal rows of one turn are neighbours.
        if fault != "blank" and (later or key is not None and key == before):
            fault = "duplicate"
        before = key
        yield turn, role, text, fault


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def edits() -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            for step, edit in enumerate(_repaired(_with_faults(rows)), 1):
                yield {"conv_id": conv_id, "step": step, **edit}
    yield from _in_batches(edits(), EDITS)


def _repaired(rows: Iterator[tuple]) -> Iterator[dict]:
    search, block = _Repair(), []
    for row in rows:
        if len(block) == BLOCK:
            yield from search.add(block)
            block = []
        block.append(row)
    yield from search.add(block, last=True)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order: conv_id, step (from 1), edit (K
    keep, R new role, D delete, I insert), cost, fault, turn, old_role, role and text.

    The rows but those with edit D are the repaired conversation.  Needs conv_id, turn,
    role and text; other columns are ignored.  Rows go by turn, null turns first, then by
    role and text; a null role or text is empty.  A row's fault is blank (nothing but white
    space), else duplicate (role and text came before), else truncated (doesn't end in
    ``.``, ``!`` or ``?``), else null; blank and duplicate rows are deleted.  Rows without a
    conv_id form one conversation.  A partition's rows stay in this order.
    """
    with_library(conversations.sparkSession)
    role, text = text_or_empty(F.col("role")), text_or_empty(F.col("text"))
    rows = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                                role.alias("role"), text.alias("text"))
    row_id = F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"),
                      F.length("role").cast("string"), F.lit(":"), "role", "text")
    rows = rows.withColumn("key", F.md5(row_id.cast("binary")))
    place = F.coalesce("turn", F.lit(-2 ** 63))
    repeated = rows.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1").drop("n")
    end = F.rtrim("text", F.lit(SPACES))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(*ENDINGS), "truncated")
    marked = join_small(rows, repeated, ["key"]).select(
        "conv_id", "turn", "role", "text", fault.alias("fault"),
        F.coalesce(place > F.col("first"), F.lit(False)).alias("later"),
        F.when(F.col("first").isNotNull(), F.col("key")).alias("key"))
    return marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _repair, _ddl(EDITS))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports() -> Iterator[dict]:
        for conv_id, edits in groupby(_rows(batches), key=lambda row: row[0]):
            yield {"conv_id": conv_id, **_summed(edits)}
    yield from _in_batches(reports(), REPORT)


def _summed(edits: Iterable[tuple]) -> dict:
    audit, repaired = [], hashlib.sha256()
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    first = last = before = None
    turns, separator = 0, ""
    for _, _, edit, cost, fault, turn, old_role, role, text in edits:
        audit.append(edit)
        counts["cost"] += cost
        if fault:
            counts[fault] += 1
        if edit != "I":
            counts["illegal"] += before is not None and before[:1] + old_role[:1] not in SOUND_PAIRS
            before = old_role
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        if edit != "D":
            repaired.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    if turns:
        counts["gaps"] = last - first + 1 - turns
    return {**counts, "audit": "".join(audit), "repaired_sha256": repaired.hexdigest()}


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: gaps in its turns, its faults, role changes that no sound
    conversation has (illegal), the cost and letters (audit) of its cheapest repair, and a
    digest of the repaired ``role:text`` lines.

    With ``conv_ids`` (a table with conv_id), each of these ids gets a row, also if it has
    no turns: zeros, no letters and the digest of nothing.
    """
    # The edits stand in order within their partition, which a second pass over it keeps.
    report = repair_turns(conversations).mapInArrow(_report, _ddl(REPORT))
    if conv_ids is None:
        return report
    wanted = conv_ids.select(F.col("conv_id").cast("bigint").alias("wanted")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return wanted.join(report, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"),
        *[F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in REPORT.names[1:]])
