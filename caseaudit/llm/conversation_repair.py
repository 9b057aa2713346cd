"""Repair of damaged conversations by the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant by turns. A
Viterbi search over what the last turn was reads the turns in order. Each state's best edits are a path
in a tree of back pointers, which counts how many later edits refer to each. As soon as all states'
paths go through one edit, it is settled and given out, so only unsettled turns are held.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseaudit.llm.common import BLANKS

#: The states: the initial of the last turn's role, or nothing before the first; and the initials that may come next.
FOLLOWERS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
#: The role that a changed or inserted turn gets in each state.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
#: How many inserted turns complete a conversation that ends in each state.
MISSING = {"": 0, "s": 2, "u": 1, "a": 0}
#: Costs of the edits Keep, Rerole, Delete and Insert, and of a truncated turn that stays.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: Turns, and characters in them, that are given out together.
ROWS, CHARS = 5_000, 8_000_000


@cache
def ways(initial: str, fault: str | None) -> list[tuple[str, str, int, str]]:
    """(state before, state after, cost, edits) of the best way past a turn between any two states."""
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for state in FOLLOWERS:
        at = state
        for inserted in range(3):
            stays = TRUNCATED if fault == "truncated" else 0
            found = [(at, COSTS["D"], "D")]
            if fault not in ("blank", "duplicate"):
                found.append((NEXT[at][0], COSTS["R"] + stays, "R"))
                if initial in FOLLOWERS[at]:
                    found.append((initial, stays, "K"))
            for after, cost, edit in found:
                way = (inserted * COSTS["I"] + cost, "I" * inserted + edit)
                best[state, after] = min(best.get((state, after), way), way)
            at = NEXT[at][0]
    return [(*states, *way) for states, way in best.items()]


def _hopeful(found: dict[str, tuple]) -> dict[str, tuple]:
    """The states that can still win, as "nothing so far" and "only a system turn" would else keep all turns unsettled.

    Whatever follows them can follow an assistant turn too, at most for the cost of deleting a system turn.
    """
    least = min([found[s][0] + COSTS["I"] * MISSING[s] for s in ("u", "a") if s in found], default=None)
    if least is None:
        return found
    most = {"": least + COSTS["D"], "s": least}
    return {s: way for s, way in found.items() if s not in most or way[0] <= most[s]}


class _Edit:
    """An edit of a turn, with inserts before it: a node of the tree of back pointers."""

    __slots__ = ("turn", "edits", "state", "before", "used")

    def __init__(self, turn: _Turn | None, edits: str, state: str, before: _Edit | None):
        self.turn, self.edits, self.state, self.before, self.used = turn, edits, state, before, 0
        if before:
            before.used += 1
            turn.open.append(self)


class _Turn:
    """A turn and the edits of it that some state's best path holds."""

    __slots__ = ("row", "open")

    def __init__(self, row: dict):
        self.row, self.open = row, []


class Repair:
    """The search over one conversation; ``add`` and ``end`` give out the edits that they settle."""

    def __init__(self) -> None:
        self.turns: deque[_Turn] = deque()
        # For each state the cost, the place of its edits in ASCII order among all states', and the last edit.
        self.best: dict[str, tuple[int, int, _Edit]] = {"": (0, 0, _Edit(None, "", "", None))}

    def _leave(self, edit: _Edit) -> None:
        """Forget an edit that no path holds any more, and those that only it referred to."""
        while edit.turn and not edit.used:
            edit.turn.open.remove(edit)
            edit = edit.before
            edit.used -= 1

    def _settled(self) -> Iterator[dict]:
        while self.turns and len(self.turns[0].open) == 1:
            turn = self.turns.popleft()
            edit = turn.open[0]
            state = edit.before.state
            for _ in edit.edits[:-1]:
                yield _inserted(NEXT[state])
                state = NEXT[state][0]
            last = edit.edits[-1]
            yield turn.row | {"edit": last, "role": {"K": turn.row["old_role"], "R": NEXT[state], "D": None}[last]}
            edit.before, edit.turn = None, None  # what is settled is not held

    def add(self, row: dict) -> Iterator[dict]:
        """Takes the next turn. Of equal cost, the edits that come first in ASCII order win.

        Paths end in an edit of the same turn, so none begins with another, and two whole paths compare as
        they did before, unless they share all but the newest edits. So keeping their order compares them
        from where they part, however long ago that was.
        """
        turn, found = _Turn(row), {}
        for before, after, cost, edits in ways(row["old_role"][:1], row["fault"]):
            if before in self.best:
                so_far, place, _ = self.best[before]
                way = (so_far + cost, place, edits, before)
                found[after] = min(found.get(after, way), way)
        found = _hopeful(found)
        old, self.best = self.best, {}
        for place, (after, way) in enumerate(sorted(found.items(), key=lambda x: x[1][1:3])):
            self.best[after] = (way[0], place, _Edit(turn, way[2], after, old[way[3]][2]))
        self.turns.append(turn)
        for _, _, edit in old.values():
            self._leave(edit)
        yield from self._settled()

    def end(self) -> Iterator[dict]:
        state = min(self.best, key=lambda s: (self.best[s][0] + COSTS["I"] * MISSING[s], self.best[s][1]))
        for other, (_, _, edit) in self.best.items():
            if other != state:
                self._leave(edit)
        yield from self._settled()
        for _ in range(MISSING[state]):
            yield _inserted(NEXT[state])
            state = NEXT[state][0]


def _inserted(role: str) -> dict:
    return {"turn": None, "old_role": None, "fault": None, "edit": "I", "role": role, "text": ""}


def fault_of(text: str, seen: bool) -> str | None:
    """A turn's first fault: blank, duplicate (``seen`` before) or truncated."""
    text = text.strip(BLANKS)
    return "blank" if not text else "duplicate" if seen else None if text[-1] in ".!?" else "truncated"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from batch.slice(at, 500).to_pylist()


def repaired_turns(
    turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Every turn with the edit that repairs its conversation, and the inserted turns.

    Returns ``conv``, ``turn``, ``old_role``, ``fault`` (blank, duplicate, truncated or null), ``edit`` (K keep,
    R change the role, D delete, I insert), ``role`` (null if deleted) and ``text``, with a conversation's rows side by side
    and in order. The edits are the cheapest by ``COSTS``; of equal ones those whose letters come first.

    Turns go by number (null first), equal ones by role and text; repeated rows are duplicates. Null roles and
    texts are empty. A role counts by its first letter; one that is none of s, u and a can't be kept.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("old_role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    # Whether a turn was seen before is told by hash, not by a set of all turns in the task of a long conversation.
    same = Window.partitionBy("conv", F.xxhash64("old_role", "text"), F.xxhash64("text", "old_role")).orderBy("turn")
    rows = rows.withColumn("seen", F.row_number().over(same) > 1)
    kind = rows.schema["conv"].dataType.simpleString()
    names = ["conv", "turn", "old_role", "fault", "edit", "role", "text"]

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars, schema = [], 0, None

        def edited() -> Iterator[dict]:
            for conv, said in groupby(_rows(typed(batches)), key=lambda r: r["conv"]):
                search = Repair()
                for row in said:
                    row = {"turn": row["turn"], "old_role": row["old_role"], "fault": fault_of(row["text"], row["seen"]), "text": row["text"]}
                    yield from (r | {"conv": conv} for r in search.add(row))
                yield from (r | {"conv": conv} for r in search.end())

        def typed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                schema = pa.schema([("conv", batch.schema.field("conv").type), ("turn", pa.int64()), *((n, pa.string()) for n in names[2:])])
                yield batch

        for row in edited():
            held.append(row)
            chars += len(row["text"])
            if len(held) >= ROWS or chars >= CHARS:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "old_role", "text")
    return ordered.mapInArrow(repair, f"conv {kind}, turn long, old_role string, fault string, edit string, role string, text string")


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``, read as a stream in its order.

    Returns ``conv``; ``gaps``, the turn numbers missing between the first and last; the number of ``blank``,
    ``duplicate`` and ``truncated`` turns; ``illegal``, neighbouring turns whose roles can't follow each other; the ``cost`` of all
    edits; ``audit``, their letters; and ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: list[pa.DataType] = []

        def typed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kinds[:] = [batch.schema.field("conv").type]
                yield batch

        for conv, edits in groupby(_rows(typed()), key=lambda r: r["conv"]):
            found, digest, audit = dict.fromkeys(counts, 0), hashlib.sha256(), []
            before, last, between = None, None, b""
            for row in edits:
                audit.append(row["edit"])
                found["cost"] += COSTS[row["edit"]] + TRUNCATED * (row["fault"] == "truncated" and row["edit"] != "D")
                if row["fault"]:
                    found[row["fault"]] += 1
                if row["edit"] != "I":
                    initial = row["old_role"][:1]
                    found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if row["turn"] is not None:
                        found["gaps"] += last is not None and max(0, row["turn"] - last - 1)
                        last = row["turn"]
                if row["edit"] != "D":
                    digest.update(between + f"{row['role']}:{row['text']}".encode())
                    between = b"\n"
            answer = {"conv": conv} | found | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([answer], pa.schema([("conv", kinds[0]), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    kind = repaired.schema["conv"].dataType.simpleString()
    return repaired.mapInArrow(report, f"conv {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
