"""Cheapest repair of conversations whose turns are missing, repeated, cut off or mislabelled.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant. The cheapest edits that make it so are found
by divide and conquer (Hirschberg): forward costs of the first half and
backward costs of the second, one for each of four states, meet in the middle;
the best crossing splits the conversation, and both halves are solved alike.
Only the four costs are kept, so memory is linear in the conversation. A
conversation that spans several tasks is cut at their borders by the same rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crease.session import checkpoint_root

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
FAULTS = ("blank", "duplicate", "truncated")
#: States are the last role kept: none, system, user, assistant. The next role allowed after each:
AFTER = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("a", 2): 3, ("u", 3): 2}
FAR = 1 << 60
WHITE = " \t\n\x0b\f\r"
#: One letter for each turn: its role's initial (``o`` for others), in capitals if cut off, ``-`` if it must go.
KINDS = "suaoSUAO-"


def _steps(kind: str) -> list[list[tuple[int, str, str] | None]]:
    """Cheapest (cost, edits, new roles) that leads over one turn from each state to each, ties ASCII-least."""
    found: list[list[tuple[int, str, str] | None]] = [[None] * 4 for _ in range(4)]

    def offer(start: int, end: int, step: tuple[int, str, str]) -> None:
        if found[start][end] is None or step < found[start][end]:
            found[start][end] = step

    for start, inserts in product(range(4), range(3)):
        state, roles = start, ""
        for _ in range(inserts):
            role = "a" if state == 2 else "u"
            state, roles = AFTER[role, state], roles + role
        cost, edits = INSERT * inserts, "I" * inserts
        if kind == ".":  # the end of the conversation
            if state in (0, 3):
                offer(start, state, (cost, edits, roles))
            continue
        offer(start, state, (cost + DELETE, edits + "D", roles + "-"))
        if kind != "-":
            cost += TRUNCATED * kind.isupper()
            if (kind.lower(), state) in AFTER:
                offer(start, AFTER[kind.lower(), state], (cost, edits + "K", roles + "k"))
            role = "a" if state == 2 else "u"
            offer(start, AFTER[role, state], (cost + REROLE, edits + "R", roles + role))
    return found


STEPS = {kind: _steps(kind) for kind in KINDS + "."}


def costs_from(kinds: str, start: int) -> tuple[list[int], list[int]]:
    """Least cost to each state over all turns, and the order of the cheapest edits among the states.

    Edits to different states are never equal nor one the beginning of the
    other, so the order of two longer ones follows from where they part.
    """
    costs, ranks = [FAR] * 4, [0] * 4
    costs[start] = 0
    for kind in kinds:
        steps, reached = STEPS[kind], []
        for end in range(4):
            reached.append(min(((costs[p] + steps[p][end][0], ranks[p], steps[p][end][1]) for p in range(4)
                                if costs[p] < FAR and steps[p][end]), default=(FAR, 0, "")))
        order = sorted({r[1:] for r in reached})
        costs, ranks = [r[0] for r in reached], [order.index(r[1:]) for r in reached]
    return costs, ranks


def costs_to(kinds: str, costs: list[int]) -> list[int]:
    """Least cost from each state over all turns, given the cost of what follows from each state."""
    for kind in reversed(kinds):
        steps = STEPS[kind]
        costs = [min((costs[q] + s[0] for q, s in enumerate(steps[p]) if s), default=FAR) for p in range(4)]
    return costs


def crossing(costs: list[int], ranks: list[int], rest: list[int]) -> int:
    """The state in which the cheapest edits cross from one part to the next, ties to the ASCII-least edits."""
    return min(range(4), key=lambda x: (costs[x] + rest[x], ranks[x]))


def _edits_between(kinds: str, start: int, end: int) -> tuple[str, str]:
    if len(kinds) == 1:
        return STEPS[kinds][start][end][1:]
    middle = len(kinds) // 2
    goal = [FAR] * 4
    goal[end] = 0
    x = crossing(*costs_from(kinds[:middle], start), costs_to(kinds[middle:], goal))
    left, right = _edits_between(kinds[:middle], start, x), _edits_between(kinds[middle:], x, end)
    return left[0] + right[0], left[1] + right[1]


def edits(kinds: str, start: int = 0, end: int | None = None) -> tuple[str, str]:
    """Cheapest edits of the given turns, and the role after each: ``k`` kept, ``u``, ``a`` or ``-`` for none.

    Without ``end`` the conversation ends here.
    """
    if end is None:
        kinds += "."
        costs, ranks = costs_from(kinds, start)
        end = crossing(costs, ranks, [0] * 4)
    return _edits_between(kinds, start, end) if kinds else ("", "")


short_edits = lru_cache(1 << 16)(edits)


def _borders(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """First row of each run of equal ids (NULL equals NULL), and at the end the number of rows."""
    n = len(ids)
    if not n:
        return np.zeros(1, np.int64)
    a, b = ids.slice(0, n - 1), ids.slice(1)
    differ = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.xor(pc.is_null(a), pc.is_null(b)))
    return np.concatenate([[0], np.flatnonzero(differ.to_numpy(zero_copy_only=False)) + 1, [n]]).astype(np.int64)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole conversations from a partition sorted by conversation."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = int(_borders(batch["id"])[-2])
        goes_on = waiting and batch["id"][0] == waiting[0]["id"][0]
        if last or not goes_on:
            done = [*waiting, *([batch.slice(0, last)] if last else [])]
            if done:
                yield pa.Table.from_batches(done)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _kinds(turns: pa.Table, repeat: np.ndarray) -> str:
    """The letter of ``KINDS`` for each turn."""
    kinds = np.frombuffer("".join(turns["kind"].to_pylist()).encode(), np.uint8).copy()
    kinds[repeat] = ord("-")
    return kinds.tobytes().decode()


def _apply(turns: pa.Table, repeat: np.ndarray, borders: np.ndarray, plans: list[tuple[str, str]]) -> pa.Table:
    """One row for each edit of the conversations between ``borders``, in order."""
    letters = np.array(list("".join(p[0] for p in plans)), "U1")
    roles = np.array(list("".join(p[1] for p in plans)), "U1")
    lengths = np.array([len(p[0]) for p in plans], np.int64)
    own = letters != "I"
    turn = pa.array(np.maximum(np.cumsum(own) - 1, 0), mask=~own)
    first = pa.array(np.repeat(borders[:-1], lengths))
    fault = pc.if_else(pc.and_(pa.array(repeat), pc.not_equal(pc.fill_null(turns["fault"], ""), "blank")), "duplicate", turns["fault"])
    old = turns["role"].take(turn)
    new = pc.if_else(pa.array(roles == "u"), "user", pc.if_else(pa.array(roles == "a"), "assistant", old))
    return pa.table({
        "id": turns["id"].take(first), "part": turns["part"].take(first),
        "place": pa.array(np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)),
        "turn": turns["turn"].take(turn), "edit": pa.array(letters.tolist(), pa.string()),
        "fault": fault.take(turn), "old_role": old, "role": new, "text": pc.fill_null(turns["text"].take(turn), "")})


def _repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for turns in _whole(batches):
        borders = _borders(turns["id"])
        number = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        seen = pd.DataFrame({"number": number, "mark": turns["mark"].to_pandas()})
        repeat = seen.duplicated().to_numpy()
        kinds = _kinds(turns, repeat)
        plans = [(short_edits if b - a <= 32 else edits)(kinds[a:b]) for a, b in zip(borders[:-1], borders[1:], strict=True)]
        yield from _apply(turns, repeat, borders, plans).combine_chunks().to_batches(1 << 14)


def _outlook(turns: pa.Table) -> pa.Table:
    """The costs and ranks of all ways through one part of a long conversation."""
    kinds = _kinds(turns, turns["repeat"].to_numpy())
    ways = [costs_from(kinds, p) for p in range(4)]
    return pa.table({"id": turns["id"].slice(0, 1), "part": turns["part"].slice(0, 1),
                     "costs": pa.array([[c for w in ways for c in w[0]]]), "ranks": pa.array([[r for w in ways for r in w[1]]])})


def _cross_parts(parts: pa.Table) -> pa.Table:
    """The states in which the cheapest repair of a long conversation enters and leaves each of its parts."""
    parts = parts.sort_by("part")
    costs, ranks = (parts[c].to_pylist() for c in ("costs", "ranks"))
    rest = [costs_to(".", [0] * 4)]
    for c in reversed(costs[1:]):
        rest.append([min(c[4 * p + q] + rest[-1][q] for q in range(4)) for p in range(4)])
    state, enters, leaves = 0, [], []
    for c, r, after in zip(costs, ranks, reversed(rest), strict=True):
        enters.append(state)
        state = crossing(c[4 * state:4 * state + 4], r[4 * state:4 * state + 4], after)
        leaves.append(state)
    leaves[-1] = None
    return pa.table({"id_": parts["id"], "part_": parts["part"], "enter": pa.array(enters, pa.int32()), "leave": pa.array(leaves, pa.int32())})


def _repair_part(turns: pa.Table) -> pa.Table:
    turns = turns.sort_by("position")
    repeat = turns["repeat"].to_numpy()
    plan = edits(_kinds(turns, repeat), turns["enter"][0].as_py(), turns["leave"][0].as_py())
    return _apply(turns, repeat, np.array([0, len(turns)]), [plan])


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound.

    A turn is at fault if it is ``blank`` (white space only), a ``duplicate``
    (role and text seen earlier in its conversation) or ``truncated`` (no
    ``.``, ``!`` or ``?`` at its end); the first of these counts. Blank and
    duplicate turns are deleted (3); other turns are kept (0), deleted or
    become a user or assistant turn (2), and a truncated turn that stays costs
    1 more. Empty user and assistant turns may be inserted (2). Of equally
    cheap repairs the one whose letters come first in ASCII is taken.

    Turns count in the order of turn number (NULL first), role and text. A NULL
    role or text counts as one space, and rows with a NULL id are one
    conversation. Returns one row per edit, sorted within each task by
    conversation, ``part`` and ``place``: the id, ``turn``, ``edit`` (K, R, D
    or I), ``fault``, ``old_role``, ``role`` and ``text``; inserted turns have
    no turn, fault or old role.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    space = F.lit(" ")
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(role_column, space).alias("role"), F.coalesce(text_column, space).alias("text"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    kind = F.when(fault == "blank", "-").when(fault == "truncated", F.upper(known)).otherwise(known)
    # A text's beginning is enough to cut the order into ranges; long texts would make long borders.
    ordered = (rows.repartitionByRange("id", "turn", "role", F.left("text", F.lit(50)))
               .sortWithinPartitions("id", "turn", "role", "text")
               .select("*", fault.alias("fault"), kind.alias("kind"), F.md5(F.concat_ws("\n", F.length("role"), "role", "text")).alias("mark"),
                       F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position")).checkpoint())

    # Only the first and the last conversation of a part can go on in another: two ids for each task.
    ends = (ordered.groupBy("part").agg(F.min(F.struct("id")).alias("a"), F.max(F.struct("id")).alias("b"))
            .select("part", F.explode(F.array_distinct(F.array("a", "b"))).alias("c"))
            .groupBy("c").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select(F.col("c.id").alias("long_id")).checkpoint())
    is_long = F.col("id").eqNullSafe(F.col("long_id"))
    kind_of_id = rows.schema["id"].dataType.simpleString()
    kind_of_turn = rows.schema["turn"].dataType.simpleString()
    edited = (f"id {kind_of_id}, part int, place long, turn {kind_of_turn}, edit string, fault string, old_role string, role string, text string")
    short = ordered.join(F.broadcast(ends), is_long, "left_anti").mapInArrow(_repair_whole, edited)
    if ends.isEmpty():
        return short.withColumnRenamed("id", id_column)

    long = ordered.join(F.broadcast(ends), is_long, "left_semi")
    marks = long.groupBy("id", "mark", "part").agg(F.min("position").alias("first"))
    marks = marks.withColumn("seen", F.min("part").over(Window.partitionBy("id", "mark")) < F.col("part"))
    long = (long.join(marks.withColumnsRenamed({"id": "id_", "mark": "mark_", "part": "part_"}),
                      F.col("id").eqNullSafe(F.col("id_")) & (F.col("mark") == F.col("mark_")) & (F.col("part") == F.col("part_")))
            .withColumn("repeat", F.col("seen") | (F.col("position") > F.col("first")))
            .drop("id_", "mark_", "part_", "seen", "first").checkpoint())
    kinds = long.select("id", "part", "position", "kind", "repeat")
    crossings = (kinds.groupBy("id", "part").applyInArrow(lambda t: _outlook(t.sort_by("position")),
                                                          f"id {kind_of_id}, part int, costs array<long>, ranks array<long>")
                 .groupBy("id").applyInArrow(_cross_parts, f"id_ {kind_of_id}, part_ int, enter int, leave int"))
    repaired = (long.join(F.broadcast(crossings), F.col("id").eqNullSafe(F.col("id_")) & (F.col("part") == F.col("part_")))
                .groupBy("id", "part").applyInArrow(_repair_part, edited)
                .repartition("id").sortWithinPartitions("id", "part", "place"))
    return short.union(repaired).withColumnRenamed("id", id_column)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation; the edits of a conversation come one after another, in any number of batches."""
    names = ["gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    current = None
    done: list[Audit] = []

    def written(ids: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*(a.row() for a in done), strict=True))
        types = [ids, *[pa.int64()] * 6, pa.string(), pa.string()]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", *names])
        done.clear()
        return batch

    for batch in batches:
        borders = _borders(batch["id"])
        columns = [batch[c].to_pylist() for c in ("turn", "edit", "fault", "old_role", "role", "text")]
        ids = batch["id"].take(pa.array(borders[:-1])).to_pylist()
        for id_, a, b in zip(ids, borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            if current is None or current.id != id_:
                current = Audit(id_)
                done.append(current)
            current.add(*(c[a:b] for c in columns))
        if len(done) > 1:
            done, last = done[:-1], done[-1]
            yield written(batch.schema.field("id").type)
            done = [last]
    if done:
        yield written(batch.schema.field("id").type)


class Audit:
    """What a conversation's edits say about it, gathered bit by bit."""

    def __init__(self, id_: object):
        self.id, self.faults = id_, dict.fromkeys(FAULTS, 0)
        self.low = self.high = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.letters: list[str] = []
        self.text = hashlib.sha256()
        self.begun = False

    def add(self, turns: list, letters: list[str], faults: list, old_roles: list, roles: list, texts: list) -> None:
        self.letters.append("".join(letters))
        for turn, letter, fault, old, role, text in zip(turns, letters, faults, old_roles, roles, texts, strict=True):
            if letter != "I":
                if fault:
                    self.faults[fault] += 1
                if turn is not None and turn != self.high:
                    self.low = turn if self.low is None else self.low
                    self.high, self.turns = turn, self.turns + 1
                initial = old[:1]
                self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
                self.role = initial
            self.cost += COSTS[letter] + (fault == "truncated" and letter != "D")
            if letter != "D":
                self.text.update(f"{chr(10) * self.begun}{role}:{text}".encode())
                self.begun = True

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.text.hexdigest())


def audit_conversations(turns: DataFrame, id_column: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    ``gaps`` counts the turn numbers missing between the least and the
    greatest, ``blank``, ``duplicate`` and ``truncated`` the faults,
    ``illegal`` the neighbours whose roles can't follow each other. ``audit``
    has the letter of every edit, ``cost`` their sum, ``repaired_sha256`` the
    digest of the repaired lines ``role:text``. A long conversation is read in
    one pass in its order, since the digest needs it; other work on it is
    spread.
    """
    edited = repair_conversations(turns, id_column, **columns).withColumnRenamed(id_column, "id")
    kind = edited.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", *FAULTS, "illegal", "cost"))
    return edited.mapInArrow(_audits, f"id {kind}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("id", id_column)
