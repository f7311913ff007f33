"""Repairs the structure of conversations at least cost, by tables over blocks of turns.

A repaired conversation is empty or an optional system turn, then user and assistant in turn. What it costs to repair
the rest of a conversation depends on where it stands: at the start, or after a system, user or assistant turn. These
four costs, less their smallest, take few different values. For each of them and each block of ``BLOCK`` turns a table
holds what the costs are before the block, so a conversation is walked from its end by one lookup a block. Each block is
then worked out again, backward from the costs after it, to pick the edits; equally cheap ones are told apart by their
letters.

Turns are sorted by range, so a long conversation is dealt over many tasks, which pack its turns into parts. The task
that repairs it holds nine bytes a turn and its edits; texts pass through part by part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BLOCK = 4
SPACES = " \t\n\x0b\x0c\r"

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

#: Where a conversation stands: at the start, or after a turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an inserted turn, or one with a new role, is at each place.
DUE = [USER, USER, ASSISTANT, USER]
ROLE = {USER: "user", ASSISTANT: "assistant"}
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: What is still to be inserted once all turns are done.
AT_END = (0, 4, 2, 0)

#: A turn's mark is its role (0: none of the three), plus FLAGGED if its text is truncated or GONE if it must be deleted.
#: For the tables all deleted turns are alike, and NOTHING fills the last block.
FLAGGED, GONE, NOTHING, MARKS = 4, 8, 9, 10
#: Neighbours that may follow each other.
FOLLOWING = [place * FLAGGED + DUE[place] for place in (SYSTEM, USER, ASSISTANT)]

#: Turns in one part of a packed conversation.
PART = 1000

Costs = tuple[int, int, int, int]


def _kept(place: int, mark: int) -> bool:
    """Whether a turn may stay as it is."""
    role = mark % FLAGGED
    return mark < GONE and role != 0 and (role == DUE[place] or (role == SYSTEM and place == START))


def _choices(place: int, mark: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and the place after it, in order of letters."""
    yield DELETE, COST[DELETE], place
    if mark < GONE:
        more = TRUNCATED_COST if mark >= FLAGGED else 0
        if _kept(place, mark):
            yield KEEP, COST[KEEP] + more, mark % FLAGGED
        yield REROLE, COST[REROLE] + more, DUE[place]


@lru_cache(None)
def costs_before(after: Costs, mark: int) -> Costs:
    """The costs at each place before a turn, given those after it."""
    if mark == NOTHING:
        return after
    found = [min(cost + after[to] for _, cost, to in _choices(place, mark)) for place in range(4)]
    for _ in range(3):
        found = [min(found[place], COST[INSERT] + found[DUE[place]]) for place in range(4)]
    return tuple(found)


def _level(costs: Costs) -> tuple[Costs, int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(1)
def tables() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All costs that occur, less their smallest; and for each of them and each block of marks, which costs stand before
    the block and by how much they are higher."""
    known, at = [AT_END], {AT_END: 0}
    for costs in known:
        for mark in range(MARKS):
            new, _ = _level(costs_before(costs, mark))
            if new not in at:
                at[new] = len(known)
                known.append(new)
    one = np.array([[(at[new], more) for new, more in (_level(costs_before(costs, mark)) for mark in range(MARKS))] for costs in known])
    before, higher = np.arange(len(known))[:, None], np.zeros((len(known), 1), np.int64)
    for _ in range(BLOCK):
        # One more mark in front: it becomes the block number's highest digit.
        higher = np.concatenate([higher + one[before, mark, 1] for mark in range(MARKS)], 1)
        before = np.concatenate([one[before, mark, 0] for mark in range(MARKS)], 1)
    return known, before, higher


@lru_cache(100_000)
def expand(block: tuple[int, ...], after: Costs, place: int) -> tuple[str, int]:
    """The cheapest edits of a block that is entered at ``place``, and the place after it."""
    costs = [after]
    for mark in reversed(block):
        costs.append(costs_before(costs[-1], mark))
    letters = ""
    for i, mark in enumerate(block):
        now, then = costs[len(block) - i], costs[len(block) - i - 1]
        while mark != NOTHING:
            options = [(letter, cost + then[to], to) for letter, cost, to in _choices(place, mark)]
            options.append((INSERT, COST[INSERT] + now[DUE[place]], DUE[place]))
            letter, _, place = min(o for o in options if o[1] == now[place])
            letters += letter
            if letter != INSERT:
                break
    return letters, place


def cheapest_edits(marks: np.ndarray) -> tuple[int, str]:
    """The least cost of repairing turns with these marks, and the edits' letters; of equally cheap ones the least text."""
    known, before, higher = tables()
    blocks = np.full(-(-len(marks) // BLOCK) * BLOCK, NOTHING)
    blocks[:len(marks)] = marks
    blocks = blocks.reshape(-1, BLOCK)
    numbers = (blocks @ MARKS ** np.arange(BLOCK)[::-1]).tolist()
    cost, now, after = 0, 0, []
    for number in reversed(numbers):
        after.append(now)
        cost += int(higher[now, number])
        now = int(before[now, number])
    place, letters = START, []
    for block, then in zip(blocks.tolist(), reversed(after)):
        some, place = expand(tuple(block), known[then], place)
        letters.append(some)
    return cost + known[now][START], "".join(letters) + INSERT * (AT_END[place] // COST[INSERT])


class Repair:
    """What is wrong with one conversation, and the edits that mend it."""

    def __init__(self, marks: np.ndarray, hashes: np.ndarray, turns: list[tuple[int, int, int]]):
        """``marks`` hold role and fault, ``hashes`` stand for role and text; ``turns`` has each part's first and last turn
        number and how many of them differ."""
        roles = marks % FLAGGED
        self.illegal = len(marks[1:]) - int(np.isin(roles[:-1] * FLAGGED + roles[1:], FOLLOWING).sum())
        marks = np.minimum(marks, GONE)
        self.blank = int((marks == GONE).sum())
        again = np.ones(len(marks), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        again &= marks != GONE
        self.duplicate = int(again.sum())
        marks[again] = GONE
        self.truncated = int(((marks >= FLAGGED) & (marks != GONE)).sum())
        shared = sum(a[1] == b[0] for a, b in pairwise(turns))
        self.gaps = turns[-1][1] - turns[0][0] + 1 - sum(t[2] for t in turns) + shared if turns else 0
        self.cost, self.letters = cheapest_edits(marks)

    def edits(self, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
        """Every edit with the role and text that it leaves, or those that it deletes."""
        place = START
        for letter in self.letters:
            role, text = ("", "") if letter == INSERT else next(rows)
            if letter in (INSERT, REROLE):
                role = ROLE[DUE[place]]
            if letter != DELETE:
                place = ROLES.get(role[:1], START)
            yield letter, role, text


def _mark(role: Column, text: Column) -> Column:
    """Role and fault of a turn: truncated texts don't end with a full stop, exclamation or question mark."""
    bare = F.rtrim(text, F.lit(SPACES))
    fault = F.when(bare == "", GONE).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), 0).otherwise(FLAGGED)
    kind = F.lit(0)
    for initial, number in ROLES.items():
        kind = F.when(role.startswith(initial), number).otherwise(kind)
    return (kind + fault).cast("tinyint")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one conversation's turns as single rows: first all that its repair depends on, then its texts."""
    for batch in batches:
        conv, at, turn, mark, code, role, text = batch.columns
        last, this = conv.slice(0, len(conv) - 1), conv.slice(1)
        same = pc.or_(pc.fill_null(pc.equal(last, this), False), pc.and_(last.is_null(), this.is_null()))
        starts = np.flatnonzero(np.concatenate([[True], ~same.to_numpy(zero_copy_only=False)]) | (np.arange(len(conv)) % PART == 0))
        cuts, starts = pa.array([*starts, len(conv)], pa.int32()), pa.array(starts)
        packed = [pa.ListArray.from_arrays(cuts, column) for column in (turn, mark, code, role, text)]
        none = [pa.nulls(len(starts), p.type) for p in packed]
        for kind, columns in ((0, [*packed[:3], *none[3:]]), (1, [*none[:3], *packed[3:]])):
            yield pa.RecordBatch.from_arrays(
                [conv.take(starts), pa.array(np.full(len(starts), kind, np.int8)), at.take(starts), *columns],
                ["conv", "kind", "at", "turns", "marks", "codes", "roles", "texts"])


def _parts(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation's turns in order, packed into parts, all parts of a conversation in one task."""
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role, text)]
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), role_text[0].alias("role"), role_text[1].alias("text"))
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "conv", "turn", "role", F.left("text", F.lit(50))).sortWithinPartitions("conv", "turn", "role", "text")
    marked = ordered.select("conv", F.monotonically_increasing_id().alias("at"), "turn", _mark(F.col("role"), F.col("text")).alias("mark"),
                            F.xxhash64("role", "text").alias("code"), "role", "text")
    packed = StructType([marked.schema["conv"]]).simpleString()[7:-1].replace(":", " ", 1)
    packed = marked.mapInArrow(_pack, f"{packed}, kind tinyint, at long, turns array<long>, marks array<tinyint>, codes array<long>, "
                                      "roles array<string>, texts array<string>")
    return packed.repartition(n, "conv").sortWithinPartitions("conv", "kind", "at")


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, Repair, Iterator[tuple[str, str, str]]]]:
    """Each conversation with its repair and edits; the edits must be read before the next one."""

    def rows() -> Iterator[tuple[Any, bool, list[pa.Scalar]]]:
        for batch in batches:
            for i, (conv, kind) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                yield conv, kind == 1, [column[i].values for column in (batch.columns[6:] if kind else batch.columns[3:6])]

    for conv, parts in groupby(rows(), key=lambda row: row[0]):
        turns, marks, codes = [], [], []
        for _, is_text, values in parts:
            if is_text:
                break
            numbers = values[0].drop_null().to_numpy(zero_copy_only=False)
            if len(numbers):
                turns.append((int(numbers[0]), int(numbers[-1]), 1 + int(np.count_nonzero(np.diff(numbers)))))
            marks.append(values[1].to_numpy())
            codes.append(values[2].to_numpy())
        repair = Repair(np.concatenate(marks), np.concatenate(codes), turns)
        texts = (pair for part in chain([values], (v for _, _, v in parts)) for pair in zip(*(column.to_pylist() for column in part)))
        yield conv, repair, repair.edits(texts)


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def _mapped(parts: DataFrame, conv: str, columns: str, each: Callable[[Any, Repair, Iterator[tuple[str, str, str]]], Iterable[tuple]]) -> DataFrame:
    """Rows that ``each`` makes from every conversation, after its key."""
    schema = StructType([StructField(conv, parts.schema["conv"].dataType), *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for found in _repairs(batches) for row in each(*found)), to_arrow_schema(schema))

    return parts.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair every conversation at least cost, in order: ``conv``, ``place`` (from 1), ``edit``, ``role`` and
    ``text``. Rows whose edit isn't ``D`` are the repaired conversation.

    Turns are taken by number (NULL first), then by role and text. Edits: ``K`` keeps a turn, ``R`` gives it another role,
    ``D`` deletes it, ``I`` inserts one without text. Turns that are blank or repeat an earlier one of the same role and
    text are always deleted. NULL roles and texts count as one space, NULL conversations as one of their own. Other
    columns are left out; an empty table stays empty.
    """

    def each(key: Any, repair: Repair, edits: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        return ((key, place, *edit) for place, edit in enumerate(edits, 1))

    return _mapped(_parts(turns, conv, turn, role, text), conv, "place long, edit string, role string, text string", each)


def repair_report(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What is wrong with every conversation and what its repair costs, one row for each.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other; ``blank``, ``duplicate``
    and ``truncated`` count turns by their first fault. ``audit`` has the edits' letters, ``repaired_sha256`` digests the
    repaired turns as lines ``role:text``. For edits and odd rows see ``repaired_turns``.
    """

    def each(key: Any, repair: Repair, edits: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), b""
        for edit, role, text in edits:
            if edit != DELETE:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        yield (key, repair.gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost, repair.letters, digest.hexdigest())

    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _mapped(_parts(turns, conv, turn, role, text), conv, columns, each)
