"""Conversation repair against a plain search over all edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from fleetcrm.llm import conversations

TEXTS = ["Fine.", "Really?", "Cut off", "Cut off again, ", "", " \t\n", None, "Well done! \n", "é"]


def plain(rows):
    """Report of one conversation from its (turn, role, text) rows."""
    turns = {t for t, _, _ in rows if t is not None}
    named = [(t is not None, t or 0, " " if role is None else role, " " if text is None else text) for t, role, text in rows]
    rows = [row[2:] for row in sorted(named)]
    faults, seen = [], set()
    for row in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+\Z", "", row[1])
        faults.append("blank" if not bare else "duplicate" if row in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add(row)

    @lru_cache(None)
    def best(i, done):
        """Least cost and letters from row ``i`` on, given the last initials so far."""
        if len(done) > 2 * len(rows) + 4:
            return 10**9, "", ()
        found = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", done):
            found.append((0, "", ()))
        for role in ("user", "assistant"):
            if re.fullmatch("s?(ua)*u?", done + role[0]):
                cost, letters, lines = best(i, done + role[0]) if len(done) < 2 * len(rows) + 4 else (10**9, "", ())
                found.append((cost + 2, "I" + letters, (role + ":", *lines)))
        if i < len(rows):
            role, text = rows[i]
            cost, letters, lines = best(i + 1, done)
            found.append((cost + 3, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                for letter, name, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                    if name and re.fullmatch("s?(ua)*u?", done + name[0]):
                        cost, letters, lines = best(i + 1, done + name[0])
                        found.append((cost + price + more, letter + letters, (f"{name}:{text}", *lines)))
        return min(found)

    cost, letters, lines = best(0, "")
    initials = [r[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(8)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    made = {c: [(draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(TEXTS)) for _ in range(draw.randint(1, 7))] for c in range(400)}
    return made | {None: [(1, "user", "Hi."), (2, "assistant", "Hello.")], -1: [(0, "system", "Be brief.")]}


def test_report_equals_a_search_over_all_edits(spark, talks):
    rows = [(c, *row, "x") for c, talk in talks.items() for row in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string").repartition(3)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(turns).collect()}
    assert got == {c: plain(talk) for c, talk in talks.items()}
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_long_conversations_are_repaired_part_by_part(spark):
    draw = random.Random(9)
    long = [(i // 2, draw.choice(["user", "assistant", "system"]), f"{i} {draw.choice(TEXTS[:4])}") for i in range(30_000)]
    rows = [(1, *row) for row in long] + [(2, 0, "user", "Hi."), (2, 1, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    edits = conversations.repaired_turns(turns).orderBy("conv_id", "place").collect()
    one = [r for r in edits if r["conv_id"] == 1]
    assert [r["text"] for r in one if r["edit"] != "I"] == [t for _, _, t in sorted(long)]
    kept = [r for r in one if r["edit"] != "D"]
    assert re.fullmatch("s?(ua)+", "".join(r["role"][0] for r in kept))
    report = conversations.repair_report(turns).where("conv_id = 1").first()
    assert report["audit"] == "".join(r["edit"] for r in one)
    assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{r['role']}:{r['text']}" for r in kept).encode()).hexdigest()
    flagged = sum(r["edit"] in "KR" and not r["text"].rstrip().endswith((".", "!", "?")) for r in one)
    assert report["cost"] == flagged + sum(conversations.COST[r["edit"]] for r in one)
