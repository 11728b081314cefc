"""Repairs of conversations against a search through all edits. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from bankmart.llm import conversation_repair
from bankmart.llm.conversation_repair import plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen = set()
    for role, text in turns:
        body = text.strip("\x09\x0a\x0b\x0c\x0d ")
        yield ("blank" if not body else "duplicate" if (role, text) in seen
               else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))


def best_repair(turns):
    """Cost, audit and lines of the cheapest repair, trying every edit of every turn."""
    results = []
    options = [[("D", 2, None)] if fault in ("blank", "duplicate") else
               [("D", 2, None), *(("K" if name == role else "R", (name != role) + 5 * (fault == "truncated"), name)
                                  for name in dict.fromkeys([role, "user", "assistant"]))]
               for (role, _), fault in zip(turns, faults_of(turns))]
    for edits in itertools.product(*options):
        kept = [(name, text) for (_, _, name), (_, text) in zip(edits, turns) if name is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(name[:1] or "-" for name, _ in kept)):
            results.append((sum(e[1] for e in edits), "".join(e[0] for e in edits), [f"{r}:{t}" for r, t in kept]))
    return min(results)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    rows = [(None, None, None, None), (None, 1, "user", "Null conversation."), (500, 3, "tool", "What?")]
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", "漢字。?", "Yes. "]
    for conv in range(150):
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            rows.append((conv, rng.choice([turn, turn * 2]), role, rng.choice(texts) + rng.choice(["", str(turn) + "."])))
    return [*rows, rows[-1]]


def test_repairs_are_the_cheapest(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(table)
    repaired = {}
    for row in repaired_turns(table, plans).collect():
        repaired.setdefault(row.conv_id, []).append((row.position, f"{row.role}:{row.text}"))
    got = {r.conv_id: r for r in plans.collect()}
    assert set(got) == {r[0] for r in rows}
    for conv_id, row in got.items():
        mine = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = [(role or "", text or "") for _, _, role, text in mine]
        cost, audit, lines = best_repair(turns)
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [line for _, line in sorted(repaired.get(conv_id, []))] == lines
        faults = list(faults_of(turns))
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = itertools.pairwise(role[:1] for role, _ in turns)
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairs)
        numbers = {r[1] for r in mine if r[1] is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_turns_are_put_in_where_that_is_cheaper(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "INSERT", 1)
    table = spark.createDataFrame([(1, 1, "assistant", "Hello."), (1, 2, "user", "Bye.")], SCHEMA)
    plans = plan_repairs(table)
    row = plans.first()
    assert (row.cost, row.audit) == (2, "IKKI")
    lines = ["user:", "assistant:Hello.", "user:Bye.", "assistant:"]
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    turns = repaired_turns(table, plans).orderBy("position").collect()
    assert [f"{t.role}:{t.text}" for t in turns] == lines


def test_long_conversations(spark, monkeypatch):
    table = spark.range(3001).selectExpr("id % 1 AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text")
    whole = plan_repairs(table).collect()
    monkeypatch.setattr(conversation_repair, "BLOCK", 5)
    assert plan_repairs(table).collect() == whole
    assert (whole[0].cost, whole[0].audit) == (1502, "D" + "KR" * 1500)
    assert plan_repairs(table.limit(0)).count() == 0
