"""Repair the order of roles in conversations by the cheapest edits.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, after one system
turn at most. An LR parser reads the turns with a graph-structured stack: besides keeping a turn it
may delete it, give it another role or insert an empty turn before it, each at a price. Parses with
the same stack top accept the same continuations, so only the cheapest one of them goes on; among
equally cheap ones the first in the order of their edits' initials.

Turns stream through the parser in order, sorted by Spark. It keeps edits, not texts, so a very
long conversation needs one task but little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Edits after which the parses of a long conversation are put in order and set aside.
BLOCK = 4096

SOUND, BLANK, DUPLICATE, CUT = range(4)
MEASURES = ("n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _shift(stack: str, role: str) -> str | None:
    """The stack after a role, reduced as far as possible; None where the grammar forbids it."""
    top = stack[-1:]
    if role == "s":
        return None if stack else "s"
    if role == "u":
        return None if top == "u" else stack + "u"
    if role != "a" or top != "u":
        return None
    below = stack[:-1]  # pair -> user assistant
    return below if below[-1:] == "P" else below + "P"  # pairs -> pair | pairs pair


@dataclass(slots=True)
class _Parse:
    """One stack and the edits that led to it: those set aside, their rank, and the latest ones."""

    stack: str = ""
    cost: int = 0
    rank: int = 0
    edits: str = ""
    earlier: tuple | None = None
    digest: object = None
    line: str | None = None

    def order(self) -> tuple:
        return self.cost, self.rank, self.edits

    def then(self, edit: str, cost: int, stack: str, line: str | None = None) -> _Parse:
        return _Parse(stack, self.cost + cost, self.rank, self.edits + edit, self.earlier, self.digest, line)

    def write(self) -> None:
        """Add the new line to the digest of the repaired conversation."""
        if self.line is not None:
            digest = self.digest.copy() if self.digest else hashlib.sha256()
            digest.update((("\n" if self.digest else "") + self.line).encode())
            self.digest, self.line = digest, None

    def audit(self) -> str:
        parts, earlier = [self.edits], self.earlier
        while earlier:
            earlier, edits = earlier
            parts.append(edits)
        return "".join(reversed(parts))


class _Parser:
    """The cheapest parse of the turns read so far for every stack top."""

    def __init__(self):
        self.tops = {"": _Parse()}

    def _insert(self) -> None:
        """Add parses with empty turns put in, as long as they are the best for their stack top."""
        new = list(self.tops.values())
        while new:
            found = [p.then("I", INSERT, stack, f"{name}:") for p in new for role, name in ROLES.items()
                     if (stack := _shift(p.stack, role)) is not None]
            new = []
            for parse in found:
                top = parse.stack[-1:]
                if top not in self.tops or parse.order() < self.tops[top].order():
                    parse.write()
                    self.tops[top] = parse
                    new.append(parse)

    def read(self, role: str, text: str, fault: int) -> None:
        self._insert()
        best = {}
        for parse in self.tops.values():
            found = [parse.then("D", DELETE, parse.stack)]
            if fault not in (BLANK, DUPLICATE):
                price = TRUNCATED if fault == CUT else 0
                edits = [("K", role[:1], role, price)]
                edits += [("R", initial, name, price + REROLE) for initial, name in ROLES.items()]
                found += [parse.then(edit, cost, stack, f"{name}:{text}") for edit, initial, name, cost in edits
                          if (stack := _shift(parse.stack, initial)) is not None]
            for other in found:
                top = other.stack[-1:]
                if top not in best or other.order() < best[top].order():
                    best[top] = other
        for parse in best.values():
            parse.write()
        self.tops = best
        if max(len(p.edits) for p in best.values()) >= BLOCK:
            self._set_aside()

    def _set_aside(self) -> None:
        """Replace the edits so far by their rank among the parses, so that later steps stay short."""
        def edits(parse):
            return parse.rank, parse.edits

        ordered = sorted(self.tops.values(), key=edits)
        if any(a.rank == b.rank and a.edits != b.edits and b.edits.startswith(a.edits) for a, b in pairwise(ordered)):
            return  # only what follows will tell which of these comes first
        for rank, (_, equal) in enumerate(groupby(ordered, key=edits)):
            for parse in list(equal):
                parse.earlier, parse.rank, parse.edits = (parse.earlier, parse.edits), rank, ""

    def finish(self) -> _Parse:
        self._insert()
        return min((p for top, p in self.tops.items() if top in ("", "P")), key=_Parse.order)


def _conversation(turns: Iterator[tuple]) -> dict:
    """Measures and repair of one conversation from (turn, role, text, fault) in order."""
    parser, faults, seen = _Parser(), [0] * 4, []
    n = distinct = illegal = 0
    before = None
    for turn, role, text, fault in turns:
        n += 1
        faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        if turn is not None and (not seen or seen[1] != turn):
            distinct += 1
            seen = [seen[0] if seen else turn, turn]
        parser.read(role, text, fault)
    best = parser.finish()
    gaps = seen[1] - seen[0] + 1 - distinct if seen else 0
    return dict(zip(MEASURES, (n, gaps, *faults[1:], illegal, best.cost)), audit=best.audit(),
                has_system=best.stack[:1] == "s", repaired_sha256=(best.digest or hashlib.sha256()).hexdigest())


def _in_order() -> list:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in rows of ``conv_id, turn, role, text``.

    Turns are taken in the order of ``turn``, NULLs first, equal ones by role and text. Roles count
    by their first letter; a NULL role or text is empty. The first fault of a turn counts:
    ``blank`` (no text), ``duplicate`` (role and text came before) or ``truncated`` (the text ends
    without ``.``, ``!`` or ``?``). Blank and repeated turns must be deleted.

    Returns per ``conv_id`` (NULL is one, too) the number of turns, of numbers missing between them
    (``gaps``), of each fault and of neighbours that may not follow each other (``illegal``); the
    ``cost`` of the repair; ``audit``, its edits in order: K keep, R rerole, D delete, I insert;
    ``has_system``, whether a system turn stays; and the SHA-256 of the repaired ``role:text`` lines.
    Other columns are ignored. An empty table gives an empty one.
    """
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(F.row_number().over(same) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(SOUND))
    rows = (_clean(turns).withColumn("fault", fault).repartition("conv_id")
            .sortWithinPartitions(F.asc_nulls_first("conv_id"), *_in_order()))
    schema = T.StructType([rows.schema["conv_id"], *[T.StructField(m, T.LongType()) for m in MEASURES],
                           T.StructField("audit", T.StringType()), T.StructField("has_system", T.BooleanType()),
                           T.StructField("repaired_sha256", T.StringType())])

    arrow = to_arrow_schema(schema)

    def repair(batches):
        turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        plans = []
        for conv_id, group in groupby(turns, key=lambda row: row[0]):
            plans.append({"conv_id": conv_id, **_conversation(row[1:] for row in group)})
            if len(plans) == 1000:
                yield pa.RecordBatch.from_pylist(plans, arrow)
                plans = []
        if plans:
            yield pa.RecordBatch.from_pylist(plans, arrow)

    return rows.mapInArrow(repair, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` of the repaired conversations, positions from 0.

    ``plans`` is what ``plan_repairs`` returned for the same turns.
    """
    conversation = Window.partitionBy("conv_id")
    numbered = _clean(turns).withColumn("row", F.row_number().over(conversation.orderBy(*_in_order())))
    edits = plans.select("conv_id", "has_system", F.posexplode(F.split("audit", "")).alias("step", "edit")).where(
        "edit != ''")
    so_far = conversation.orderBy("step")
    edits = edits.select(
        F.col("conv_id").alias("of"), "edit", "has_system",
        F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)).alias("at"),
        (F.count_if(F.col("edit") != "D").over(so_far) - 1).alias("position")).where("edit != 'D'")
    users_turn = F.col("position") % 2 == F.col("has_system").cast("int")
    role = F.when(F.col("edit") == "K", F.col("role")).when(users_turn, "user").otherwise("assistant")
    return edits.join(numbered, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("row")), "left").select(
        F.col("of").alias("conv_id"), "position", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
