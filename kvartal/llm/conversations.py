"""Repair the structure of conversations at the least cost.

A conversation should have at most one system turn, first, and then user and assistant turns in turn. The
repair is parsed bottom-up over intervals of turns. A symbol of the grammar, in Chomsky normal form, is a
pair of roles: the one before an interval and the last one in it. A cell holds the least cost of turning
the interval into that symbol, with the edits that do it, and inserted turns close every cell.

As the symbols name what stands on both sides, every way to split an interval gives the same cell. So each
interval is built from its two halves, turn by turn at first and then over ever longer spans, and a very
long conversation is parsed by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.shared import per_group, stored

#: Rows are numbered in order; so many low bits of the number tell the rows of one span apart.
SPAN_BITS = 10

#: Cost and edits of the best repair for each symbol. Edits are K(eep), R(erole), D(elete) and I(nsert).
Cells = dict[tuple[str, str], tuple[int, str]]

#: The roles that may follow each role; nothing stands before the first turn.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\x0b\x0c\r"


def join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring intervals taken together.

    Of equal costs, the edits that sort first win. That holds for the whole if it holds for the parts:
    edits of one interval and cost never begin with one another, as they would differ by insertions.
    """
    out: Cells = {}
    for (before, middle), (cost, edits) in left.items():
        for (start, last), (more, rest) in right.items():
            if start == middle:
                found = cost + more, edits + rest
                out[before, last] = min(out.get((before, last), found), found)
    return out


_STEP = {(a, b): (2, "I") for a in _FOLLOWS for b in _FOLLOWS[a] if b in _NAMES}
_INSERTED = reduce(join, [{**_STEP, **{(a, a): (0, "") for a in _FOLLOWS}}] * 2)


@cache
def turn_cells(role: str, fault: str | None) -> Cells:
    """Cells of one turn with a role of this initial, and of any turns inserted around it."""
    cells: Cells = {(a, a): (3, "D") for a in _FOLLOWS}
    if fault in (None, "truncated"):
        extra = int(fault is not None)
        for before, allowed in _FOLLOWS.items():
            for new in allowed:
                if new == role:
                    cells[before, new] = extra, "K"
                elif new in _NAMES:
                    cells[before, new] = 2 + extra, "R"
    return join(join(_INSERTED, cells), _INSERTED)


def parse(spans: list[Cells]) -> Cells:
    """Cells of all spans together, by joining neighbours until one is left."""
    while len(spans) > 1:
        pairs = [join(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0]


def broken_pairs(roles: str) -> int:
    """How many neighbours don't go from system or assistant to user, or from user to assistant."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


def apply_edits(edits: str) -> list[tuple[str, str, str]]:
    """For each original turn its edit, its new role's initial, and the initials inserted before it.

    One more entry, without an edit, has what is inserted at the end.
    """
    left = sum(e != "D" for e in edits)
    out, inserted = [], ""
    for edit in edits:
        role = ""
        if edit != "D":
            # The end is an assistant's turn, so the number of turns left tells whose turn it is.
            role = "ua"[left % 2]
            left -= 1
        if edit == "I":
            inserted += role
        else:
            out.append((edit, role, inserted))
            inserted = ""
    return [*out, ("", "", inserted)]


@dataclass
class Repair:
    """``report`` has a row for each conversation, ``turns`` one for each repaired turn."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find each conversation's faults and repair it.

    Turns are taken in the order of ``turn`` (nulls first), ``role`` and ``text``, and a null role or text is
    a single space. The first fault of a turn counts: *blank* (white space only), *duplicate* (role and text
    seen earlier in the conversation), *truncated* (its last character isn't ``.``, ``!`` or ``?``). Keeping a
    turn costs nothing, making it the user's or assistant's 2, deleting it 3, and inserting an empty turn
    2. Blank turns and duplicates must go, and a truncated turn that stays costs 1 more. Roles are told by
    their first letter, and one other than s, u or a can't stay.

    ``report``: ``conv_id``, ``gaps`` in the turn numbers, the number of turns with each fault, ``illegal``
    neighbours before the repair, ``cost``, and ``audit``, the edits in order. ``turns``: ``conv_id, at, part,
    turn, role, text, edit``, in order of ``at`` and ``part``; inserted turns have no number. Rows without
    ``conv_id`` are one conversation, and an empty table gives none.

    A conversation is parsed in spans of up to 1,024 turns. The last task for it holds the edits of all its
    spans, a few times the length of its ``audit``.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)
    order = ["conv_id", "turn", "role", "text"]
    key = F.md5(F.to_json(F.struct("conv_id", "role", "text"))).alias("key")
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    numbered = stored(numbered.select("*", key), "turns")

    bare = F.rtrim("text", F.lit(_WHITE))
    marks = [(bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated")]
    firsts = numbered.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = (
        F.when(F.col("blank"), "blank")
        .when(F.col("at") > F.col("first"), "duplicate")
        .when(F.col("truncated"), "truncated")
    )
    checked = numbered.select("at", "key", "conv_id", "turn", F.left("role", F.lit(1)).alias("role"), *marks)
    checked = checked.join(firsts, "key", "left").select("at", "conv_id", "turn", "role", fault.alias("fault"))
    checked = stored(checked, "checked-turns")

    def parse_span(_: int, part: pa.Table) -> pa.Table:
        """Rows that follow one another are those of one conversation after another."""
        found: dict[int | None, list[dict]] = {}
        for row in part.sort_by("at").to_pylist():
            found.setdefault(row["conv_id"], []).append(row)
        out = []
        for conv_id, held in found.items():
            cells = parse([turn_cells(r["role"], r["fault"]) for r in held])
            cells = [{"before": a, "last": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in cells.items()]
            # A space keeps the place of a missing initial.
            roles = "".join(r["role"] or " " for r in held)
            out.append({"conv_id": conv_id, "at": held[0]["at"], "roles": roles, "cells": cells})
        return pa.Table.from_pylist(out, kinds)

    cell = pa.struct([("before", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
    kinds = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("roles", pa.string()), ("cells", pa.list_(cell))])
    span = F.shiftright("at", SPAN_BITS).alias("span")
    spans = per_group(
        checked.select("at", "conv_id", "role", "fault", span), "span", parse_span,
        "conv_id long, at long, roles string, cells array<struct<before: string, last: string, cost: long, edits: string>>",
    )

    def finish(_: int, part: pa.Table) -> pa.Table:
        found: dict[int | None, list[dict]] = {}
        for row in part.sort_by("at").to_pylist():
            found.setdefault(row["conv_id"], []).append(row)
        out = []
        for conv_id, held in found.items():
            cells = parse([{(c["before"], c["last"]): (c["cost"], c["edits"]) for c in r["cells"]} for r in held])
            cost, edits = min(cells[end] for end in (("", ""), ("", "a")) if end in cells)
            starts = [{"at": r["at"], "n": len(r["roles"])} for r in held]
            illegal = broken_pairs("".join(r["roles"] for r in held))
            out.append({"conv_id": conv_id, "illegal": illegal, "cost": cost, "audit": edits, "spans": starts})
        return pa.Table.from_pylist(out, done)

    place = pa.list_(pa.struct([("at", pa.int64()), ("n", pa.int64())]))
    done = pa.schema(
        [("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("spans", place)]
    )
    parsed = per_group(
        spans.withColumn("group", F.xxhash64("conv_id")), "group", finish,
        "conv_id long, illegal long, cost long, audit string, spans array<struct<at: long, n: long>>",
    )
    parsed = stored(parsed, "repairs")

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    faults = checked.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *counts).alias("faults")
    report = faults.join(parsed.alias("parsed"), F.col("faults.conv_id").eqNullSafe(F.col("parsed.conv_id")))
    return Repair(report.select("faults.*", "illegal", "cost", "audit"), _repaired_turns(numbered, parsed))


def _repaired_turns(numbered: DataFrame, parsed: DataFrame) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for audit, spans in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                *edits, (_, _, after) = apply_edits(audit)
                places = [s["at"] + i for s in spans for i in range(s["n"])]
                ends = [""] * (len(places) - 1) + [after]
                columns = [places, *zip(*edits, strict=True), ends]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["at", "edit", "new", "before", "after"])

    edits = parsed.select("audit", "spans").mapInArrow(spread, "at long, edit string, new string, before string, after string")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("new") == "u", "user").otherwise("assistant")

    def inserted(initials: str) -> F.Column:
        """An empty turn for each initial."""

        def turn(initial: F.Column) -> F.Column:
            role = F.when(initial == "u", "user").otherwise("assistant").alias("role")
            return F.struct(F.lit(None).cast("long").alias("turn"), role, F.lit("").alias("text"), F.lit("I").alias("edit"))

        return F.transform(F.filter(F.split(initials, ""), lambda x: x != ""), turn)

    own = F.array(F.struct("turn", role.alias("role"), "text", "edit"))
    kept = F.when(F.col("edit") != "D", own).otherwise(F.slice(own, 1, 0))
    made = numbered.drop("key").join(edits, "at").select(
        "conv_id", "at", F.posexplode(F.concat(inserted("before"), kept, inserted("after"))).alias("part", "made")
    )
    return made.select("conv_id", "at", "part", "made.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each repaired conversation, written as lines of ``role:text``.

    Turns are read in order and not held, so a long conversation needs no more memory than a short one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")], strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if out:
                yield _digests(out)
        if digest is not None:
            yield _digests([(current, digest.hexdigest())])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")


def _digests(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    ids, values = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values)], ["conv_id", "sha256"])
