"""Repair of conversations whose turns are damaged or out of order, at the least cost.

A whole conversation is an optional system turn and then pairs of a user's and
an assistant's turn. The grammar's symbols are pairs of states, "from being
before p to being before q"; a symbol derives one turn with its edit, nothing,
inserted turns, or two symbols that meet in a state. Every span of turns has a
cell: for each symbol the cheapest edits that derive the span, ties to the
least edits in alphabetical order. Cells of single turns are combined into
cells of longer and longer spans, up to the conversation. Symbols that meet in
a state derive a span no matter where it is split, so one split is enough.

Spans of SPAN turns are parsed apart from each other and combined afterwards,
so that a very long conversation is dealt over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forecourt.llm.storage import stored

#: Turns that are parsed in one piece.
SPAN = 1024
#: Costs of edits, and of a turn that is kept although it was cut off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: ASCII white space.
BLANKS = " \t\n\x0b\f\r"

# What follows what: at the start, after the system turn, after a user's, after an assistant's.
_START, _TOLD, _ASKED, _ANSWERED = range(4)
_STEPS = {(_START, "s"): _TOLD, (_START, "u"): _ASKED, (_TOLD, "u"): _ASKED, (_ASKED, "a"): _ANSWERED, (_ANSWERED, "u"): _ASKED}
_ROLES = {"u": "user", "a": "assistant"}

#: For a pair of states: cost, initials of the edits, and initials of the roles that they give ("-" for a deleted turn).
Cells = dict[tuple[int, int], tuple[int, str, str]]


def _cheapest(found: Iterator[tuple[tuple[int, int], tuple[int, str, str]]]) -> Cells:
    cells: Cells = {}
    for symbol, way in found:
        if symbol not in cells or way < cells[symbol]:
            cells[symbol] = way
    return cells


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two spans in a row."""
    return _cheapest(((p, q), (a[0] + b[0], a[1] + b[1], a[2] + b[2]))
                     for (p, r), a in left.items() for (s, q), b in right.items() if r == s)


def _insertions() -> Cells:
    """The cells of no turn at all: nothing, or as many inserted turns as lead from one state to the other."""
    one = {(s, s): (0, "", "") for s in range(4)}
    one |= {(p, q): (INSERT, "I", role) for (p, role), q in _STEPS.items() if role in _ROLES}
    return reduce(combined, [one] * 4)


_NONE = _insertions()


@lru_cache(maxsize=None)
def _turn(code: str) -> Cells:
    """The cells of one turn: its role's initial, in upper case if it was cut off, or "-" if it must go."""
    def edits():
        for s in range(4):
            yield (s, s), (DELETE, "D", "-")
        if code != "-":
            extra = TRUNCATED if code.isupper() else 0
            for (p, role), q in _STEPS.items():
                if role == code.lower():
                    yield (p, q), (extra, "K", role)
                if role in _ROLES:
                    yield (p, q), (REROLE + extra, "R", role)
    return combined(combined(_NONE, _cheapest(edits())), _NONE)


def parse(spans: list[Cells]) -> Cells:
    """The cells of all spans together, from the short to the long."""
    while len(spans) > 1:
        spans = [reduce(combined, spans[i:i + 2]) for i in range(0, len(spans), 2)]
    return spans[0]


@lru_cache(maxsize=20_000)
def _parse_turns(codes: str) -> list[tuple]:
    return [(*symbol, *way) for symbol, way in parse([_turn(c) for c in codes]).items()]


def _span_cells(codes: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()),
                               ("roles", pa.string())]))
    return pa.array([[dict(zip(("p", "q", "cost", "audit", "roles"), c)) for c in _parse_turns(t)] for t in codes.to_pylist()], kind)


def _cheapest_repair(conversations: pa.Array) -> pa.Array:
    rows = []
    for spans in conversations.to_pylist():
        cells = parse([{(c["p"], c["q"]): (c["cost"], c["audit"], c["roles"]) for c in span} for span in spans])
        cost, audit, roles = min(cells[_START, q] for q in (_START, _ANSWERED) if (_START, q) in cells)
        edits, position = [], 0
        for edit, role in zip(audit, roles):
            edits.append({"position": None if edit == "I" else position, "edit": edit, "role": _ROLES[role] if edit in "RI" else None})
            position += edit != "I"
        rows.append({"cost": cost, "audit": audit, "edits": edits})
    edit = pa.struct([("position", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit))]))


CELLS = "array<struct<p:int,q:int,cost:long,audit:string,roles:string>>"
REPAIR = "cost long, audit string, edits array<struct<position:long,edit:string,role:string>>"


def _in_order(items: Column, value: str) -> Column:
    """The field ``value`` of collected structs, sorted by their first field."""
    return F.transform(F.array_sort(items), lambda x: x[value])


def _numbered(turns: DataFrame) -> DataFrame:
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).select(
        "*", (F.row_number().over(order) - 1).cast("long").alias("position"),
        F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1)).alias("initials"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with every conversation, and mend it by the cheapest edits.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. A conversation's turns are taken by ``turn``, nulls first,
    ties by role and text. A null role or text counts as one space, and turns
    without ``conv_id`` as one conversation. Faults, of which a turn has the
    first that applies: blank text, duplicate of an earlier role and text,
    truncated, that is without a full stop, exclamation or question mark at
    its end.

    Edits: K keeps a turn, R gives it the role that fits (1), D deletes it (2;
    blank and duplicate turns always go), I inserts an empty turn (5). A
    truncated turn that stays costs 5 more. Of equally cheap repairs that with
    the alphabetically least initials is taken.

    Returns two tables. Per conversation: ``conv_id``, ``gaps`` (turn numbers
    left out), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (turns next
    to each other whose roles can't be), ``cost`` and ``audit``, the initials of
    the edits. Per turn of the repaired conversations: ``conv_id``,
    ``position`` from 0, ``role``, ``text`` and ``edit``.
    """
    numbered = stored(_numbered(turns), "turns")
    shown = F.rtrim("text", F.lit(BLANKS))
    copy = Window.partitionBy("conv_id", F.md5(F.concat_ws("\0", "role", "text"))).orderBy("position")
    fault = (F.when(shown == "", "blank").when(F.row_number().over(copy) > 1, "duplicate")
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    judged = numbered.withColumn("fault", fault).withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), "-").when(
        F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))

    spans = judged.groupBy("conv_id", F.floor(F.col("position") / SPAN).alias("span")).agg(
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("initials").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(_in_order(F.collect_list(F.struct("position", "code")), "code"), "").alias("codes"))
    parsed = spans.withColumn("cells", F.arrow_udf(_span_cells, CELLS)("codes")).groupBy("conv_id").agg(
        *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated", "illegal")),
        _in_order(F.collect_list(F.struct("span", "cells")), "cells").alias("spans"))
    gaps = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    repairs = stored(parsed.withColumn("repair", F.arrow_udf(_cheapest_repair, REPAIR)("spans")).drop("spans"), "repairs")

    same = repairs["conv_id"].eqNullSafe(gaps["conv_id"])
    report = repairs.join(gaps, same).select(
        repairs["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")
    edits = repairs.select("conv_id", F.posexplode("repair.edits").alias("place", "of")).where("of.edit <> 'D'").select(
        F.col("conv_id").alias("conversation"), "place", "of.*")
    old = numbered.select("conv_id", F.col("position").alias("old"), F.col("role").alias("old_role"), "text")
    repaired = edits.join(old, F.col("conversation").eqNullSafe(F.col("conv_id")) & (F.col("position") == F.col("old")), "left")
    return report, repaired.select(
        F.col("conversation").alias("conv_id"), F.col("place").alias("position"),
        F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation, written as lines ``role:text``: ``conv_id``, ``sha256``.

    ``turns`` holds ``conv_id``, ``position``, ``role`` and ``text``. Turns are
    read one after the other, so a conversation of any length takes no memory.
    """
    schema = StructType([turns.schema["conv_id"], StructField("sha256", StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1].hexdigest() for r in rows])],
                                              ["conv_id", "sha256"])

        open_, kind = [], None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if not open_ or open_[-1][0] != conv_id:
                    open_.append((conv_id, hashlib.sha256()))
                else:
                    open_[-1][1].update(b"\n")
                open_[-1][1].update(line.as_buffer())
            if len(open_) > 1:
                yield finished(open_[:-1])
                open_ = open_[-1:]
        if open_:
            yield finished(open_)

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, schema)
