"""Repair the order of roles in conversations by generalised LR parsing.

A repaired conversation is an optional system turn and then pairs of a user
and an assistant turn. A parser for this grammar reads the turns of a damaged
one and may also edit them: delete a turn, give it another role, or insert an
empty one. All parses go on side by side in one graph-structured stack. Where
two reach the same state, the one with the least (cost, edits) stays.

Conversations are parsed as sorted streams, so their texts never gather in
memory; a parse keeps one letter for each edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# LR table of  S -> pairs | s pairs;  pairs -> u a | pairs u a.
SHIFT = {
    (0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5,
    (3, "u"): 6, (4, "u"): 6, (6, "a"): 7,
}
REDUCE = {5: 2, 7: 3}  # state: symbols that become "pairs"
GOTO = {0: 3, 1: 4}
ACCEPT = (0, 3, 4)  # 0: nothing is left of the conversation

ROLES = {"u": "user", "a": "assistant"}
INSERT, RETYPE, DELETE, CUT_OFF = 2, 2, 3, 1
PIECE = 4096
BATCH = 1024


@cache
def shifted(stack: tuple[int, ...], symbol: str) -> tuple[int, ...] | None:
    """The stack after ``symbol`` and the reductions that it completes."""
    state = SHIFT.get((stack[-1], symbol))
    if state is None:
        return None
    stack += (state,)
    if state in REDUCE:
        stack = stack[:-REDUCE[state]]
        stack += (GOTO[stack[-1]],)
    return stack


class Parses:
    """Best parse for each stack top: ``(cost, rank, stack, edits)``.

    ``rank`` is a short string that orders the parses as their edits do.
    ``edits`` are linked pieces, so that parses share them.
    """

    def __init__(self) -> None:
        self.tops = {0: (0, "", (0,), (None, ""))}
        self._insert()

    @staticmethod
    def _put(tops: dict, parse, stack, cost: int, edit: str) -> bool:
        old_cost, rank, _, (head, tail) = parse
        new = (old_cost + cost, rank + edit)
        if stack is None or (stack[-1] in tops and tops[stack[-1]][:2] <= new):
            return False
        tail += edit
        tops[stack[-1]] = (*new, stack, ((head, tail), "") if len(tail) >= PIECE else (head, tail))
        return True

    def _insert(self) -> None:
        """Add the parses that insert turns here."""
        waiting = list(self.tops)
        while waiting:
            parse = self.tops[waiting.pop()]
            for symbol in ROLES:
                stack = shifted(parse[2], symbol)
                if self._put(self.tops, parse, stack, INSERT, "I"):
                    waiting.append(stack[-1])

    def read(self, symbol: str, must_go: bool, cut_off: bool) -> None:
        """Go on by one turn: keep, retype or delete it."""
        tops: dict = {}
        for parse in self.tops.values():
            self._put(tops, parse, parse[2], DELETE, "D")
            if not must_go:
                self._put(tops, parse, shifted(parse[2], symbol), CUT_OFF * cut_off, "K")
                for other in ROLES:
                    self._put(tops, parse, shifted(parse[2], other), RETYPE + CUT_OFF * cut_off, "R")
        # All edits now end with this turn's, so none begins another and their order is final.
        place = {rank: chr(i) for i, rank in enumerate(sorted({parse[1] for parse in tops.values()}))}
        self.tops = {top: (cost, place[rank], *rest) for top, (cost, rank, *rest) in tops.items()}
        self._insert()

    def best(self) -> tuple[int, str]:
        """Cost and edits of the best complete parse."""
        cost, _, _, (head, tail) = min(self.tops[top] for top in ACCEPT if top in self.tops)
        pieces = [tail]
        while head:
            head, piece = head
            pieces.append(piece)
        return cost, "".join(reversed(pieces))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with nulls in role and text read as one space, by conversation."""
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")


def _streamed(rows: DataFrame, work, schema: str) -> DataFrame:
    """``work`` maps the rows of a partition, read as one stream of tuples, to
    tuples of ``schema``, which are handed on in small batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        while some := list(islice(results, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _id_column(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"


def fault(text: Column, seen_before: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated or null."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen_before, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of ``conv_id``, ``turn``,
    ``role`` and ``text``.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    last), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (counts),
    ``cost`` and ``audit``, one letter an edit: K(eep), R(ole changed),
    D(elete), I(nsert). Turns are read by ``turn`` (nulls first), then role and
    text. A null role or text counts as one space; repeated rows are duplicate
    turns; an empty table has no conversations.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = _ordered(turns).withColumn("fault", fault(F.col("text"), seen)).sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "turn", F.substring("role", 1, 1).alias("symbol"), "fault")
    counted = ("blank", "duplicate", "truncated")

    def plan(stream: Iterable[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(stream, key=lambda row: row[0]):
            parses, counts, illegal = Parses(), dict.fromkeys(counted, 0), 0
            before, first, last, numbers = None, None, None, 0
            for _, turn, symbol, wrong in group:
                if wrong:
                    counts[wrong] += 1
                if before is not None and before + symbol not in ("su", "ua", "au"):
                    illegal += 1
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                before = symbol
                parses.read(symbol, wrong in ("blank", "duplicate"), wrong == "truncated")
            gaps = 0 if first is None else last - first + 1 - numbers
            yield conv, gaps, *counts.values(), illegal, *parses.best()

    return _streamed(rows, plan, f"{_id_column(rows)}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                 "illegal bigint, cost bigint, audit string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`repair_plans`: ``conv_id``,
    ``place`` (from 0), ``role``, ``text`` and ``edit``, in order within each
    partition, with all turns of a conversation in one."""
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    headed = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).repartition(
        "conv_id").sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "text")

    def edit(stream: Iterable[tuple]) -> Iterator[tuple]:
        edits, at, place, expected = "", 0, 0, "u"
        for conv, role, text, audit in stream:
            if audit is not None:
                edits, at, place, expected = audit, 0, 0, "u"
            else:
                kind, at = edits[at], at + 1
                if kind != "D":
                    role = role if kind == "K" else ROLES[expected]
                    yield conv, place, role, text, kind
                    place, expected = place + 1, "a" if role[0] == "u" else "u"
            while edits[at:at + 1] == "I":
                yield conv, place, ROLES[expected], "", "I"
                at, place, expected = at + 1, place + 1, "a" if expected == "u" else "u"

    return _streamed(headed.select("conv_id", "role", "text", "audit"), edit,
                     f"{_id_column(rows)}, place bigint, role string, text string, edit string")


def conversation_sha256(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of its newline-joined
    ``role:text``, read as a stream from :func:`repaired_turns`."""
    def digest(stream: Iterable[tuple]) -> Iterator[tuple]:
        for conv, group in groupby(stream, key=lambda row: row[0]):
            whole = hashlib.sha256()
            for _, place, role, text in group:
                whole.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv, whole.hexdigest()

    return _streamed(repaired.select("conv_id", "place", "role", "text"), digest,
                     f"{_id_column(repaired)}, repaired_sha256 string")
