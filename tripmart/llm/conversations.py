"""Repair the structure of conversations with the fewest edits.

A sound conversation may open with a system message; after that, user and assistant take turns, and the
assistant has the last word. Repairs are found by weighted interval parsing. The grammar is in Chomsky normal
form: symbol ``N[p, q]`` stands for any stretch of messages whose repair takes a conversation from position
``p`` to position ``q`` (``N[p, q] -> N[p, r] N[r, q]``), and a single message or nothing at all is an end
symbol. Every span of messages has a cell for each symbol with the cheapest repair as (cost, audit), and cells
of neighbouring spans are combined bottom-up, short spans first. As the grammar is regular, each span needs one
split only.

Spark numbers the messages of the whole table in order, so a conversation of any length is parsed in bounded
blocks by many tasks; then its blocks are combined a few at a time.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ordering import running_totals

BLOCK = 512  # messages parsed by one call
FAN_IN = 16  # spans combined by one call
SLICE = 500_000

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# Positions in a conversation: 0 nothing yet, 1 after the system message, 2 after a user message, 3 after an assistant's.
START, END = 0, (0, 3)
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
POSITIONS = range(4)
LEGAL_PAIRS = ("su", "ua", "au")

BLANK_CHARS = r"\x20\x09-\x0D"
SOUND, TRUNCATED, DUPLICATE, BLANK = "-", "t", "d", "b"

Cells = dict[tuple[int, int], tuple[int, str]]  # (from position, to position): (cost, audit)


def _better(cells: Cells, key: tuple[int, int], found: tuple[int, str]) -> None:
    if key not in cells or found < cells[key]:
        cells[key] = found


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together.

    Of equally cheap repairs none is the beginning of another, so the smaller audit stays the smaller one
    whatever follows, and one repair per cell is enough.
    """
    cells: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in POSITIONS:
            if (r, q) in right:
                more, rest = right[r, q]
                _better(cells, (p, q), (cost + more, audit + rest))
    return cells


def _insertions() -> Cells:
    """Cells of an empty span: nothing, or messages put in."""
    cells: Cells = {(p, p): (0, "") for p in POSITIONS}
    for _ in POSITIONS:
        for (p, r), (cost, audit) in list(cells.items()):
            for role in "ua":
                if (r, role) in MOVES:
                    _better(cells, (p, MOVES[r, role]), (cost + INSERT_COST, audit + INSERT))
    return cells


NOTHING = _insertions()


@functools.lru_cache(maxsize=1_000)
def _message(role: str, fault: str) -> Cells:
    """Cells of one message, with any messages put in before it."""
    cells: Cells = {(p, p): (DELETE_COST, DELETE) for p in POSITIONS}
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for p in POSITIONS:
            for cost, edit, roles in ((0, KEEP, role), (REROLE_COST, REROLE, "ua")):
                for new in roles:
                    if (p, new) in MOVES:
                        _better(cells, (p, MOVES[p, new]), (cost + extra, edit))
    return combine(NOTHING, cells)


@functools.lru_cache(maxsize=100_000)
def _short_span(roles: str, faults: str) -> Cells:
    return _span(roles, faults)


def _span(roles: str, faults: str) -> Cells:
    if len(roles) == 1:
        return _message(roles, faults)
    half = 1 << (len(roles) - 1).bit_length() - 1  # spans of 1, 2, 4, ... messages
    part = _short_span if half <= 8 else _span
    return combine(part(roles[:half], faults[:half]), part(roles[half:], faults[half:]))


def parse_span(roles: str, faults: str) -> Cells:
    """Cells of a span: ``roles`` are initials, ``faults`` one of ``-tdb`` for each message."""
    return (_short_span if len(roles) <= 16 else _span)(roles, faults)


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    whole = combine(cells, NOTHING)
    return min(whole[START, q] for q in END if (START, q) in whole)


SPAN = "illegal bigint, opens string, closes string, cells array<struct<p:int,q:int,cost:bigint,audit:string>>"


def _to_row(illegal: int, opens: str, closes: str, cells: Cells) -> dict:
    return {"illegal": illegal, "opens": opens, "closes": closes,
            "cells": [{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cells.items()]}


def _parse_block(messages: list) -> dict:
    """One span from ``messages``: (number, role initial, fault), in any order."""
    messages = sorted(messages)
    roles = [m[1] for m in messages]
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
    return _to_row(illegal, roles[0], roles[-1], parse_span("".join(r or " " for r in roles), "".join(m[2] for m in messages)))


def _join_spans(spans: list) -> dict:
    """One span from neighbouring ones: (number, span), in any order."""
    whole = None
    for _, span in sorted(spans, key=lambda s: s[0]):
        cells = {(c["p"], c["q"]): (c["cost"], c["audit"]) for c in span["cells"]}
        if whole is None:
            whole = span["illegal"], span["opens"], span["closes"], cells
        else:
            gap = whole[2] + span["opens"] not in LEGAL_PAIRS
            whole = whole[0] + span["illegal"] + gap, whole[1], span["closes"], combine(whole[3], cells)
    return _to_row(*whole)


def _finish(span) -> dict:
    cost, audit = cheapest({(c["p"], c["q"]): (c["cost"], c["audit"]) for c in span["cells"]})
    return {"cost": cost, "audit": audit}


def _fault(text: Column, repeated: Column) -> Column:
    """First fault of a message."""
    last = F.regexp_extract(text, f"([^{BLANK_CHARS}])[{BLANK_CHARS}]*\\z", 1)
    return (F.when(last == "", BLANK).when(repeated, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def ordered_messages(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> DataFrame:
    """``conv_id, turn, role, text, number, fault`` of all messages.

    ``number`` orders the whole table by conversation and turn, messages without a turn first and those of one
    turn by role and text. Null roles and texts count as empty. ``fault`` is the first of b (blank), d (role and
    text seen earlier in the conversation), t (does not end in ``.``, ``!`` or ``?``), or ``-``.
    """
    empty = F.lit("")
    rows = messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), empty).alias("role"),
                           F.coalesce(F.col(text), empty).alias("text"), F.lit(1).cast("bigint").alias("one"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = running_totals(rows, order, {"number": "one"}).drop("one")
    # The first message of each text is joined by its number, which no two messages share: copies stay spread.
    firsts = (numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("number").alias("number"))
              .select("number", F.lit(True).alias("first")))
    return (numbered.join(firsts, "number", "left").withColumn("fault", _fault(F.col("text"), F.col("first").isNull()))
            .select("conv_id", "turn", "role", "text", "number", "fault").checkpoint())


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """Cheapest repair of every conversation of :func:`ordered_messages`.

    Returns ``conv_id, first, gaps, blank, duplicate, truncated, illegal, cost, audit``: the number of its first
    message, turn numbers missing between the lowest and the highest, messages by first fault, neighbours whose
    roles may not follow each other, what the repair costs, and its edits in order, one letter each: K keep,
    R give another role, D delete, I put in an empty message. Of equally cheap repairs the one whose letters
    come first in the alphabet is chosen. Messages without a ``conv_id`` form one conversation.
    """
    parse = F.udf(_parse_block, SPAN, useArrow=False)
    join = F.udf(_join_spans, SPAN, useArrow=False)
    finish = F.udf(_finish, "cost bigint, audit string", useArrow=False)
    codes = F.struct("number", F.substring("role", 1, 1).alias("role"), "fault")
    counts = ordered.groupBy("conv_id").agg(
        F.min("number").alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *[F.count_if(F.col("fault") == f).alias(n) for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])
    turns = ordered.where("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("*").alias("turns"))
    counts = counts.join(turns.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    counts = counts.withColumn("gaps", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).cast("bigint"))
    # Blocks are cut at fixed numbers, so each holds at most BLOCK messages.
    spans = (ordered.groupBy("conv_id", F.expr(f"number div {BLOCK}").alias("at")).agg(F.collect_list(codes).alias("messages"))
             .select("conv_id", "at", parse("messages").alias("span")))
    starts = counts.select(F.col("conv_id").alias("of"), F.expr(f"first div {BLOCK}").alias("from"))
    spans = (spans.join(starts, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", (F.col("at") - F.col("from")).alias("at"), "span")
             .checkpoint())
    last = spans.agg(F.max("at")).first()[0] or 0
    while last > 0:
        spans = (spans.groupBy("conv_id", F.expr(f"at div {FAN_IN}").alias("at")).agg(F.collect_list(F.struct("at", "span")).alias("spans"))
                 .select("conv_id", "at", join("spans").alias("span")).checkpoint())
        last //= FAN_IN
    repairs = spans.select(F.col("conv_id").alias("of"), F.col("span.illegal").alias("illegal"), finish("span").alias("best"))
    return (counts.join(repairs, F.col("conv_id").eqNullSafe(F.col("of")))
            .select("conv_id", "first", "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit").checkpoint())


def _edits(plan: DataFrame) -> DataFrame:
    """One row per message: its ``number``, its edit, messages put in ``before`` and ``after`` it, and where its repair stands.

    ``place`` counts the repaired messages before it (those put in included) and ``system`` tells whether the
    repaired conversation opens with a system message, which its length shows.
    """
    schema = pa.schema([("number", pa.int64()), ("edit", pa.string()), ("before", pa.int64()), ("after", pa.int64()),
                        ("place", pa.int64()), ("system", pa.bool_())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, audit in zip(batch.column("first").to_pylist(), batch.column("audit").to_pylist(), strict=True):
                letters = np.frombuffer(audit.encode(), np.uint8)
                own = np.flatnonzero(letters != ord(INSERT))
                deleted = np.cumsum(letters[own] == ord(DELETE))
                odd = (len(letters) - int(deleted[-1])) % 2 == 1
                before = np.diff(own, prepend=-1) - 1
                place = own - before - np.concatenate([[0], deleted[:-1]])
                after = np.zeros(len(own), np.int64)
                after[-1] = len(letters) - own[-1] - 1
                for at in range(0, len(own), SLICE):
                    cut = slice(at, at + SLICE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(first + at, first + at + len(own[cut]))), pa.array([chr(c) for c in letters[own[cut]]]),
                         pa.array(before[cut]), pa.array(after[cut]), pa.array(place[cut]), pa.array([odd] * len(own[cut]))], schema=schema)

    return plan.select("first", "audit").mapInArrow(spread, "number bigint, edit string, before bigint, after bigint, place bigint, system boolean")


def apply_repairs(ordered: DataFrame, plan: DataFrame) -> DataFrame:
    """Repaired conversations: ``conv_id, place, role, text``, with ``place`` counting each conversation's messages from 0."""
    def role_at(place: Column) -> Column:
        return F.when(F.col("system") == (place % 2 == 1), "user").otherwise("assistant")

    def put_in(count: str, start: Column) -> Column:
        """Empty messages from ``start`` on."""
        places = F.when(F.col(count) > 0, F.sequence(start, start + F.col(count) - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(places, lambda p: F.struct(p.alias("place"), role_at(p).alias("role"), F.lit("").alias("text")))

    own = F.col("place") + F.col("before")
    kept = F.struct(own.alias("place"), F.when(F.col("edit") == REROLE, role_at(own)).otherwise(F.col("role")).alias("role"), F.col("text"))
    following = own + F.when(F.col("edit") == DELETE, 0).otherwise(1)
    itself = F.filter(F.array(kept), lambda _: F.col("edit") != DELETE)
    messages = F.concat(put_in("before", F.col("place")), itself, put_in("after", following))
    return ordered.join(_edits(plan), "number").select("conv_id", F.explode(messages).alias("m")).select("conv_id", "m.*")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: a hash of each repaired conversation's ``role:text`` lines.

    A conversation's lines are hashed in order as they pass, without being gathered.
    """
    schema = repaired.select("conv_id").schema.add("repaired_sha256", "string")

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if running is None or conv != current or place == 0:
                    if running is not None:
                        ids.append(current)
                        hashes.append(running.hexdigest())
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(hashes, pa.string())], names=schema.names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([running.hexdigest()])], names=schema.names)

    lines = repaired.select("conv_id", "place", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.mapInArrow(hash_lines, schema)
