"""Cheapest repair of conversations whose turns are missing, empty, repeated or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn is kept, given another role or deleted,
and empty turns may be inserted.  Repairs are deductions: an item says that the
first i turns can be brought into one of four states, and each edit derives an
item from another one.  An agenda pops the lightest item first and stops at the
first complete repair.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.llm.storage import batch_of
from stocksight.session import ship_package

SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")
_ARROW = pa.schema([(n, pa.int64()) for n in (
    "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
REROLE, DELETE, INSERT, OPEN_END = 3, 4, 3, 3
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
        (USER, "a"): ASSISTANT}
COMPLETE = (EMPTY, ASSISTANT)
LEGAL = ("su", "ua", "au")
# Turns that one search covers; longer conversations are searched piece by piece.
PIECE = 512


def lightest(turns: list[tuple], seeds: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple]:
    """Lightest ``(cost, audit, seed)`` for the states reachable after all ``turns``.

    ``turns`` are ``(fault, role, text)``; ``seeds`` say at which cost and audit
    each state is reached before them.  With ``last`` the search ends at the
    first complete repair.  Items are ordered by cost, turns covered and audit.
    Every edit raises that weight and keeps the order of what it is applied to,
    as two repairs of the same turns at one cost never begin with each other,
    so a popped item is final.
    """
    agenda: list[tuple] = []
    for state, (cost, audit) in seeds.items():
        heappush(agenda, (cost, 0, audit, state, state))
    final, found = set(), {}
    while agenda:
        cost, at, audit, state, seed = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(turns):
            found[state] = cost, audit, seed
            if last and state in COMPLETE:
                return {state: found[state]}
        given = NEXT[state, "a" if state == USER else "u"]
        heappush(agenda, (cost + INSERT, at, audit + "I", given, seed))
        if at < len(turns):
            fault, role, _ = turns[at]
            heappush(agenda, (cost + DELETE, at + 1, audit + "D", state, seed))
            if fault not in (BLANK, DUPLICATE):
                extra = OPEN_END if fault == TRUNCATED else 0
                heappush(agenda, (cost + extra + REROLE, at + 1, audit + "R", given, seed))
                if (state, role[:1]) in NEXT:
                    heappush(agenda, (cost + extra, at + 1, audit + "K", NEXT[state, role[:1]], seed))
    return found


def _written(turns: list[tuple], edits: str, state: int, digest) -> None:
    """Add to ``digest`` the turns that ``edits`` make of ``turns``, from ``state`` on."""
    rows = iter(turns)
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == USER else "user"
        digest.update(f"{'' if state == EMPTY else chr(10)}{role}:{text}".encode())
        state = NEXT[state, role[:1]]


def repaired(turns: Iterator[tuple]) -> tuple[int, str, str]:
    """Cost, audit and SHA-256 of the cheapest repair; holds one piece of the turns at a time."""
    paths = {EMPTY: (0, "", hashlib.sha256())}
    settled: list[str] = []
    following = next(turns, None)
    while True:
        piece = []
        while following is not None and len(piece) < PIECE:
            piece.append(following)
            following = next(turns, None)
        found = lightest(piece, {s: (c, a) for s, (c, a, _) in paths.items()}, following is None)
        ahead = {}
        for state, (cost, audit, seed) in found.items():
            _, before, digest = paths[seed]
            digest = digest.copy()
            _written(piece, audit[len(before):], seed, digest)
            ahead[state] = cost, audit, digest
        if following is None:
            (cost, audit, digest), = ahead.values()
            return cost, "".join(settled) + audit, digest.hexdigest()
        # What all paths have in common is decided.
        common = os.path.commonprefix([a for _, a, _ in ahead.values()])
        settled.append(common)
        paths = {s: (c, a[len(common):], d) for s, (c, a, d) in ahead.items()}


def repair_conversations(chats: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``chats`` has ``conv_id, turn, role, text``; other columns are ignored and
    nulls in ``role`` and ``text`` count as empty.  Turns are taken by ``turn``
    (nulls first), then role and text.  A turn's first fault counts: no text
    (``blank``), role and text seen before (``duplicate``), or an end without
    full stop, question or exclamation mark (``truncated``).  ``gaps`` are turn
    numbers missing in between, ``illegal`` neighbours whose roles may not
    follow each other.  Blank and repeated turns must go.  ``audit`` has one
    letter per edit: Keep, Rerole, Delete, Insert; of equally cheap repairs the
    alphabetically first is taken.  No rows give no rows.

    A conversation's text is hashed in order, so one task reads it, sorted on
    disk if need be; in memory are only one piece of it and its audit.
    """
    ship_package(chats.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    # One shuffle: rows dealt by conversation are also together by role and text.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = (chats.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         role.alias("role"), text.alias("text"))
            .repartition("conv_id")
            .withColumn("fault", F.when(end == "", BLANK).when(seen > 1, DUPLICATE).when(
                ~end.isin(".", "?", "!"), TRUNCATED).otherwise(0))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns),
                                                         strict=True))
        done: list[tuple] = []
        for conv_id, own in groupby(turns, key=lambda r: r[0]):
            faults, numbers, illegal = [0] * 4, [None, None, 0], 0

            def counted() -> Iterator[tuple]:
                nonlocal illegal
                before = None
                for _, turn, role, text, fault in own:
                    faults[fault] += 1
                    if turn is not None and turn != numbers[1]:
                        numbers[:] = (turn if numbers[0] is None else numbers[0]), turn, numbers[2] + 1
                    illegal += before is not None and before + role[:1] not in LEGAL
                    before = role[:1]
                    yield fault, role, text

            cost, audit, digest = repaired(counted())
            first, final, distinct = numbers
            gaps = 0 if first is None else final - first + 1 - distinct
            done.append((conv_id, gaps, *faults[1:], illegal, cost, audit, digest))
            if len(done) >= 10_000:
                yield batch_of(_ARROW, list(zip(*done, strict=True)))
                done = []
        if done:
            yield batch_of(_ARROW, list(zip(*done, strict=True)))

    return rows.mapInArrow(repair, SCHEMA)


def repaired_turns(chats: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after their repair: ``conv_id, place, role, text``, places from 1.

    ``repairs`` are the rows that :func:`repair_conversations` gives for ``chats``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    given = chats.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.row_number().over(by_turn).alias("source"), "role", "text")
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit != ''")
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    edits = edits.select("conv_id", "edit", F.sum((F.col("edit") != "I").cast("int")).over(so_far).alias("source"),
                         F.sum((F.col("edit") != "D").cast("int")).over(so_far).alias("place")).where("edit != 'D'")
    source = F.when(F.col("edit") != "I", F.col("source"))
    rows = edits.withColumn("source", source).alias("e").join(
        given.alias("g"), F.col("e.conv_id").eqNullSafe(F.col("g.conv_id")) & (F.col("e.source") == F.col("g.source")),
        "left").select("e.conv_id", "place", "edit", "role", F.coalesce("text", F.lit("")).alias("text"))
    # After an opening system turn, users speak at even places instead of odd ones.
    opening = F.max((F.col("place") == 1) & (F.col("edit") == "K") & F.startswith("role", F.lit("s"))).over(
        Window.partitionBy("conv_id"))
    users = (F.col("place") + opening.cast("int")) % 2 == 1
    return rows.select("conv_id", "place", F.when(F.col("edit") == "K", F.col("role")).when(
        users, "user").otherwise("assistant").alias("role"), "text")
