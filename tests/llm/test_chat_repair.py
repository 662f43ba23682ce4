"""Repairs of conversations against a search through all edits, on chats made up here."""

from __future__ import annotations

import hashlib
import random
import re

from stocksight.llm import chat_repair
from stocksight.llm.chat_repair import repair_conversations, repaired, repaired_turns


def all_repairs(turns, most: int):
    """Every (cost, audit, lines) that costs ``most`` or less and gives a well-formed conversation."""
    def go(at, cost, audit, lines):
        if cost > most:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
            yield cost, audit, lines
        for role in ("user:", "assistant:"):
            yield from go(at, cost + 3, audit + "I", [*lines, role])
        if at < len(turns):
            fault, role, text = turns[at]
            yield from go(at + 1, cost + 4, audit + "D", lines)
            if fault not in (1, 2):
                extra = 3 if fault == 3 else 0
                yield from go(at + 1, cost + extra, audit + "K", [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    yield from go(at + 1, cost + extra + 3, audit + "R", [*lines, f"{new}:{text}"])
    return go(0, 0, "", [])


def made_up(rnd, length):
    return [(rnd.choice((0, 0, 0, 1, 2, 3)), rnd.choice(("user", "assistant", "system", "tool", "")), f"text {i}")
            for i in range(length)]


def test_repair_is_the_cheapest_of_all(monkeypatch):
    rnd = random.Random(12)
    for case in range(150):
        monkeypatch.setattr(chat_repair, "PIECE", rnd.choice((1, 2, 512)))
        turns = made_up(rnd, case % 5)
        cost, audit, digest = repaired(iter(turns))
        best = min(all_repairs(turns, cost))
        assert (cost, audit) == best[:2]
        assert digest == hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


def test_pieces_do_not_change_long_repairs(monkeypatch):
    turns = made_up(random.Random(1), 3_000)
    whole = repaired(iter(turns))
    monkeypatch.setattr(chat_repair, "PIECE", 7)
    assert repaired(iter(turns)) == whole


def test_odd_conversations(spark):
    rows = [(1, 0, "user", "Hello?"), (1, 3, "assistant", "Yes. \n"), (1, 3, "assistant", "Yes. \n"),
            (2, None, None, None), (2, None, "system", " "), (None, 5, "assistant", "cut off"),
            (3, 0, "system", "Be kind."), (3, 1, "assistant", "Hi!")]
    chats = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, cost string")
    repairs = repair_conversations(chats)
    found = {r.conv_id: tuple(r)[1:-1] for r in repairs.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 0, 1, 0, 1, 4, "KKD"), 2: (0, 2, 0, 0, 1, 8, "DD"),
                     None: (0, 0, 0, 1, 0, 4, "D"), 3: (0, 0, 0, 0, 1, 3, "KIK")}
    turns = [tuple(r) for r in repaired_turns(chats, repairs).orderBy("conv_id", "place").collect()]
    assert turns == [(1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes. \n"),
                     (3, 1, "system", "Be kind."), (3, 2, "user", ""), (3, 3, "assistant", "Hi!")]
    assert repair_conversations(chats.limit(0)).count() == 0
