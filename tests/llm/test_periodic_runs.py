"""Runs of repeated patterns against a search over every period, on texts made up here."""

from __future__ import annotations

import random

from stocksight.llm.periodic_runs import periodic_runs
from stocksight.llm.queries import run_digests


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, found by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def texts() -> list[str]:
    rnd = random.Random(11)
    made = []
    for _ in range(300):
        words: list[int] = []
        for _ in range(rnd.randint(0, 8)):
            pattern = [rnd.randint(0, 3) for _ in range(rnd.choice((1, 2, 3, 4, 5, 8, 9, 17, 31)))]
            if rnd.random() < 0.3:
                pattern = (pattern[:2] * 9)[:len(pattern)] + [7]
            words += (pattern * 6)[:rnd.randint(1, 6 * len(pattern))]
        made.append(rnd.choice((" ", "\n", " \t ")).join(map(str, words)))
    return made


def test_runs_equal_a_search_over_all_periods(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for row in periodic_runs(docs, batch_words=2_000).collect():
        words = rows[row.doc_id][1].split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        assert row.n_words == len(words)


def test_strongest_run_and_odd_rows(spark):
    rows = [(1, "x " + "a b " * 3 + "a b " + "c " * 8 + "d", "n"), (1, "x", "n"), (None, None, None), (2, "", ""),
            (3, "la " * 200_000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_runs): r for r in run_digests(docs).collect()}
    assert len(found) == len(rows)
    best = found[1, 2]
    assert (best.start, best.length, best.period, best.exponent_milli) == (9, 8, 1, 8000)
    assert found[3, 1].length == 200_000
    assert found[None, 0].start is None and found[None, 0].runs_sha256 == found[2, 0].collapsed_sha256
    assert run_digests(docs.limit(0)).count() == 0
