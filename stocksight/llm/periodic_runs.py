"""Runs: stretches of words that repeat one pattern over and over.

Positions of a text are picked at scales of 4, 8, 16 ... words by the hashes of
the words that follow, so equal surroundings always pick equal positions.  Two
neighbouring picks with equal surroundings are one period apart if they lie in
a run, which proposes that period; comparing the words themselves then gives
the run's ends.  Surroundings that repeat within a quarter of the scale offer no
stable pick.  They belong to runs of smaller periods, which are known by then:
those below 4 words from comparing the text with itself, the others from
smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocksight.llm.storage import id_and_text

SCHEMA = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "collapsed string")
_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", _RUNS),
                    ("collapsed", pa.string())])
# A run holds its pattern this many times or more, and this many words.
POWER, SHORTEST = 4, 6
_LAST = np.uint64(2**64 - 1)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of windows from those of their halves (the constants are odd 64-bit numbers)."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _picked(hashes: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose window, or the one ``scale`` later, has the least hash of all between them."""
    value = np.where(periodic, _LAST, hashes)
    ahead = np.roll(value, -scale)
    least, width = value, 1
    while width < scale:
        least = np.minimum(least, np.roll(least, -width))
        width *= 2
    least = np.minimum(least, ahead)
    return np.flatnonzero(((least == value) | (least == ahead)) & (least != _LAST))


def _stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` whose words recur after ``period``."""
    start, end, step = at, at, 64
    while end < (stop := min(end + step, len(words) - period)):
        differs = words[end:stop] != words[end + period:stop + period]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = stop, 2 * step
    step = 64
    while start > (stop := max(start - step, 0)):
        differs = words[stop:start] != words[stop + period:start + period]
        if differs.any():
            start -= int(differs[::-1].argmax())
            break
        start, step = stop, 2 * step
    return start, end + period


def find_runs(words: np.ndarray, sizes: np.ndarray) -> dict[tuple[int, int], int]:
    """``{(start, end): period}`` of all runs in texts laid end to end.

    ``words`` are numbers that no two texts share, ``sizes`` the texts' lengths.
    """
    runs: dict[tuple[int, int], int] = {}

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(SHORTEST, POWER * period):
            runs[start, end] = min(period, runs.get((start, end), period))

    for period in range(1, min(POWER, len(words))):
        same = np.r_[False, words[:-period] == words[period:], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        long = edges[1::2] - edges[::2] >= max(SHORTEST, POWER * period) - period
        for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist(), strict=True):
            add(start, end + period, period)

    scale, place, hashes = 1, np.arange(len(words)), words.astype(np.uint64)
    while sizes.max(initial=0) >= POWER * scale:
        # Runs of this scale need texts of so many words; shorter ones are left behind.
        stay = np.repeat(sizes >= POWER * scale, sizes)
        sizes = sizes[sizes >= POWER * scale]
        words, place, hashes = words[stay], place[stay], hashes[stay]
        wider = _joined(hashes, np.roll(hashes, -scale))
        if scale >= POWER:
            change = np.zeros(len(words) + 1, np.int64)
            known = [(s, e - scale + 1) for (s, e), p in runs.items()
                     if p * POWER <= scale <= e - s]
            if known:
                np.add.at(change, np.searchsorted(place, [s for s, _ in known]), 1)
                np.add.at(change, np.searchsorted(place, [e for _, e in known]), -1)
            at = _picked(hashes, np.cumsum(change[:-1]) > 0, scale)
            by = np.argsort(wider[at], kind="stable")
            at, context = at[by], wider[at[by]]
            gap = np.diff(at)
            near = (context[1:] == context[:-1]) & (gap >= scale) & (gap < 2 * scale)
            done: dict[int, int] = {}
            for start, period in sorted(zip(at[:-1][near].tolist(), gap[near].tolist(), strict=True)):
                if start >= done.get(period, 0):
                    first, end = _stretch(words, start, period)
                    done[period] = end - period
                    add(int(place[first]), int(place[first]) + end - first, period)
        hashes, scale = wider, 2 * scale
    return runs


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  batch_words: int = 400_000) -> DataFrame:
    """One row per document with its runs and its text without their repetitions.

    Words are what ASCII white space separates.  A run is a stretch of words
    with smallest period q that holds at least 4 q and 6 words and cannot grow
    at either end; ``runs`` lists them by start, then period.  ``collapsed``
    joins by one space the words that no run holds after its first q words.
    Null and empty texts have no words and no runs.  Repeated ids give one row
    each; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        numbers: list[np.ndarray] = []
        total = 0

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(x) for x in numbers])
            ends = np.cumsum(sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found: dict[int, list] = {}
            for (start, end), period in find_runs((owner << 32) | np.concatenate(numbers), sizes).items():
                doc = int(owner[start])
                found.setdefault(doc, []).append((start - int(ends[doc] - sizes[doc]), end - start, period))
            rows = []
            for doc, (doc_id, text) in enumerate(held):
                words, runs = text.split(), sorted(found.get(doc, []), key=lambda r: (r[0], r[2]))
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                rows.append((doc_id, int(sizes[doc]), [dict(zip(("start", "length", "period"), r, strict=True))
                                                       for r in runs], b" ".join(words).decode()))
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW,
                                                                        strict=True)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.encode()
                known: dict[bytes, int] = {}
                words = [known.setdefault(w, len(known)) for w in text.split()]
                numbers.append(np.array(words, np.int64))
                held.append((doc_id, text))
                total += len(words)
                if total >= batch_words or len(held) >= 10_000:
                    yield flush()
                    held, numbers, total = [], [], 0
        if held:
            yield flush()

    return id_and_text(docs, id_col, text_col).mapInArrow(scan, SCHEMA)
