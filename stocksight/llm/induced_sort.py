"""Suffix arrays by induced sorting, with queues that spill to disk.

Suffixes are of two kinds: larger or smaller than the one that follows.  The
order of the few suffixes where a smaller kind follows a larger one induces
all others: taking suffixes in order, the suffix one place before each joins
the queue of its first character, already in its final order.  One queue per
character is thus the whole priority queue.  Queues hold 8 bytes per suffix
and go to a temporary file once they exceed the memory given; the text alone
stays in memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable

import numpy as np

from stocksight.llm.repetition import suffix_array

END = 0  # closes each string of the text; all other symbols are larger


class SuffixQueues:
    """First-in, first-out queues of suffix numbers by first character."""

    def __init__(self, symbols: int, memory: int):
        self.queues: list[list] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None

    def put(self, symbols: np.ndarray, suffixes: np.ndarray) -> None:
        """Add suffixes in order, each to the queue of its symbol."""
        if not len(suffixes):
            return
        order = np.argsort(symbols, kind="stable")
        symbols, suffixes = symbols[order], suffixes[order]
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        for symbol, part in zip(symbols[np.r_[0, cuts]].tolist(), np.split(suffixes, cuts),
                                strict=True):
            self.queues[symbol].append(part)
        self.held += suffixes.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for queue in self.queues:
            for i, part in enumerate(queue):
                if isinstance(part, np.ndarray):
                    queue[i] = (self.file.tell(), len(part))
                    self.file.write(part.tobytes())
        self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        """All suffixes of one queue, which is empty afterwards."""
        parts = []
        for part in self.queues[symbol]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(8 * part[1]), np.int64)
            else:
                self.held -= part.nbytes
            parts.append(part)
        self.queues[symbol] = []
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, symbols: int,
            memory: int) -> Iterable[np.ndarray]:
    """Suffixes in descending order, in parts, from the ordered ``seeds``."""
    start, larger, done = (SuffixQueues(symbols, memory) for _ in range(3))
    start.put(text[seeds], seeds)
    for symbol in range(symbols):
        turn = larger.take(symbol)
        while len(turn):
            done.put(np.full(len(turn), symbol), turn)
            before = turn[turn > 0] - 1
            before = before[~smaller[before]]
            first = text[before]
            larger.put(first[first != symbol], before[first != symbol])
            turn = before[first == symbol]
        turn = start.take(symbol)
        before = turn[turn > 0] - 1
        larger.put(text[before], before)
    lower = SuffixQueues(symbols, memory)
    for symbol in range(symbols - 1, END, -1):
        turn = lower.take(symbol)
        while len(turn):
            yield turn
            before = turn[turn > 0] - 1
            before = before[smaller[before]]
            first = text[before]
            lower.put(first[first != symbol], before[first != symbol])
            turn = before[first == symbol]
        turn = done.take(symbol)[::-1]
        yield turn
        before = turn[turn > 0] - 1
        before = before[smaller[before]]
        lower.put(text[before], before)


def sorted_suffixes(text: np.ndarray, symbols: int = 257,
                    memory: int = 64 << 20) -> Iterable[np.ndarray]:
    """All suffixes of a text of ``END``-closed strings, largest first, in parts.

    Suffixes are compared up to the end of their string; the ends themselves
    are left out.
    """
    n = len(text)
    if not n:
        return
    changes = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    rising = np.r_[text[changes[:-1]] < text[changes[:-1] + 1], True]
    smaller = np.repeat(rising, np.diff(np.r_[-1, changes]))
    seeds = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]])

    # Order the pieces between seeds, and name equal ones alike.
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    ends = seeds[text[seeds] == END]
    order = np.concatenate([part[is_seed[part]] for part in _induce(
        text, smaller, seeds, symbols, memory)] or [seeds[:0]])[::-1]
    place = np.searchsorted(seeds, order)
    length = np.r_[np.diff(seeds), 1][place] + 1
    same = length[1:] == length[:-1]
    at, step = np.flatnonzero(same), 0
    while len(at):
        a, b = order[at] + step, order[at + 1] + step
        equal = text[a] == text[b]
        same[at[~equal]] = False
        step += 1
        at = at[equal & (step < length[at])]
    name = np.empty(len(seeds), np.int64)
    name[np.searchsorted(seeds, ends)] = np.arange(len(ends))
    name[place] = len(ends) + np.cumsum(np.r_[True, ~same])[:len(place)]
    # Their sequence is a shorter text of the same kind; its suffixes order the seeds.
    seeds = seeds[suffix_array(name)[0]]
    yield from _induce(text, smaller, seeds, symbols, memory)
