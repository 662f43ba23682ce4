"""Quality rules from passages that a text repeats.

A suffix array over each text's words, with the common prefix of every pair
of neighbours, gives all repeated passages: the longest one that starts at a
word is the deeper of the two intervals its suffix lies in.  The union of
those spans is the repeated part of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocksight.llm.storage import batch_of, id_and_text

SYMBOLS = "#*$%&|<>"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean")
_ARROW = pa.schema([(n, pa.int64()) for n in (
    "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "longest_repeat")] + [("base_failed", pa.bool_()), ("kept", pa.bool_())])


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and the ranks after each doubling.

    ``ranks[k][i] == ranks[k][j]`` says that the ``2**k`` symbols from ``i``
    and from ``j`` are equal.  Only suffixes that still tie are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(symbols[order]) != 0]) if n else order
    sizes = np.diff(np.r_[first, n])
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, sizes)
    ranks, width = [rank.astype(np.int32)], 1
    tied = order[np.repeat(sizes, sizes) > 1]
    while len(tied):
        ahead = tied + width
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = (rank[tied] << 32) | following
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        new = np.r_[True, key[1:] != key[:-1]]
        old = np.r_[True, (key[1:] >> 32) != (key[:-1] >> 32)]
        at = np.arange(len(tied))
        start = np.maximum.accumulate(np.where(new, at, 0))
        rank[tied] += start - np.maximum.accumulate(np.where(old, at, 0))
        ranks.append(rank.astype(np.int32))
        tied = tied[np.repeat(np.diff(np.r_[np.flatnonzero(new), len(tied)]) > 1,
                              np.diff(np.r_[np.flatnonzero(new), len(tied)]))]
        width *= 2
    order[rank] = np.arange(n)
    return order, ranks


def repeat_lengths(symbols: np.ndarray, least: int) -> np.ndarray:
    """Per position, the longest repeated passage of ``least`` or more symbols there (else 0)."""
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    order, ranks = suffix_array(symbols)
    level = least.bit_length() - 1
    if n < 2 or level >= len(ranks):
        return longest
    a, b = order[:-1], order[1:]
    near = ranks[level][a] == ranks[level][b]
    a, b = a[near], b[near]
    common = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        same = inside & (ranks[k][np.minimum(x, n - 1)] == ranks[k][np.minimum(y, n - 1)])
        common += same.astype(np.int64) << k
    common[common < least] = 0
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _lines_seen_before(text: str) -> int:
    counts = Counter(text.split("\n"))
    return sum(n - 1 for line, n in counts.items() if n > 1 and line.strip(" \t\r\x0b\x0c"))


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = 8, min_words: int = 20, max_repeated: float = 0.3,
                     max_longest: int = 100, batch_words: int = 400_000) -> DataFrame:
    """One row per document with its repetition measures and the verdict ``kept``.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words inside passages of ``window`` or more words that the
    text holds at least twice, every occurrence included; ``longest_repeat``
    is the longest such passage in words.  A text fails the base rule when it
    has under ``min_words`` words or more than ``max_repeated`` of them
    repeat; it is kept when it passes and repeats no passage of more than
    ``max_longest`` words.  Null and empty texts have no words and fail.
    Repeated ids give one row each; other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        ids: list[np.ndarray] = []
        total = 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in ids])
            ends = np.cumsum(lengths)
            owner = np.repeat(np.arange(len(ids)), lengths)
            longest = repeat_lengths((owner << 32) | np.concatenate(ids), window)
            at = np.flatnonzero(longest)
            change = np.zeros(len(longest) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + longest[at], -1)
            covered = np.r_[0, np.cumsum(np.cumsum(change[:-1]) > 0)]
            repeated = covered[ends] - covered[ends - lengths]
            most = np.zeros(len(ids), np.int64)
            np.maximum.at(most, owner, longest)
            failed = (lengths < min_words) | (repeated > max_repeated * lengths + 1e-9)
            plain = list(zip(*held, strict=True))
            return batch_of(_ARROW, [plain[0], lengths, *plain[1:], repeated, most, failed,
                                     ~failed & (most <= max_longest)])

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = text.encode().split()
                known: dict[bytes, int] = {}
                ids.append(np.fromiter((known.setdefault(w, len(known)) for w in words),
                                       np.int64, len(words)))
                held.append((doc_id, len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
                             sum(map(text.count, SYMBOLS)), _lines_seen_before(text)))
                total += len(words)
                if total >= batch_words or len(held) >= 10_000:
                    yield flush()
                    held, ids, total = [], [], 0
        if held:
            yield flush()

    return id_and_text(docs, id_col, text_col).mapInArrow(measure, SCHEMA)
