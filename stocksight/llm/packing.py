"""Documents packed into token sequences of a fixed length.

Only lengths decide how documents fit, and there are at most ``capacity`` of
them.  So the packing is planned on the histogram of lengths, as a short list
of sequence patterns with their number of uses, and every document then finds
its place from its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocksight.llm.storage import batch_of, id_and_text, stored

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids_crc32", pa.int64())])
_PLACED = _PIECES.append(pa.field("sequence_id", pa.int64())).append(pa.field("offset", pa.int64()))


class TokenIds(dict):
    """Token ids of a text as little-endian unsigned 32-bit numbers.

    Where single blanks or line breaks separate the words of a text, each
    word with the blank before it is encoded on its own, so a repeated word
    is looked up.  Other texts are encoded whole.
    """

    def __init__(self, folder: str, most_words: int = 300_000):
        super().__init__()
        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.most_words = most_words

    def encode(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # white space that goes on for longer than its pattern matcher can
            ids = self.patient.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    @cached_property
    def patient(self) -> Tokenizer:
        """The same tokenizer in a slower form that takes any text."""
        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        self[word] = ids = self.encode(word if word[:1] == "\n" else " " + word)
        return ids

    def of(self, text: str) -> bytes:
        if END_OF_TEXT in text or " ".join(text.split()) != text.replace("\n", " "):
            return self.encode(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity``: a longer document is cut, its first piece short."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = TokenIds(tokenizer_dir)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = token_ids.of(text) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            if rows:
                yield batch_of(_PIECES, list(zip(*rows, strict=True)))

    return id_and_text(docs, id_col, text_col).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass
class Plan:
    """Places by length: from rank ``rank`` on, items go to ``sequence``, ``sequence + 1``, ..."""
    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def best_two_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for ``counts`` documents of each length.

    A sequence is filled greedily, always with the longest document that
    fits.  Then its shortest document gives way to the two unpacked ones that
    fill the widened gap best, if they fill more of it.  The pattern found is
    used as often as its lengths last.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    placed = np.zeros(capacity + 1, np.int64)
    rows: list[tuple[int, int, int, int]] = []
    sequences = 0

    def fitting() -> np.ndarray:
        """The longest length that is left for every gap (0: none)."""
        return np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))

    while left.any():
        pattern, gap = [], capacity
        while (take := int(fitting()[gap])):
            pattern.append(take)
            left[take] -= 1
            gap -= take
        shortest = pattern[-1]
        room = gap + shortest
        longer = np.flatnonzero(left[:room] > 0)
        if len(longer):
            other = fitting()[room - longer]
            other = np.where((other == longer) & (left[longer] < 2), 0, other)
            total = np.where(other > 0, longer + other, 0)
            best = int(np.argmax(total))
            if total[best] > shortest:
                pattern[-1:] = [int(longer[best]), int(other[best])]
                left[shortest] += 1
                np.subtract.at(left, pattern[-2:], 1)
        lengths, uses = np.unique(pattern, return_counts=True)
        left[lengths] += uses
        times = int((left[lengths] // uses).min())
        left[lengths] -= uses * times
        offset = 0
        for length in pattern:
            rows.append((length, int(placed[length]), sequences, offset))
            placed[length] += times
            offset += length
        sequences += times
    rows.sort()
    return Plan(*np.array(rows, np.int64).reshape(-1, 4).T, sequences)


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token pieces with their sequence and place in it.

    A document is its token ids and a closing id 0; a null text is empty and
    only has the closing id.  Pieces fill each sequence from offset 0 without
    gaps.  Repeated ids are packed as separate documents.  No rows give none.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizer_dir, id_col, text_col), "pieces")
    # Ranks within a length: counted per group of ids, so a frequent length is
    # numbered by many tasks.
    group = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, pieces.count() // 500_000)))
    pieces = pieces.withColumn("part", group)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    by_length = Window.partitionBy("length").orderBy("part")
    before = sizes.select("length", "part", (F.sum("n").over(by_length) - F.col("n")).alias("before"))
    counts = {r.length: r.n for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # <= capacity rows
    plan = best_two_fit(counts, capacity)
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(
        "doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("rank", rank - 1).join(before, ["length", "part"]).select(
        *_PIECES.names, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.array(list(zip(plan.length, plan.rank)), dtype="i8,i8")
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            wanted = np.empty(len(length), dtype="i8,i8")
            wanted["f0"], wanted["f1"] = length, rank
            slot = np.searchsorted(keys, wanted, side="right") - 1
            yield batch_of(_PLACED, [*batch.columns[:5], plan.sequence[slot] + rank - plan.rank[slot],
                                     plan.offset[slot]])

    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")
