"""Near-duplicate groups from SimHash fingerprints.

Fingerprints of near copies differ in few of their 64 bits.  Cut into one
block of bits more than the allowed distance, two linked fingerprints agree
on a whole block, so each fingerprint goes once per block to the partition of
that block's value.  There a binary trie is joined with itself: pairs of
nodes are descended together and dropped as soon as the bits above them
differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.components import connected_components
from stocksight.llm.storage import batch_of, id_and_text, stored

BITS = 64
_ARROW = pa.schema([("doc_id", pa.int64()), ("code", pa.int64())])
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles: each bit is what most shingle hashes have."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[min(shingle, len(words)) - 1:] - 1).tolist(),
                strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], 42) for a, b in spans]), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """``doc_id, code``: the fingerprint of every whole text as a signed long."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            made = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield batch_of(_ARROW, [batch.column(0), made.view(np.int64)])

    return id_and_text(docs, id_col, text_col).mapInArrow(codes, "doc_id long, code long")


def _link(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a[i]`` and ``b[i]``; labels name a group's smallest index."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _below(x: np.ndarray) -> np.ndarray:
    """All bits up to the highest one set."""
    for k in (1, 2, 4, 8, 16, 32):
        x = x | (x >> np.uint64(k))
    return x


def trie_groups(keys: np.ndarray, root_bits: int, distance: int,
                most_pairs: int = 1 << 20) -> np.ndarray:
    """Group label per key: keys that share ``root_bits`` leading bits and differ in at
    most ``distance`` others are linked.

    ``keys`` are sorted and distinct.  A trie node is a range of keys; a pair
    of nodes is dropped when the bits fixed on both sides differ too often,
    or when all its keys are in one group already, so a dense group of near
    copies is not expanded into all its pairs.
    """
    n = len(keys)
    label = np.arange(n)
    top = keys >> np.uint64(BITS - root_bits)
    first = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if n else label
    last = np.r_[first[1:], n] if n else label
    stack = [np.stack([first, last, first, last])[:, last - first > 1]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > most_pairs:
            half = pairs.shape[1] // 2
            stack += [pairs[:, half:], pairs[:, :half]]
            continue
        changes = np.cumsum(np.r_[0, label[1:] != label[:-1]])
        alo, ahi, blo, bhi = pairs
        grouped = ((changes[ahi - 1] == changes[alo]) & (changes[bhi - 1] == changes[blo])
                   & (label[alo] == label[blo]))
        alo, ahi, blo, bhi = pairs[:, ~grouped]
        if not len(alo):
            continue
        open_a, open_b = _below(keys[alo] ^ keys[ahi - 1]), _below(keys[blo] ^ keys[bhi - 1])
        near = np.bitwise_count((keys[alo] ^ keys[blo]) & ~(open_a | open_b)) <= distance
        leaf = (open_a | open_b) == 0
        _link(label, alo[near & leaf], blo[near & leaf])
        go = near & ~leaf
        alo, ahi, blo, bhi, open_a, open_b = (x[go] for x in (alo, ahi, blo, bhi, open_a, open_b))
        swap = open_b > open_a
        alo, blo = np.where(swap, blo, alo), np.where(swap, alo, blo)
        ahi, bhi = np.where(swap, bhi, ahi), np.where(swap, ahi, bhi)
        wide = np.maximum(open_a, open_b)
        middle = np.searchsorted(keys, (keys[alo] & ~wide) | (wide ^ (wide >> np.uint64(1))))
        same = alo == blo
        same &= ahi == bhi
        rest = ~same
        low, high = (alo[same], middle[same]), (middle[same], ahi[same])
        down = np.concatenate([
            np.stack([*low, *low]), np.stack([*high, *high]), np.stack([*low, *high]),
            np.stack([alo[rest], middle[rest], blo[rest], bhi[rest]]),
            np.stack([middle[rest], ahi[rest], blo[rest], bhi[rest]])], axis=1)
        alone = (down[0] == down[2]) & (down[1] - down[0] == 1) & (down[3] - down[2] == 1)
        if down.shape[1]:
            stack.append(down[:, ~alone])
    return label


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked when their fingerprints differ in ``distance`` or
    fewer bits; a component is all that links reach, named by its smallest
    id (null if none of them has one).  Null, empty and blank texts have
    fingerprint zero and link like any other.  Equal fingerprints are joined
    once, however many copies there are.
    """
    codes = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = codes.groupBy("code").agg(F.min("doc_id").alias("least"))
    width = BITS // (distance + 1)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(c.to_numpy(zero_copy_only=False) for c in b.columns) for b in batches]
        if not parts:
            return
        turns, codes = (np.concatenate(x) for x in zip(*parts, strict=True))
        for turn in np.unique(turns):
            mine = turns == turn
            node = codes[mine]
            key = node.view(np.uint64)
            shift = np.uint64(turn * width)
            if turn:
                key = (key << shift) | (key >> (np.uint64(BITS) - shift))
            by = np.argsort(key)
            label = trie_groups(key[by], width, distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield batch_of(_EDGES, [node[by][linked], node[by][label[linked]]])

    turned = distinct.select(F.explode(F.array(*map(F.lit, range(distance + 1)))).alias("turn"),
                             "code")
    block = F.expr(f"shiftrightunsigned(shiftleft(code, turn * {width}), {BITS - width})")
    edges = turned.repartition("turn", block).mapInArrow(join, "a long, b long")
    groups = connected_components(edges)
    of_code = stored(distinct.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "least", F.coalesce("component", "code").alias("component")), "groups")
    names = of_code.groupBy("component").agg(F.min("least").alias("component_id"))
    return codes.join(of_code.join(names, "component").select("code", "component_id"), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
