"""Corpus-trained byte prediction: prediction by partial matching (PPM).

The model is a trie of byte contexts.  A byte seen in the longest context
has its share there; the escape share goes to the next shorter context,
where bytes seen in the longer one are excluded.  The trie grows with the
corpus, so it is never held whole: blocks of documents send the contexts
they contain to the partitions that own them and get their code lengths back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksight.llm.fingerprints import LOWER
from stocksight.llm.storage import batch_of, documents_of, id_and_text, in_blocks, stored

ORDER = 5               # bytes of context, 7 at most
SYMBOLS = 252           # bytes but for tab, vertical tab, form feed and return, which part words
END = b"\n"             # closes a text, and stands before its start
SLICE_BYTES = 2 << 20
_TERMS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()),
                    ("counts", pa.binary())])
_VALUES = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("found", pa.binary()),
                     ("tokens", pa.int64()), ("distinct", pa.int64())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("learned", pa.bool_()), ("n_tokens", pa.int64()),
                     ("n_known", pa.int64()), ("count_log", pa.float64()), ("score", pa.float64())])


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys >> np.uint64(33)


def _slices(packed: bytes) -> Iterator[tuple[list, list, list]]:
    """Ids, learn flags and word lists of a block's documents, a few MB at a time."""
    ids, learn, words, size = [], [], [], 0
    for doc_id, text, flag in documents_of(packed):
        ids.append(doc_id)
        learn.append(bool(flag))
        words.append(text.translate(LOWER).split())
        size += len(text)
        if size >= SLICE_BYTES:
            yield ids, learn, words
            ids, learn, words, size = [], [], [], 0
    if ids:
        yield ids, learn, words


def _contexts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict with its context as one number, and where each text starts."""
    lines = [b" ".join(w) + END for w in texts]
    stream = np.frombuffer(b"".join(END * ORDER + line for line in lines), np.uint8)
    grams = np.zeros(len(stream) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        grams = (grams << np.uint64(8)) | stream[k:len(stream) - ORDER + k]
    sizes = np.array([len(x) for x in lines])
    starts = np.cumsum(sizes) - sizes
    # Before each text but the first lie places that only predict its opening line ends.
    keep = np.ones(len(grams), bool)
    gaps = (starts + np.arange(len(lines)) * ORDER)[1:] - ORDER
    keep[(gaps[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[keep], starts


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


def _distinct(keys: np.ndarray, learned: bool) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.r_[first, len(keys)]) * int(learned)


class _Words(dict):
    """Numbers of words in the order they were first looked up; the end of a text, an empty word, has 0."""

    def __init__(self) -> None:
        super().__init__({b"": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        """Word numbers of texts one after the other, each closed by an end."""
        parts = chain.from_iterable(zip(texts, repeat((b"",))))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64,
                           sum(map(len, texts)) + len(texts))

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))


class _Table:
    """Values by key, found for many keys at once; every key asked for must be there."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, (3 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max)
        self.values = np.zeros(1 << bits)
        free, place, wanted = self.keys[0], self._first(keys), np.arange(len(keys))
        while len(wanted):
            empty = self.keys[place] == free
            self.keys[place[empty]] = keys[wanted[empty]]
            stays = self.keys[place] == keys[wanted]       # of several keys, one got the place
            self.values[place[stays]] = values[wanted[stays]]
            place, wanted = (place[~stays] + 1) & self.last, wanted[~stays]

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        place = self._first(keys)
        wrong = np.flatnonzero(self.keys[place] != keys)
        while len(wrong):
            place[wrong] = (place[wrong] + 1) & self.last
            wrong = wrong[self.keys[place[wrong]] != keys[wrong]]
        return self.values[place]


class _Block:
    """The distinct contexts and words of a block, by the partition that owns them."""

    def __init__(self, packed: bytes, parts: int):
        words = _Words()
        grams: list[tuple] = []
        counts = np.zeros(1 << 16, np.int64)
        for _, learn, texts in _slices(packed):
            for flag in (True, False):
                mine = [t for t, x in zip(texts, learn, strict=True) if x == flag]
                if not mine:
                    continue
                grams.append(_distinct(_contexts(mine)[0], flag))
                numbers = words.of(mine)
                if flag:
                    seen = np.bincount(numbers)
                    if len(seen) > len(counts):
                        counts = np.r_[counts, np.zeros(len(seen), np.int64)]
                    counts[:len(seen)] += seen
            if len(grams) >= 16:
                grams = [_counted(*map(np.concatenate, zip(*grams, strict=True)))]
        self.grams, self.gram_counts = _counted(*map(np.concatenate, zip(*grams, strict=True)))
        hashes = words.hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.word_counts = np.r_[counts, np.zeros(max(0, len(hashes) - len(counts)), np.int64)][order]
        self.gram_part = (_mixed((self.grams >> np.uint64(8)) & np.uint64(0xFFFF))
                          % np.uint64(parts)).astype(np.int32)
        self.word_part = (self.hashes % np.uint64(parts)).astype(np.int32) + parts

    def rows(self, block: int) -> Iterator[tuple]:
        for part, keys, counts in ((self.gram_part, self.grams, self.gram_counts),
                                   (self.word_part, self.hashes, self.word_counts)):
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0])
            for mine in np.split(order, cuts[1:]):
                yield (int(part[mine[0]]), block, np.diff(keys[mine], prepend=np.uint64(0)).tobytes(),
                       counts[mine].astype(np.uint32).tobytes())


def escape_blend(keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities in one context length, from those of the next shorter.

    ``keys`` are contexts followed by a byte, sorted.  With n observations of
    d different bytes in a context, a seen byte has count / (n + d) and the
    escape d / (n + d) is shared among the others as in the shorter context.
    """
    context = keys >> np.uint64(8)
    first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    spread = lambda x: np.repeat(np.add.reduceat(x, first), size)
    n, d = spread(counts), spread((counts > 0).astype(np.int64))
    left = 1 - spread(np.where(counts > 0, shorter, 0.0))
    none_left = left < 1e-9
    total = np.maximum(n + np.where(none_left, 0, d), 1)
    escaped = np.where(none_left, 0, d) / total * shorter / np.where(none_left, 1, left)
    return np.where(n == 0, shorter, np.where(counts > 0, counts / total, escaped))


def short_contexts(pairs: np.ndarray) -> np.ndarray:
    """Probability of each byte after each single byte, from the 65,536 pair counts."""
    single = pairs.reshape(256, 256).sum(axis=0)
    keys = np.arange(256, dtype=np.uint64)
    alone = escape_blend(keys, single, np.full(256, 1 / SYMBOLS))
    return escape_blend(np.arange(1 << 16, dtype=np.uint64), pairs, np.tile(alone, 256))


def trie_probabilities(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of each longest context's byte; the keys share whole two-byte contexts."""
    shorter_keys, found = np.arange(1 << 16, dtype=np.uint64), pairs
    for order in range(2, ORDER + 1):
        level, seen = _counted(keys & np.uint64((1 << 8 * (order + 1)) - 1), counts)
        below = np.searchsorted(shorter_keys, level & np.uint64((1 << 8 * order) - 1))
        found = escape_blend(level, seen, found[below])
        shorter_keys = level
    return found


def byte_model_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from the rows where ``learn`` is true.

    A text is its words (runs of anything but ASCII white space, A-Z in lower
    case) with one blank between them and one end; a null text is the end
    alone.  Returns ``doc_id``, ``learned``, ``n_tokens`` (words and the end),
    ``n_known`` (those among the learnt ones), ``train_tokens``, ``score``
    (log10 probability by the byte model) and ``base_score`` (the same by
    single words, half a count added to each).  Repeated ids are scored one by
    one.
    """
    flagged = id_and_text(docs, id_col, text_col, F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = in_blocks(flagged)
    parts = max(16, min(1024, blocks.count()))

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for packed in batch.column(1):
                for _, learn, texts in _slices(packed.as_py()):
                    mine = [t for t, x in zip(texts, learn, strict=True) if x]
                    if mine:
                        total += np.bincount((_contexts(mine)[0] & np.uint64(0xFFFF)).astype(np.int64),
                                             minlength=1 << 16)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    pairs = np.zeros(1 << 16, np.int64)
    for pair, n in blocks.mapInArrow(pair_counts, "pair long, n long").groupBy("pair").agg(
            F.sum("n")).collect():  # at most 65,536 rows
        pairs[pair] = n
    after_one = short_contexts(pairs)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield batch_of(_TERMS, list(zip(*_Block(packed.as_py(), parts).rows(block),
                                                strict=True)))

    def values(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        keys = [np.cumsum(np.frombuffer(k.as_py(), np.uint64), dtype=np.uint64)
                for k in group.column("keys")]
        counts = [np.frombuffer(c.as_py(), np.uint32).astype(np.int64) for c in group.column("counts")]
        known, total = _counted(np.concatenate(keys), np.concatenate(counts))
        found = (np.log10(trie_probabilities(known, total, after_one)) if part < parts
                 else total).astype(np.float32)
        tokens, distinct = (0, 0) if part < parts else (int(total.sum()), int((total > 0).sum()))
        n = len(keys)
        return pa.Table.from_batches([batch_of(_VALUES, [
            [part] * n, group.column("block").to_pylist(), group.column("keys").to_pylist(),
            [found[np.searchsorted(known, k)].tobytes() for k in keys],
            [tokens] + [0] * (n - 1), [distinct] + [0] * (n - 1)])])

    answers = stored(blocks.mapInArrow(terms, "part int, block long, keys binary, counts binary")
                     .groupBy("part").applyInArrow(
        values, "part int, block long, keys binary, found binary, tokens long, distinct long"), "code-lengths")
    tokens, distinct = answers.agg(F.sum("tokens"), F.sum("distinct")).first()

    def score(documents: pa.Table, found: pa.Table) -> pa.Table:
        def answers_of(wanted: np.ndarray) -> _Table:
            rows = np.flatnonzero(wanted)
            keys, values = (found.column(c).take(rows).to_pylist() for c in ("keys", "found"))
            return _Table(np.concatenate([np.cumsum(np.frombuffer(k, np.uint64), dtype=np.uint64) for k in keys]),
                          np.frombuffer(b"".join(values), np.float32))

        contexts = found.column("part").to_numpy() < parts
        gram_log, word_count = answers_of(contexts), answers_of(~contexts)
        words, slices, out = _Words(), [], []
        for ids, learn, texts in _slices(documents.column("documents")[0].as_py()):
            grams, starts = _contexts(texts)
            sizes = np.array([len(t) + 1 for t in texts])
            slices.append((ids, learn, sizes, words.of(texts), np.add.reduceat(gram_log[grams], starts)))
        count = word_count[words.hashes()]
        for ids, learn, sizes, numbers, logs in slices:
            seen, first = count[numbers], np.cumsum(sizes) - sizes
            out.append(batch_of(_SCORES, [
                ids, learn, sizes, np.add.reduceat((seen > 0).astype(np.int64), first),
                np.add.reduceat(np.log10(seen + 0.5), first), logs]))
        return pa.Table.from_batches(out, _SCORES)

    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, count_log double, "
               "score double")
    whole = float(np.log10((tokens or 0) + 0.5 * ((distinct or 0) + 1)))
    return scores.select("doc_id", "learned", "n_tokens", "n_known",
                         F.lit(tokens or 0).cast("long").alias("train_tokens"), "score",
                         (F.col("count_log") - F.col("n_tokens") * whole).alias("base_score"))
