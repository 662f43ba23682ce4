"""Removal of passages that an earlier document has already.

Every string of ``length`` bytes belongs to the smallest hash among its short
substrings, so equal strings meet wherever they stand.  Hashes found in one
document only are settled by counting, and so are whole copies of an earlier
document.  The text around the other hashes goes to the shard of its hash, where
a suffix array by induced sorting puts equal strings next to each other and finds
the earliest document with each.  A block sends every piece of text once, for the
earliest document it has with it; the piece's later places need no further search.
Around a hash that very many blocks have, strings are counted one by one, and those
that two documents have are dealt to the shards of their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.induced_sort import sorted_suffixes
from stocksight.llm.storage import batch_of, documents_of, id_and_text, in_blocks, stored

SUBSTRING = 20           # bytes per hashed substring
GROUP_BYTES = 256 << 10  # texts hashed at a time
LONGEST_PIECE = 4096     # strings per piece
# A hash's strings are counted and dealt one by one beyond CROWD entries, or one for every CROWD_SHARE blocks if
# that is more.  A block makes one entry, or two where several of its documents have the hash.
CROWD = 64
CROWD_SHARE = 8
NO_ID = (1 << 63) - 1     # stands for a missing id while texts are compared
COPIES = -1              # the partition number of answers that list whole copies
_KEYS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()),
                   ("repeated", pa.binary())])
_PIECES = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("text", pa.binary()),
                     ("lengths", pa.binary()), ("firsts", pa.binary()), ("piece", pa.binary()),
                     ("number", pa.binary()), ("start", pa.binary()), ("end", pa.binary())])
_DIGESTS = pa.schema([("block", pa.int64()), ("number", pa.int32()), ("doc", pa.int64()),
                      ("size", pa.int32()), ("digest", pa.binary())])
_SPANS = pa.schema([("block", pa.int64()), ("number", pa.binary()), ("start", pa.binary()),
                    ("end", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                   ("n_spans", pa.int64()), ("kept", pa.binary()), ("text_hash", pa.int64())])


def _words_at(text: np.ndarray, offset: int, n: int) -> np.ndarray:
    """The 8 bytes from each of ``n`` places on, as numbers."""
    return np.ndarray((n,), "<u8", text, offset, (1,))


def _least_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """For every string of ``length`` bytes the smallest hash of its substrings."""
    n = len(text) - SUBSTRING + 1
    h = _words_at(text, 0, n) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += _words_at(text, 8, n)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h += _words_at(text, SUBSTRING - 8, n)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    width, span = length - SUBSTRING + 1, 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[:len(h) - width + span], h[width - span:]) if width > span else h


def pieces_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same smallest hash: text number, first, end, hash.

    ``first`` and ``end`` count the strings' starting bytes in their text.
    """
    found = [tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))]
    at = 0
    while at < len(texts):
        group, size = [], 0
        first = at
        while at < len(texts) and size < GROUP_BYTES:
            group.append(texts[at])
            size += len(texts[at])
            at += 1
        if max(map(len, group)) < length:
            continue
        least = _least_hashes(np.frombuffer(b"".join(group), np.uint8), length)
        sizes = np.array([len(t) for t in group])
        starts = np.cumsum(sizes) - sizes
        long = np.flatnonzero(sizes >= length)
        begin, end = starts[long], (starts + sizes)[long] - length + 1
        cuts = np.unique(np.concatenate([
            np.flatnonzero(least[1:] != least[:-1]) + 1, begin, end]))
        a, b = cuts[:-1], cuts[1:]
        owner = np.searchsorted(begin, a, side="right") - 1
        inside = (owner >= 0) & (a < end[owner])
        a, b, owner = a[inside], b[inside], owner[inside]
        many = -(-(b - a) // LONGEST_PIECE)  # a long run of one pattern is cut into equal parts
        if len(many) and many.max() > 1:
            turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            a, b, owner = (np.repeat(x, many) for x in (a, b, owner))
            a = a + turn * LONGEST_PIECE
            b = np.minimum(b, a + LONGEST_PIECE)
        found.append((long[owner] + first, a - begin[owner], b - begin[owner], least[a]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _string_hashes(texts: tuple[bytes, ...], number: np.ndarray, first: np.ndarray,
                   length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes that begin at ``first`` in the numbered texts."""
    if not len(number):
        return np.empty(0, np.uint64)
    sizes = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    at = (np.cumsum(sizes) - sizes)[number] + first
    h = np.zeros(len(at), np.uint64)
    for k in (*range(0, length - 8, 8), length - 8):
        h = (h ^ _words_at(raw, k, len(raw) - length + 1)[at]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _shuffled(keys: np.ndarray) -> np.ndarray:
    """Smallest hashes are small; spread them evenly again."""
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class _Keys:
    """A block's hashes by the partition that counts them, as 32-bit remainders."""

    def __init__(self, number: np.ndarray, keys: np.ndarray, parts: int):
        keys = _shuffled(keys)
        self.part, self.rest = (keys >> np.uint64(32)) % np.uint64(parts), keys & np.uint64(0xFFFFFFFF)
        joint = (self.part << np.uint64(32)) | self.rest
        order = np.lexsort((number, joint))
        joint, number = joint[order], number[order]
        new = np.r_[True, joint[1:] != joint[:-1]][:len(joint)]
        self.distinct = joint[new]
        self.place = np.empty(len(joint), np.int64)
        self.place[order] = np.cumsum(new) - 1
        self.repeated = np.zeros(len(self.distinct), bool)
        self.repeated[(np.cumsum(new) - 1)[1:][~new[1:] & (number[1:] != number[:-1])]] = True
        owner = (self.distinct >> np.uint64(32)).astype(np.int64)
        self.cuts = np.searchsorted(owner, np.arange(parts + 1))

    def flagged(self, answers: dict[int, tuple[bytes, bytes]], which: int, first_part: int = 0) -> np.ndarray:
        """One kind of answer for every distinct hash; no answer means no."""
        out = np.zeros(len(self.distinct), bool)
        for part, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True), first_part):
            if b > a and part in answers:
                out[a:b] = np.unpackbits(np.frombuffer(answers[part][which], np.uint8), count=b - a)
        return out

    def rows(self, block: int, first_part: int = 0) -> Iterator[tuple]:
        for part, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:], strict=True)):
            if b > a:
                yield (first_part + part, block, self.distinct[a:b].astype(np.uint32).tobytes(),
                       np.packbits(self.repeated[a:b]).tobytes())


def _answers(table: pa.Table) -> dict[int, tuple[bytes, bytes]]:
    """What each partition says of a block's hashes: which are crowded, and which two documents have."""
    return {part: flags for part, *flags in zip(*(table.column(c).to_pylist() for c in (
        "part", "keys", "repeated")), strict=True)}


def _repeated_keys(group: pa.Table, crowd: int) -> pa.Table:
    """Tell each block which of its hashes another document has too, and (as ``keys``) which are crowded."""
    keys = [np.frombuffer(k.as_py(), np.uint32) for k in group.column("keys")]
    flags = [np.unpackbits(np.frombuffer(f.as_py(), np.uint8), count=len(k)).astype(bool)
             for f, k in zip(group.column("repeated"), keys, strict=True)]
    every = np.sort(np.concatenate([*keys, *(k[f] for k, f in zip(keys, flags, strict=True))]))

    def found(more_than: int) -> list[bytes]:
        often = np.unique(every[more_than:][every[more_than:] == every[:-more_than]])
        if not len(often):
            return [np.packbits(np.zeros(len(k), bool)).tobytes() for k in keys]
        return [np.packbits(often[np.minimum(np.searchsorted(often, k), len(often) - 1)] == k).tobytes()
                for k in keys]

    return pa.Table.from_batches([batch_of(_KEYS, [
        group.column("part").to_pylist(), group.column("block").to_pylist(), found(crowd), found(1)])])


def _earliest(texts: tuple[bytes, ...], ids: np.ndarray, length: int,
              spans: list[np.ndarray]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pieces, the smallest id with each, the piece of each span, and which spans come later."""
    known: dict[bytes, int] = {}
    piece = np.fromiter((known.setdefault(texts[i][a:b], len(known)) for i, a, b in zip(
        spans[0].tolist(), spans[1].tolist(), (spans[2] + length - 1).tolist(), strict=True)),
        np.uint32, len(spans[0]))
    doc = ids[spans[0]]
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, piece, doc)
    return known, least, piece, doc > least[piece]


class _Shared:
    """The pieces of a block whose hash another document has too.

    ``places`` holds text number, first, end and part of those that are sent
    whole, ``strings`` text number and first of the strings around crowded
    hashes, with ``string_keys`` as their hashes.  ``settled`` lists pieces
    that an earlier document of the block has.
    """

    def __init__(self, documents: pa.Table, answers: dict[int, tuple[bytes, bytes]], length: int, parts: int):
        ids, self.texts = zip(*documents_of(documents.column("documents")[0].as_py()), strict=True)
        self.ids = np.array(ids)
        number, first, end, key = pieces_of(list(self.texts), length)
        own = _Keys(number, key, parts)
        wanted, crowded = own.flagged(answers, 1), own.flagged(answers, 0)
        whole = np.ones(len(self.texts), bool)
        if COPIES in answers:
            whole[np.frombuffer(answers[COPIES][0], np.uint32)] = False
        at = wanted[own.place] & whole[number]
        many = at & crowded[own.place]
        self.places = [x[at & ~many] for x in (number, first, end, own.part)]
        spans = [x[many] for x in (number, first, end)]
        *_, later = _earliest(self.texts, self.ids, length, spans)
        self.settled = [[x[later] for x in spans]]
        number, first, end = (x[~later] for x in spans)
        n = end - first
        self.strings = (np.repeat(number, n),
                        np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
        self.string_keys = _Keys(self.strings[0], _string_hashes(self.texts, *self.strings, length), parts)


def first_owners(texts: list[bytes], firsts: np.ndarray, length: int,
                 memory: int = 64 << 20) -> np.ndarray:
    """The smallest of ``firsts`` among the texts with the same string, for each string.

    Strings are the ``length`` bytes from every place on where a text holds
    as many, text after text.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    raw = np.frombuffer(b"\0".join(texts) + b"\0" * 9, np.uint8)
    text = raw[:ends[-1]].astype(np.uint16) + 1
    text[ends - 1] = 0
    starts = ends - sizes - 1
    counts = sizes - length + 1
    # The number of each place's string, or -1 where the rest of the text is too short.
    string = np.full(len(text), -1, np.int32)
    places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places += np.repeat(starts, counts)
    string[places] = np.arange(len(places))
    owner = np.repeat(firsts, counts)
    out = np.empty(len(places), np.int64)
    last, held = -1, []

    def settle(suffixes: np.ndarray) -> None:
        """Neighbours whose common prefix is long enough share their smallest owner."""
        common = np.ones(len(suffixes) - 1, bool)
        for k in (*range(0, length - 8, 8), length - 8):
            word = _words_at(raw, k, len(text) - k)[suffixes]
            common &= word[1:] == word[:-1]
        first = np.flatnonzero(np.r_[True, ~common])
        mine = string[suffixes]
        least = np.minimum.reduceat(owner[mine], first)
        out[mine] = np.repeat(least, np.diff(np.r_[first, len(suffixes)]))

    # A group of equal strings may go on in the next part, which begins with the same character.
    for part in sorted_suffixes(text, memory=memory):
        part = part[string[part] >= 0]
        if not len(part):
            continue
        symbol = text[part[0]]
        if held and symbol != last:
            settle(np.concatenate(held))
            held = []
        held.append(part)
        last = symbol
    if held:
        settle(np.concatenate(held))
    return out


def _joined(number: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[bytes, ...]:
    """Spans of texts, those that touch made one; later spans of a text never end earlier."""
    order = np.lexsort((start, number))
    number, start, end = number[order], start[order], end[order]
    new = np.r_[True, (number[1:] != number[:-1]) | (start[1:] > end[:-1])]
    return tuple(x.astype(np.uint32).tobytes() for x in (number[new], start[new], end[np.r_[new[1:], True]]))


def _covered(group: pa.Table, length: int) -> pa.Table:
    """Of every piece in a shard, the bytes in strings that a smaller document has.

    Rows with an ``end`` are spans already settled by their block.
    """
    texts: list[bytes] = []
    known: dict[bytes, int] = {}
    firsts: list[int] = []
    rows, out = [], []
    for row in group.to_pylist():
        if row["end"]:
            out.append((row["block"], row["number"], row["start"], row["end"]))
            continue
        sizes = np.frombuffer(row["lengths"], np.uint32).tolist()
        text = zstandard.decompress(row["text"])
        numbers, at = [], 0
        own = np.frombuffer(row["firsts"], np.int64)
        for size, first in zip(sizes, own.tolist(), strict=True):
            piece = text[at:at + size]
            at += size
            number = known.setdefault(piece, len(texts))
            if number == len(texts):
                texts.append(piece)
                firsts.append(first)
            elif first < firsts[number]:
                firsts[number] = first
            numbers.append(number)
        piece = np.frombuffer(row["piece"], np.uint32)
        rows.append((row["block"], np.array(numbers)[piece], own[piece],
                     *(np.frombuffer(row[k], np.uint32) for k in ("number", "start"))))
    known.clear()
    if not rows:
        return pa.Table.from_batches([batch_of(_SPANS, list(zip(*out, strict=True)))])
    least = first_owners(texts, np.array(firsts), length)
    counts = np.array([len(t) for t in texts]) - length + 1
    offsets = np.cumsum(counts) - counts
    for block, piece, doc, number, start in rows:
        n = counts[piece]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        owner = np.repeat(np.arange(len(n)), n)
        earlier = np.flatnonzero(least[np.repeat(offsets[piece], n) + place] < doc[owner])
        if not len(earlier):
            continue
        place, owner = place[earlier], owner[earlier]
        new = np.r_[True, (np.diff(earlier) != 1) | (np.diff(owner) != 0)]
        first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(earlier)] - 1
        whose = owner[first]
        out.append((block, number[whose].tobytes(), (start[whose] + place[first]).astype(np.uint32)
                    .tobytes(), (start[whose] + place[last] + length).astype(np.uint32).tobytes()))
    return pa.Table.from_batches([batch_of(_SPANS, list(zip(*out, strict=True)))] if out else [], _SPANS)


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = 50, whole_characters: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, text_hash`` for every document.

    Removed is each byte (UTF-8) inside a string of ``length`` bytes that also
    starts in a document with a smaller id, judged on the texts as given;
    ``n_spans`` counts the runs removed and ``kept`` holds the bytes left, in
    order.  Texts are never joined, so no string crosses two of them.  With
    ``whole_characters`` a character cut in two is dropped from ``kept``.
    Null counts as empty; documents with the same id leave each other whole,
    and those without one come last and do the same among themselves.
    ``text_hash`` is ``xxhash64`` of the text, to tell rows with one id apart.
    ``length`` is 28 or more.
    """
    if length < SUBSTRING + 8:
        raise ValueError(f"length must be {SUBSTRING + 8} or more")
    blocks = in_blocks(id_and_text(docs, id_col, text_col).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID))))
    n_blocks = blocks.count()
    parts = max(16, min(4096, 4 * n_blocks))
    crowd = max(CROWD, n_blocks // CROWD_SHARE)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                number, _, _, key = pieces_of([t for _, t in documents_of(packed.as_py())], length)
                if len(key):
                    yield batch_of(_KEYS, list(zip(*_Keys(number, key, parts).rows(block), strict=True)))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = [(block, i, doc, len(text), xxhash.xxh3_128_digest(text))
                        for i, (doc, text) in enumerate(documents_of(packed.as_py()))
                        if len(text) >= length]
                if rows:
                    yield batch_of(_DIGESTS, list(zip(*rows, strict=True)))

    def strings(documents: pa.Table, answers: pa.Table) -> pa.Table:
        """The hashes of all strings around crowded hashes, to be counted like the others."""
        if not documents.num_rows or not answers.num_rows:
            return _KEYS.empty_table()
        rows = list(_Shared(documents, _answers(answers), length, parts).string_keys.rows(
            documents.column("block")[0].as_py(), parts))
        return pa.Table.from_batches([batch_of(_KEYS, list(zip(*rows, strict=True)))] if rows else [], _KEYS)

    def pieces(documents: pa.Table, answers: pa.Table) -> pa.Table:
        if not documents.num_rows or not answers.num_rows:
            return _PIECES.empty_table()
        block = documents.column("block")[0].as_py()
        told = _answers(answers)
        shared = _Shared(documents, told, length, parts)
        keys, settled = shared.string_keys, shared.settled
        at = keys.flagged(told, 1, parts)[keys.place]
        number, first = (x[at] for x in shared.strings)
        places = [np.concatenate(x) for x in zip(
            shared.places, (number, first, first + 1, keys.part[at]), strict=True)]
        order = np.argsort(places[3], kind="stable")
        *places, part_of = (x[order] for x in places)
        cuts = np.searchsorted(part_of, np.arange(parts + 1))
        rows = []
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            spans = [x[cuts[part]:cuts[part + 1]] for x in places]
            known, least, piece, later = _earliest(shared.texts, shared.ids, length, spans)
            settled.append([x[later] for x in spans])
            whose, start, _ = (x[~later] for x in spans)
            rows.append((part, block, zstandard.compress(b"".join(known)),
                         np.fromiter(map(len, known), np.uint32).tobytes(), least.tobytes(),
                         piece[~later].tobytes(), whose.astype(np.uint32).tobytes(),
                         start.astype(np.uint32).tobytes(), b""))
        if any(len(x[0]) for x in settled):
            # Dealt by block, so that no shard gets the spans of a frequent passage.
            number, first, end = map(np.concatenate, zip(*settled, strict=True))
            rows.append((block % parts, block, b"", b"", b"", b"", *_joined(number, first, end + length - 1)))
        return pa.Table.from_batches([batch_of(_PIECES, list(zip(*rows, strict=True)))] if rows else [],
                                     _PIECES)

    def cut(documents: pa.Table, spans: pa.Table) -> pa.Table:
        rows = list(documents_of(documents.column("documents")[0].as_py()))
        sizes = np.array([len(t) for _, t in rows])
        offsets = np.cumsum(sizes) - sizes
        change = np.zeros(sizes.sum() + 1, np.int32)
        for number, start, end in zip(*(spans.column(c).to_pylist() for c in (
                "number", "start", "end")), strict=True):
            base = offsets[np.frombuffer(number, np.uint32)]
            np.add.at(change, base + np.frombuffer(start, np.uint32), 1)
            np.add.at(change, base + np.frombuffer(end, np.uint32), -1)
        covered = np.cumsum(change, out=change) > 0
        del change
        out, size = [], 0
        batches = []
        for (doc_id, text), a in zip(rows, offsets.tolist(), strict=True):
            mine = covered[a:a + len(text)]
            removed, runs, kept = int(mine.sum()), 0, text
            if removed:
                runs = int(mine[0]) + int((mine[1:] & ~mine[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~mine].tobytes()
                if whole_characters:
                    kept = kept.decode(errors="ignore").encode()
            out.append((None if doc_id == NO_ID else doc_id, len(text), removed, runs, kept,
                        int.from_bytes(xxhash.xxh64_digest(text, 42), "big", signed=True)))
            size += len(kept)
            if size > 4 << 20:
                batches.append(batch_of(_KEPT, list(zip(*out, strict=True))))
                out, size = [], 0
        if out:
            batches.append(batch_of(_KEPT, list(zip(*out, strict=True))))
        return pa.Table.from_batches(batches, _KEPT)

    def listed(group: pa.Table) -> pa.Table:
        number, size = (group.column(c).to_numpy().astype(np.uint32) for c in ("number", "size"))
        return pa.Table.from_batches([batch_of(_SPANS, [
            [group.column("block")[0].as_py()], [number.tobytes()],
            [np.zeros(len(size), np.uint32).tobytes()], [size.tobytes()]])])

    spans_of = "block long, number binary, start binary, end binary"
    texts = stored(blocks.mapInArrow(
        digests, "block long, number int, doc long, size int, digest binary"), "digests")
    earliest = texts.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
    copies = stored(texts.join(earliest.where("n > 1"), "digest").where("doc > first").select(
        "block", "number", "size").groupBy("block").applyInArrow(listed, spans_of), "copies")
    keys_of = "part int, block long, keys binary, repeated binary"

    def counted(found: DataFrame) -> DataFrame:
        return found.groupBy("part").applyInArrow(lambda group: _repeated_keys(group, crowd), keys_of)

    # Two later steps read these answers, which are a few bits per hash.
    repeated = stored(counted(blocks.mapInArrow(keys, keys_of)).union(
        copies.select(F.lit(COPIES), "block", "number", F.lit(b""))), "repeated")
    by_block = blocks.groupBy("block")
    repeated_strings = counted(by_block.cogroup(repeated.groupBy("block")).applyInArrow(strings, keys_of))
    shards = by_block.cogroup(repeated.union(repeated_strings).groupBy("block")).applyInArrow(
        pieces, "part int, block long, text binary, lengths binary, firsts binary, piece binary, "
                "number binary, start binary, end binary")
    spans = shards.groupBy("part").applyInArrow(
        lambda group: _covered(group, length), spans_of).union(copies)
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, text_hash long")
