"""Document operators against brute-force versions, on small texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from stocksight.llm import shared_passages
from stocksight.llm.byte_model import byte_model_scores
from stocksight.llm.components import connected_components
from stocksight.llm.contamination import contaminated
from stocksight.llm.fingerprints import near_duplicate_groups, trie_groups
from stocksight.llm.induced_sort import sorted_suffixes
from stocksight.llm.licenses import license_notices
from stocksight.llm.packing import best_two_fit, pack_documents
from stocksight.llm.repetition import repetition_rules
from stocksight.llm.shared_passages import remove_shared_passages
from stocksight.llm.toxicity import learn_and_score, toxicity_scores, train_toxicity

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdeéß", k=DRAW.randint(1, 9))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


PASSAGE = prose(60)
TEXTS = [None, "", " \n\t", "a", "a" * 9000, "ab " * 3000, PASSAGE, PASSAGE, PASSAGE.upper(),
         prose(40) + " " + PASSAGE + " " + prose(30), PASSAGE[7:] + prose(5), prose(3000),
         prose(30) + "\n" + "same line\n" * 40, "<|endoftext|> x  y  z \n\n", *(
             prose(n) for n in range(0, 200, 9))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a column whose name an operator uses itself, and a repeated row."""
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, score string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def plain(text):
    return (text or "").encode()


def lowered(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in plain(text)).split()


def test_repetition_counts(docs, empty):
    for row in repetition_rules(docs).collect():
        words = plain(TEXTS[row.doc_id]).split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert repetition_rules(empty).count() == 0


def test_sorted_suffixes_match_plain_sorting():
    strings = ["banana", "ananas", "aaaa", "b", "abababab", "banana"]
    text = np.array([ord(c) - 95 if c != "|" else 0 for c in "|".join(strings) + "|"], np.uint16)
    found = np.concatenate(list(sorted_suffixes(text, symbols=40, memory=64)))[::-1]
    joined = "|".join(strings) + "|"
    tails = [joined[i:joined.index("|", i)] for i in found]
    assert tails == sorted(tails) and len(tails) == sum(map(len, strings))


def without_earlier_strings(texts: dict) -> dict:
    """Size, removed bytes, runs and digest of what stays, by comparing every string of 50 bytes."""
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = plain(text)
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone),
                       hashlib.sha256(kept).digest())
    return expected


def test_shared_passages(docs, empty):
    expected = without_earlier_strings(dict(enumerate(TEXTS)))
    rows = remove_shared_passages(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest()) == expected[r.doc_id]
    assert remove_shared_passages(empty).count() == 0


@pytest.mark.parametrize("crowd", [64, 2])
def test_passage_in_a_third_of_all_documents(spark, monkeypatch, crowd):
    monkeypatch.setattr(shared_passages, "CROWD", crowd)
    texts = {i: " ".join([prose(i % 23), PASSAGE[i % 5:] if i % 3 == 0 else "", prose(i % 11),
                          PASSAGE[:90] if i % 7 == 0 else ""]) for i in range(400)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest())
             for r in remove_shared_passages(rows).collect()}
    assert found == without_earlier_strings(texts)


def test_near_duplicates(docs, empty):
    codes = []
    for text in TEXTS:
        words = lowered(text)
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3)
    for row in near_duplicate_groups(docs).collect():
        assert (row.fingerprint, row.component_id) == (f"{codes[row.doc_id]:016x}", group[row.doc_id])
    assert near_duplicate_groups(empty).count() == 0


def test_trie_groups_find_every_near_pair():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 48, 60, dtype=np.uint64)
    keys = np.unique(np.concatenate([base ^ np.uint64(1 << int(b)) for b in draw.integers(0, 48, 40)]))
    label = trie_groups(keys, 16, 3, most_pairs=50)
    near = np.bitwise_count(keys[:, None] ^ keys) <= 3
    assert (label[:, None] == label)[near].all()
    assert len(np.unique(label)) == 60


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_byte_model(spark, docs, empty):
    learn = docs.doc_id % 5 != 1
    train = Counter(w for i, t in [*enumerate(TEXTS), (9, TEXTS[9])] if i % 5 != 1
                    for w in (*lowered(t), b""))
    total, distinct = sum(train.values()), len(train)
    for row in byte_model_scores(docs, learn).collect():
        words = [*lowered(TEXTS[row.doc_id]), b""]
        base = sum(np.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(train[w] > 0 for w in words)
        assert row.base_score == pytest.approx(base, rel=1e-5) and row.score < 0
    assert byte_model_scores(empty, learn).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = pack_documents(docs, folder, capacity=512).collect()
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        part = np.array(ids[r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= sum(r.length for r in rows) / 512 * 1.1 + 1
    assert pack_documents(empty, folder).count() == 0


def test_best_two_fit_replaces_the_shortest():
    # 6 and 3 leave a gap of 1; 2 and 2 fill what the 3 leaves.
    assert best_two_fit({6: 1, 3: 1, 2: 2}, 10).sequences == 2
    assert best_two_fit({}, 10).sequences == 0


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, "not in any text here at all"), (3, None),
                                   (4, "same line"), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    # Text 8 is the passage in capitals, where ß has become SS: other words.
    assert found == {(i, 1) for i in (6, 7, 9, 10)} | {(12, 4)}
    assert contaminated(empty, items).count() == 0
    assert contaminated(docs, items.where("item_id > 9")).count() == 0


def test_contamination_by_items_that_share_an_id_or_have_none(spark):
    first, second, third = "one two three four five six", "red green blue pink grey teal", "a b c d e f g"
    docs = spark.createDataFrame(list(enumerate([first, second, third])), "doc_id long, text string")
    items = spark.createDataFrame([(1, first), (1, second), (1, second), (None, third)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.containment) for r in contaminated(docs, items).collect()}
    assert found == {(0, 1, 1.0), (1, 1, 1.0), (2, None, 1.0)}


def test_license_notices(spark):
    docs = spark.createDataFrame([
        (1, "Some words.\nReleased under the MIT license\nmore"), (2, None), (3, ""),
        (4, "The license of this shop was granted under the old law."),
        (5, "licensed under the apache license version 2.0")], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert found == {(1, "MIT"), (5, "Apache-2.0")}


def test_license_notices_within_lines_and_by_best_wording(spark):
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms "
              "of the GNU {}General Public License as published by\n# the Free Software Foundation, either "
              "version {} of the License, or\n# (at your option) any later version.\n")
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": {"MIT"},
        "Copyright 2020 Foo Bar. Released under the MIT License.": {"MIT"},
        prose(400) + " Text licensed under CC BY 4.0. Code released under the MIT License. " + prose(400):
            {"MIT", "CC-BY-4.0"},
        prose(150) + header.format("", 3) + prose(9): {"GPL-3.0-or-later"},
        header.format("", 2): {"GPL-2.0-or-later"},
        header.format("Affero ", 3): {"AGPL-3.0-or-later"},
        "Licensed under the Apache License, Version 1.1.": set(),
        "This work is licensed under the GNU General Public License.": set(),
        "This work is licensed under the GNU General Public License, version 1.": set(),
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.": set(),
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.":
            {"CC-BY-SA-4.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": set(),
        header.format("Lesser ", "2").replace("program", "library"): set(),
        "// SPDX-License-Identifier: MIT\nint main() {}": {"MIT"},
        "# SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0-or-later"},
        "Licensed under the": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for row in license_notices(docs).collect():
        found[row.doc_id].add(row.license)
    assert list(found.values()) == list(texts.values())


def test_toxicity(spark):
    # Texts and the insult "blarg" are made up for the test.
    rows = [(i, prose(60) + (" blarg " if i % 4 == 0 else " ") + prose(40), "en", int(i % 4 == 0))
            for i in range(600)] + [(600, None, None, None), (601, "", "en", 0)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(data.drop("toxic"), data.where("doc_id < 400").select("doc_id", "toxic"))
    scores = dict(toxicity_scores(data, model).collect())
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95 and scores[600] == scores[601] < 0.5
    nothing = train_toxicity(data.drop("toxic"), data.where("doc_id < 0").select("doc_id", "toxic"))
    assert max(dict(toxicity_scores(data, nothing).collect()).values()) < 0.5


def test_toxicity_thresholds_rest_on_all_labels(spark):
    # Texts and the insult "blarg" are made up for the test; one row in 50 is in the rare language.
    rows = [(i, prose(12) + (" blarg" if i % 4 == 0 else ""), "rare" if i % 50 < 2 else "en",
             int(i % 4 == 0)) for i in range(2000)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(data.drop("toxic"), data.select("doc_id", "toxic"), max_rows=200)
    assert set(model.thresholds) == {"en", "rare"}


def test_long_texts_are_scored_but_not_fitted(spark):
    # Texts and the insult "blarg" are made up for the test.
    rows = [(i, prose(4000 if i % 10 < 2 else 30) + (" blarg" if i % 2 else ""), "en", i % 2) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scores, _ = learn_and_score(data.drop("toxic"), data.select("doc_id", "toxic"), max_bytes=2000)
    scores = {r.doc_id: r.score for r in scores.collect()}
    assert len(scores) == 400
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(400) if i % 10 < 2]) > 0.95


def test_shared_passages_of_short_texts_only(spark):
    rows = [(i, f"short title {i}") for i in range(20)]
    found = remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept).decode()) for r in found) == [
        (i, 0, text) for i, text in rows]
