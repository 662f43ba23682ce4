"""Rows without an id and rows that share one, on texts made up here."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from stocksight.llm.fingerprints import near_duplicate_groups
from stocksight.llm.licenses import license_notices
from stocksight.llm.packing import TokenIds
from stocksight.llm.shared_passages import remove_shared_passages

LONG = "The ferry leaves the northern quay at seven and carries grain, salt and letters to the islands."
OTHER = "Nobody has seen the keeper of the old lighthouse since the storm took half of its stairs away."
ROWS = [(None, LONG), (None, LONG), (None, OTHER), (4, LONG), (7, OTHER + " Again."), (7, "short"),
        (None, None), (9, "short"), (9, "short")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_groups_name_a_document_with_an_id(docs):
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(ROWS)
    groups = {(r.doc_id, r.component_id) for r in found}
    assert {(None, 4), (4, 4), (7, 7), (9, 7), (None, None)} <= groups


def test_passages_of_documents_without_id(docs):
    rows = remove_shared_passages(docs).collect()
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed) for r in rows), key=str)
    expected = [(i, len(t or ""), len(t or "") if i is None else 0) for i, t in ROWS]
    assert found == sorted(expected, key=str)


def test_licenses_are_not_pieced_together_from_texts_without_id(spark):
    halves = ["Released under the pineapple tree", "Gone are the MIT License"]
    docs = spark.createDataFrame([(None, t) for t in halves], "doc_id long, text string")
    assert license_notices(docs).count() == 0


def test_token_ids_with_mixed_white_space():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    whole, ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), TokenIds(folder)
    for text in ("a\tb\tc   d", "a\t \tb", "a\x1cb   c", "one\ntwo three", " a", "a\n", "a b  c"):
        expected = whole.encode(text, add_special_tokens=False).ids
        assert ids.of(text) == b"".join(i.to_bytes(4, "little") for i in expected), text


def test_token_ids_of_a_very_long_blank():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    text = "a " + " " * 2_000_000 + "b"
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False)
    assert TokenIds(folder).of(text) == b"".join(i.to_bytes(4, "little") for i in expected.ids)


def test_stages_keep_one_of_repeated_rows(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    # OTHER differs from the text of document 7 in three bits, so it is a near copy of it.
    assert found == sorted([(4, LONG), (7, OTHER + " Again."), (7, "short"), (None, None)], key=str)
    cut = corpus_pipeline.cut_shared_passages(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in cut), key=str) == sorted(
        [(i, t) for i, t in ROWS if i is not None or t is None], key=str)
