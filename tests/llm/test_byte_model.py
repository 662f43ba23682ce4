"""Scores of the byte model against a plain one that counts context by context, on texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stocksight.llm.byte_model import ORDER, SYMBOLS, byte_model_scores


def line(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def plain_model(texts: list):
    """Chance of a byte after a context, each context escaping to the next shorter one."""
    seen = defaultdict(Counter)
    for text in texts:
        whole = b"\n" * ORDER + line(text)
        for at in range(ORDER, len(whole)):
            for size in range(ORDER + 1):
                seen[whole[at - size:at]][whole[at]] += 1

    def chance(context: bytes, byte: int) -> float:
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / SYMBOLS)
        counts = seen.get(context)
        if not counts:
            return shorter(byte)
        left = 1 - sum(map(shorter, counts))
        kinds = len(counts) if left >= 1e-9 else 0
        if counts[byte]:
            return counts[byte] / (counts.total() + kinds)
        return kinds / (counts.total() + kinds) * shorter(byte) / left
    return chance


def test_scores_equal_a_plain_model(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(("la", "lala", "Lo", "é", "x" * 9, "salt", "sand"), k=rnd.randint(0, 12)))
             for _ in range(40)] + [None, "", "  \n ", "la la"]
    learnt = [i % 3 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, w) for i, (t, w) in enumerate(zip(texts, learnt, strict=True))],
                                 "doc_id long, text string, w boolean").repartition(3)
    chance = plain_model([t for t, w in zip(texts, learnt, strict=True) if w])
    known = Counter(w for t, use in zip(texts, learnt, strict=True) if use for w in (*line(t).split(), b""))
    total, kinds = known.total(), len(known)
    found = byte_model_scores(docs, F.col("w")).collect()
    assert len(found) == len(texts)
    for row in found:
        whole = b"\n" * ORDER + line(texts[row.doc_id])
        expected = sum(math.log10(chance(whole[at - ORDER:at], whole[at])) for at in range(ORDER, len(whole)))
        assert row.score == pytest.approx(expected, abs=1e-4)
        words = [*line(texts[row.doc_id]).split(), b""]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert row.base_score == pytest.approx(base, abs=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(words), sum(known[w] > 0 for w in words), total)
