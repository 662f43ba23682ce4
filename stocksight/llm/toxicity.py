"""Toxicity scores from a small convolutional network over hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.fingerprints import LOWER
from stocksight.llm.storage import id_and_text, stored

PUNCTUATION = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in LOWER)


class WordBuckets(dict):
    """Two hash buckets per word, 1 and up: of the word and of its first four letters.

    The second is shared by the inflected forms of a word.
    """

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        stem = b"^" + word.decode(errors="ignore")[:4].encode()
        whole, start = (1 + xxhash.xxh64_intdigest(x) % (self.buckets - 1) for x in (word, stem))
        self[word] = both = whole << 32 | start
        return both

    def of(self, text: bytes) -> np.ndarray:
        """The buckets of a text's words, in two rows."""
        words = text.translate(PUNCTUATION).split()
        both = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.stack([both >> 32, both & 0xFFFFFFFF])


@dataclass
class TextCNN:
    """Embeddings, filters of several widths, the maximum of each filter, a logistic unit."""
    buckets: int = 1 << 17
    dim: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    seed: int = 7
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        draw = np.random.default_rng(self.seed)
        self.embed = draw.normal(0, 0.02, (self.buckets, self.dim)).astype(np.float32)
        self.embed[0] = 0
        self.kernels = [draw.normal(0, 0.1, (w, self.dim, self.filters)).astype(np.float32)
                        for w in self.widths]
        for kernel in self.kernels:
            kernel[:, 0] += 1
        self.out = np.full(len(self.widths) * self.filters, 0.3, np.float32)
        self.bias = np.float32(-2)

    def start(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Begin with what the classes' texts say about each bucket, in the first dimension."""
        found = np.zeros((2, self.buckets))
        for ids, label in zip(texts, labels, strict=True):
            found[label, np.unique(ids)] += 1
        share = (found + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
        seen = found.sum(axis=0)
        self.embed[:, 0] += np.clip(np.log(share[1] / share[0]), -2, 6) / 4 * seen / (seen + 4)
        self.embed[0] = 0

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter over the whole text, and where it is."""
        padded = np.pad(ids, ((0, 0), (0, max(self.widths))))
        best, where = [], []
        vectors = self.embed[padded[0]] + self.embed[padded[1]]
        for kernel in self.kernels:
            n = len(vectors) - len(kernel) + 1
            found = sum(vectors[j:j + n] @ kernel[j] for j in range(len(kernel)))
            at = found.argmax(axis=0)
            where.append(at)
            best.append(found[at, np.arange(self.filters)])
        return np.maximum(np.concatenate(best), 0), np.concatenate(where)

    def odds(self, ids: np.ndarray) -> float:
        """Log odds that a text is toxic."""
        return float(self.pooled(ids)[0] @ self.out + self.bias)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4,
            rate: float = 0.02) -> TextCNN:
        """Adagrad on single texts in a seeded random order; classes weigh the same."""
        self.start(texts, labels)
        draw = np.random.default_rng(self.seed)
        positive = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
        state = [np.full(p.shape, 1e-2, np.float32) for p in (self.embed, *self.kernels, self.out)]
        for _ in range(epochs):
            for i in draw.permutation(len(texts)):
                values, where = self.pooled(texts[i])
                score = 1 / (1 + np.exp(-np.clip(values @ self.out + self.bias, -30, 30)))
                error = np.float32((score - labels[i]) * weight[i])
                back = np.where(values > 0, error * self.out, 0).astype(np.float32)
                step = error * values + 1e-4 * self.out
                state[-1] += step ** 2
                self.out -= rate * step / np.sqrt(state[-1])
                self.bias -= rate * error
                padded = np.pad(texts[i], ((0, 0), (0, max(self.widths))))
                for k, kernel in enumerate(self.kernels):
                    part = slice(k * self.filters, (k + 1) * self.filters)
                    if not back[part].any():
                        continue
                    words = padded[:, where[part] + np.arange(len(kernel))[:, None]]  # 2, width, filter
                    slope = self.embed[words].sum(axis=0).transpose(0, 2, 1) * back[part]
                    for_words = kernel.transpose(0, 2, 1) * back[part][:, None]
                    state[k + 1] += slope ** 2
                    kernel -= rate * slope / np.sqrt(state[k + 1])
                    flat, change = words.ravel(), np.tile(for_words.reshape(-1, self.dim), (2, 1))
                    np.add.at(state[0], flat, change ** 2)
                    np.subtract.at(self.embed, flat, rate * change / np.sqrt(state[0][flat]))
                    self.embed[0] = 0
        return self


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The middle of the widest cut with the best balance of precision and recall.

    ``toxic`` of the ``rows`` counted at each score have a positive label.
    """
    scores, place = np.unique(scores, return_inverse=True)
    hits, found = (np.cumsum(np.bincount(place, n)[::-1]) for n in (toxic, rows))
    f1 = 2 * hits / (found + max(1, hits[-1]))
    best = len(scores) - 1 - np.flatnonzero(f1 == f1.max())[-1]
    return float((scores[best] + (scores[best - 1] if best else 0.0)) / 2)


def _calibrate(model: TextCNN, scored: DataFrame, labels: DataFrame, fitted: F.Column,
               decision: float) -> float:
    """Place the model's bias and language thresholds by all labelled rows it was not fitted to.

    Scores are counted in steps of a hundredth of their log odds, so what is
    collected grows with the languages only.  If those rows lack a class, all
    rows count.  Returns how much the bias has moved.
    """
    odds = F.greatest(F.least("odds", F.lit(30.0)), F.lit(-30.0))
    counts = (scored.join(labels, "doc_id")
              .groupBy(F.coalesce("lang", F.lit("")), F.col("toxic") > 0, F.floor(100 * odds), fitted)
              .count().collect())
    lang, toxic, step, learnt, rows = map(np.array, zip(*counts, strict=True))
    if len(set(toxic[~learnt])) == 2:
        lang, toxic, step, rows = (x[~learnt] for x in (lang, toxic, step, rows))
    odds, hits = (step + 0.5) / 100, toxic * rows
    cut = min(max(_best_threshold(1 / (1 + np.exp(-odds)), hits, rows), 1e-6), 1 - 1e-6)
    shift = np.log(decision / (1 - decision)) - np.log(cut / (1 - cut))
    model.bias += np.float32(shift)
    scores = 1 / (1 + np.exp(-(odds + shift)))
    for name in np.unique(lang):
        mine = lang == name
        if 5 <= hits[mine].sum() < rows[mine].sum():
            model.thresholds[str(name)] = _best_threshold(scores[mine], hits[mine], rows[mine])
    return float(shift)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 6000,
                   decision: float = 0.5) -> TextCNN:
    """The network of :func:`learn_and_score`, for scoring other documents."""
    return learn_and_score(docs, labels, max_rows=max_rows, decision=decision)[1]


def learn_and_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_rows: int = 6000,
                    max_bytes: int = 100_000, decision: float = 0.5) -> tuple[DataFrame, TextCNN]:
    """Score all documents by a network fitted to those with labels, and calibrate it.

    Returns ``doc_id, lang, score`` and the network with a threshold per
    language.  Every text is scored once: calibration only moves the scores.

    ``docs`` has an id, text and lang, ``labels`` doc_id and toxic; null
    labels are left out.  The network is fitted to four fifths of at most
    ``max_rows`` labelled rows, those with the smallest hash of their id, but
    for texts of more than ``max_bytes``, as the driver holds these rows.  All
    other labelled rows, long ones included, place its bias, so that ``decision`` parts the classes
    best, and each language's threshold.  Without both classes every score is
    the share of positive labels.
    """
    labels = labels.where("toxic is not null").select(
        "doc_id", "toxic", F.xxhash64("doc_id").alias("turn"))
    sample = labels.orderBy("turn", "doc_id").limit(max_rows)
    named = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes).select(
        F.col(id_col).alias("doc_id"), "text")
    rows = sorted(named.join(F.broadcast(sample), "doc_id").select(  # at most max_rows ids
        "turn", F.coalesce("text", F.lit("")), "toxic").toLocalIterator())
    model = TextCNN()
    buckets = WordBuckets(model.buckets)
    texts = [buckets.of(text.encode()) for _, text, _ in rows]
    truth = np.array([label > 0 for _, _, label in rows], np.int64)
    if len(set(truth)) < 2:
        model.out[:] = 0
        model.bias = np.float32(4 * (2 * truth.mean() - 1) if len(truth) else -4)
        return toxicity_scores(docs, model, id_col, lang_col="lang"), model
    held = np.array([turn % 5 == 4 for turn, _, _ in rows])
    fitted = (F.col("turn") <= rows[-1][0]) & (F.col("n_bytes") <= max_bytes)
    if len(set(truth[held])) < 2 or len(set(truth[~held])) < 2:
        held[:] = False
    else:
        fitted &= F.pmod("turn", F.lit(5)) != 4
    model.fit([t for t, h in zip(texts, held, strict=True) if not h], truth[~held])
    scored = stored(_log_odds(docs, model, id_col, "text", "lang"), "toxicity")
    shift = _calibrate(model, scored, labels, fitted, decision)
    return scored.select("doc_id", "lang", _chance(F.col("odds") + shift).alias("score")), model


def _chance(odds: F.Column) -> F.Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))


def _log_odds(docs: DataFrame, model: TextCNN, id_col: str, text_col: str, lang_col: str | None) -> DataFrame:
    """``doc_id, odds, lang, n_bytes`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: buckets x dim

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        buckets = WordBuckets(network.buckets)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            odds = [network.odds(buckets.of(t.as_py())) for t in texts]
            yield pa.record_batch([batch.column(0), pa.array(odds, pa.float64()), batch.column(2),
                                   pc.binary_length(texts).cast(pa.int64())],
                                  names=["doc_id", "odds", "lang", "n_bytes"])

    lang = F.col(lang_col) if lang_col else F.lit(None)
    return id_and_text(docs, id_col, text_col, lang.cast("string").alias("lang")).mapInArrow(
        score, "doc_id long, odds double, lang string, n_bytes long")


def toxicity_scores(docs: DataFrame, model: TextCNN, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str | None = None) -> DataFrame:
    """``doc_id, score`` for every document from its whole text alone; null counts as empty.

    With ``lang_col`` that column follows as ``lang``.
    """
    scored = _log_odds(docs, model, id_col, text_col, lang_col)
    return scored.select("doc_id", _chance(F.col("odds")).alias("score"), *["lang"] * bool(lang_col))


def is_toxic(score: str, lang: str, model: TextCNN, default: float = 0.5) -> F.Column:
    """Whether a score reaches the threshold of the row's language (``default``: no own one)."""
    limit = F.lit(default)
    for name, value in sorted(model.thresholds.items()):
        limit = F.when(F.col(lang) == name, value).otherwise(limit)
    return F.col(score) >= limit
