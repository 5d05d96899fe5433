"""Toxic text by compression distance.

Two zstandard dictionaries are made: one from passages of ordinary text, one of the
same size whose last part is the words that mark toxic text. A document is cut at
word starts into windows of about 100 bytes, and each window is compressed with
both. Ordinary windows come out equally long, since both dictionaries know their
phrases; a window that the toxic dictionary shortens by some bytes holds toxic
wording. Thresholds on the bytes saved, calibrated on labelled documents, turn a
document's windows into one probability.

Defined cases: null and empty texts and texts without letters have no window and
get the probability of the intercept alone; texts of any length are read whole;
without toxic or without ordinary labelled rows every document scores 0.5.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.training import fitted, held_out
from tradewire.llm.words import text_blocks, word_bounds
from tradewire.sources.tables import read_table

WINDOW = 96
SAVINGS = (2, 3, 4, 6)  # bytes saved, from which on a window counts

_LETTERS = np.full(256, 32, np.uint8)  # lower-cases A-Z; other ASCII characters become spaces
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    intercept: float

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("ordinary", "toxic", "weights", "intercept")}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        # Matches of six bytes or more: shorter ones are chance, not wording.
        settings = zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=18, chain_log=18, search_log=6, min_match=6, target_length=32,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.ordinary, self.toxic)]

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text and threshold: how many windows save so much (log), and their share."""
        parts = [np.zeros((0, 2 * len(SAVINGS)))]
        for _, data, offsets in text_blocks(column):
            letters = _LETTERS[data]
            starts, ends, first_word = word_bounds(letters, offsets)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
            cell = (starts - offsets[doc]) // WINDOW
            opens = np.flatnonzero(np.diff(cell, prepend=-1) | np.diff(doc, prepend=-1))
            closes = np.append(opens[1:], len(starts))[:len(opens)] - 1
            saved = self._saved(letters, starts[opens], ends[closes])
            n = len(offsets) - 1
            windows = np.bincount(doc[opens], minlength=n)
            counts = np.stack([np.bincount(doc[opens], saved >= k, n) for k in SAVINGS], 1)
            parts.append(np.hstack([np.log1p(counts), 10 * counts / (windows[:, None] + 3)]))
        return np.concatenate(parts)

    def _saved(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.int64)
        place = np.stack([starts, ends - starts], 1).astype(np.uint64).tobytes()
        sizes = []
        for compressor in self.compressors:
            out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(letters.tobytes(), place), threads=0)
            sizes.append(np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out)))
        return sizes[0] - sizes[1]

    def score(self, column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(self.features(column) @ self.weights + self.intercept, -30, 30))))


def _plain(text: str) -> bytes:
    return b" ".join(_LETTERS[np.frombuffer(text.encode(), np.uint8)].tobytes().split())


def _passages(texts: list[bytes], size: int) -> bytes:
    """At most ``size`` bytes from evenly spaced places of all texts, each passage beginning with a word."""
    whole = b" ".join(texts)
    if len(whole) <= size:
        return whole
    places = np.linspace(0, len(whole) - WINDOW, max(size // (WINDOW + 1), 1)).astype(int).tolist()
    return b" ".join(whole[whole.rfind(b" ", 0, p) + 1:p + WINDOW] for p in places)[:size]


def _marking_words(toxic: list[bytes], ordinary: list[bytes], least: int = 4, ratio: float = 15) -> list[bytes]:
    """Words of several toxic documents that are ``ratio`` times as frequent there, the surest last."""
    inside, outside = Counter(), Counter()
    for counts, texts in ((inside, toxic), (outside, ordinary)):
        for text in texts:
            counts.update(set(text.split()))
    odds = {w: ((n + 0.5) / (len(toxic) + 1)) / ((outside[w] + 0.5) / (len(ordinary) + 1))
            for w, n in inside.items() if n >= least and len(w) >= 4}
    return sorted((w for w in odds if odds[w] >= ratio), key=lambda w: (odds[w], w))


def train(texts: list[str], labels: list[int], dictionary_size: int = 160_000) -> ToxicityModel:
    """Builds both dictionaries and calibrates the thresholds' weights on the same texts."""
    plain = [_plain(t) for t in texts]
    model = ToxicityModel(b" ", b" ", np.zeros(2 * len(SAVINGS)), 0.0)
    toxic, ordinary = ([p for p, y in zip(plain, labels) if y == k] for k in (1, 0))
    if not toxic or not ordinary:
        return model
    phrases = _passages(ordinary, dictionary_size)
    marks = b" " + b" ".join(_marking_words(toxic, ordinary)[-2000:]) + b" "
    body = phrases[len(marks):]
    model = ToxicityModel(body + phrases[:len(marks)].ljust(len(marks)), body + marks, model.weights, 0.0)
    x, y = model.features(pa.array(texts, pa.large_string())), np.array(labels, float)
    model.weights, model.intercept = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method."""
    a = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(a.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge, a.T @ (p - y) + ridge @ w)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> ToxicityModel:
    """Learns ``labels.toxic`` from at most ``per_class`` documents of each class."""
    return fitted(docs, labels, "toxic", per_class, train)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that the text is toxic."""
    return docs.withColumn("score", F.arrow_udf(model.score, "double")("text"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
