"""Document quality by a small convolutional network over bytes, in numpy.

Learned filters slide over every byte of the text. The document is covered by
chunks that overlap by the filter width less one byte, so no filter position is
lost; each filter's response is max-pooled in its chunk, and the greatest and
the mean chunk response of all filters give one probability. Texts are scored
many at a time on Arrow batches; the trained network is about 100 kB.

Defined cases: null and empty texts have no responses and get the probability of
the intercept alone; texts of any length are read whole; without labelled rows
every document gets the score 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.training import fitted, held_out
from tradewire.llm.words import text_blocks
from tradewire.sources.tables import read_table

WIDTH, FILTERS, CHUNK = 5, 16, 256
PIECE = 1024 * CHUNK  # bytes of a long text in memory at once


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): weight of each byte at each place of a filter
    bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (2 * FILTERS,): of the greatest and the mean chunk response
    intercept: float

    def respond(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Filter responses (ReLU) at every byte; 0 where a filter would leave the document."""
        out = self.filters[0].take(data, 0)
        out += self.bias
        for k in range(1, min(WIDTH, len(data))):
            out[:len(data) - k] += self.filters[k].take(data[k:], 0)
        np.maximum(out, 0, out=out)
        for k in range(1, WIDTH):
            out[np.maximum(offsets[1:] - k, offsets[:-1])[np.diff(offsets) > 0]] = 0
        return out

    def pool(self, responses: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Chunk responses, chunk starts, each chunk's document, and the documents' features."""
        counts = -(-np.diff(offsets) // CHUNK)
        doc = np.repeat(np.arange(len(counts)), counts)
        first = np.concatenate([[0], np.cumsum(counts)])
        starts = offsets[doc] + (np.arange(len(doc)) - first[doc]) * CHUNK
        features = np.zeros((len(counts), 2 * FILTERS), np.float32)
        if not len(doc):
            return np.zeros((0, FILTERS), np.float32), starts, doc, features
        chunks = np.maximum.reduceat(responses, starts)
        full = np.flatnonzero(counts)
        features[full, :FILTERS] = np.maximum.reduceat(chunks, first[full])
        features[full, FILTERS:] = np.add.reduceat(chunks, first[full]) / counts[full, None]
        return chunks, starts, doc, features

    def long_text(self, data: np.ndarray) -> np.ndarray:
        """The features of one text, read in pieces of whole chunks that overlap by a filter's width."""
        greatest, total = np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float64)
        for at in range(0, len(data), PIECE):
            piece = data[at:at + PIECE + WIDTH - 1]
            responses = self.respond(piece, np.array([0, len(piece)]))[:PIECE]
            chunks = np.maximum.reduceat(responses, np.arange(0, len(responses), CHUNK))
            greatest = np.maximum(greatest, chunks.max(0))
            total += chunks.sum(0)
        return np.concatenate([greatest, total / -(-len(data) // CHUNK)])[None].astype(np.float32)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.intercept, -30, 30).astype(np.float64)))

    def score(self, column: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, data, offsets in text_blocks(column, 1 << 15):
            features = self.long_text(data) if len(data) > PIECE else self.pool(self.respond(data, offsets), offsets)[3]
            parts.append(self.probability(features))
        return pa.array(np.concatenate(parts))


def train(texts: list[str], labels: list[int], steps: int = 240, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fits the network by Adam on whole texts in batches of about 128 kB, for about so many steps."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)
    if not texts or len(set(labels)) < 2:
        net.weights[:] = 0
        return net
    params = {"filters": net.filters, "bias": net.bias, "weights": net.weights, "intercept": np.zeros(1, np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step, epochs = 0, max(2, round(steps * (1 << 17) / max(1, sum(len(t.encode()) for t in texts))))
    for epoch in range(min(epochs, steps)):
        order = rng.permutation(len(texts))
        truth = np.array(labels, np.float32)[order]
        for row, data, offsets in text_blocks(pa.array([texts[i] for i in order], pa.large_string()), 1 << 17):
            step += 1
            for k, gradient in _gradients(net, data, offsets, truth[row:row + len(offsets) - 1]).items():
                mean, square = moments[k]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
                params[k] -= rate * (1 - epoch / epochs) * move
            net.intercept = float(params["intercept"][0])
    return net


def _gradients(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
    responses = net.respond(data, offsets)
    chunks, starts, doc, features = net.pool(responses, offsets)
    error = ((net.probability(features) - truth) / len(truth)).astype(np.float32)
    counts = np.maximum(np.bincount(doc, minlength=len(truth)), 1)
    greatest = chunks == features[doc, :FILTERS]
    per_chunk = error[doc, None] * (greatest * net.weights[:FILTERS] + net.weights[FILTERS:] / counts[doc, None])
    # The gradient reaches the one place in a chunk where the filter responded most.
    lengths = np.diff(np.append(starts, len(data)))
    at, which = np.nonzero((responses == np.repeat(chunks, lengths, axis=0)) & (responses > 0))
    chunk = np.searchsorted(starts, at, "right") - 1
    _, first = np.unique(chunk * FILTERS + which, return_index=True)
    at, which, chunk = at[first], which[first], chunk[first]
    flow = per_chunk[chunk, which]
    filters = np.zeros_like(net.filters)
    for k in range(WIDTH):
        np.add.at(filters[k], (data[at + k], which), flow)
    return {"filters": filters, "bias": np.bincount(which, flow, FILTERS).astype(np.float32),
            "weights": features.T @ error + 1e-4 * net.weights, "intercept": np.array([error.sum()], np.float32)}


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ByteNetwork:
    """Learns ``labels.quality`` from at most ``per_class`` documents of each class."""
    return fitted(docs, labels, "quality", per_class, train)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``score``: the probability that the text is of good quality."""
    return docs.withColumn("score", F.arrow_udf(network.score, "double")("text"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
