"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

Each document gets counts of words, symbols, repeated lines and repeated word
windows, transformed to a vector of five statistics. For every pair of language
and source the minimum covariance determinant estimate gives the centre and
spread of its ordinary documents: starting from medians, each concentration step
fits mean and covariance to the documents nearest to the last fit. A document
too far from its group, by Mahalanobis distance, is rejected.

All sums are combined before they are shuffled, so a group may hold any share of
the documents. Defined cases: null and empty texts have no words and fail the
fixed limits; null is a language and a source of its own; documents that fail
the fixed limits take no part in the estimates; a group of few documents leans on
the estimate over all groups; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm.storage import small_side, stored
from tradewire.llm.words import is_space, mix, span_hashes, text_blocks, window_hashes, word_bounds
from tradewire.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_N = 5  # length of the statistic vector
_PAIRS = list(combinations_with_replacement(range(_N), 2))
#: Variances below these are treated as these: no document is odd for a difference so small.
_LEAST_VARIANCE = np.array([0.3, 0.01, 0.05, 0.3, 0.3])


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _distinct(keys: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Number of different keys in each document."""
    _, first = np.unique(keys ^ mix(doc.astype(np.uint64)), return_index=True)
    return np.bincount(doc[first], minlength=n)


def _block_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    starts, ends, first_word = word_bounds(data, offsets)
    n_words = np.diff(first_word)
    chars = (data & 0xC0) != 0x80  # the first byte of each character

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_doc = np.sort(np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts[filled], line_ends[filled], lower=False)
    n_dup_lines = np.bincount(line_doc[filled], minlength=n) - _distinct(lines, line_doc[filled], n)

    doc = np.repeat(np.arange(n), n_words)
    windows = window_hashes(span_hashes(data, starts, ends, lower=False), 3)
    whole = np.flatnonzero(doc[:len(windows)] == doc[2:])
    keys = windows[whole] ^ mix(doc[whole].astype(np.uint64))
    bucket = (keys & np.uint64(0xFFFFF)).astype(np.int64)
    shared = np.flatnonzero(np.bincount(bucket, minlength=1 << 20)[bucket] > 1)  # alone in its bucket: not repeated
    _, which, times = np.unique(keys[shared], return_inverse=True, return_counts=True)
    again = whole[shared[times[which] > 1]]
    repeated = np.zeros(len(doc), bool)
    for k in range(3):
        repeated[again + k] = True
    return np.stack([n_words, _per_document(chars & ~is_space(data), offsets),
                     _per_document(_SYMBOL[data], offsets), n_dup_lines, np.bincount(doc[repeated], minlength=n)])


def _count(column: pa.Array) -> pa.Array:
    blocks = [_block_counts(data, offsets) for _, data, offsets in text_blocks(column)]
    rows = np.concatenate([np.zeros((len(COUNTS), 0), np.int64), *blocks], axis=1).astype(np.int64)
    return pa.StructArray.from_arrays([pa.array(r) for r in rows], COUNTS)


def text_counts(text: Column) -> Column:
    """Struct of the counts of one text.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters of
    ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in three-word windows that occur more than once.
    """
    return F.arrow_udf(_count, ", ".join(f"{c} long" for c in COUNTS))(text)


def _statistics() -> list[Column]:
    """The transformed statistics: length, word length, symbols, repeated lines, repeated words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return [F.log(words), F.log(chars / words), F.log1p(100 * F.col("n_symbols") / chars),
            F.log1p(F.col("n_dup_lines").cast("double")), F.log1p(100 * F.col("n_repeat_words") / words)]


def _fit(means: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Inverse covariance, variances kept above their least, from means and mean products."""
    covariance = np.empty((len(means), _N, _N))
    for k, (i, j) in enumerate(_PAIRS):
        covariance[:, i, j] = covariance[:, j, i] = products[:, k] - means[:, i] * means[:, j]
    lift = np.maximum(_LEAST_VARIANCE - np.einsum("gii->gi", covariance), 0)
    return np.linalg.inv(covariance + lift[:, :, None] * np.eye(_N) + 1e-6 * np.eye(_N))


def _estimator(pooled: list[float], lean: float):
    """Arrow function: (documents, sums) of each group to its mean and inverse covariance."""
    base = np.array(pooled[1:]) / max(pooled[0], 1)

    def estimate(count: pa.Array, sums: pa.Array) -> pa.Array:
        n = np.asarray(count, float)[:, None]
        totals = np.asarray(sums.flatten(), float).reshape(len(n), -1)
        moments = (totals + lean * base) / (n + lean)
        inverse = _fit(moments[:, :_N], moments[:, _N:]).reshape(len(n), -1)
        return pa.array(list(np.hstack([moments[:, :_N], inverse])), pa.list_(pa.float64()))

    return F.arrow_udf(estimate, "array<double>")


def _distance(x: str, fit: str) -> Column:
    """Squared Mahalanobis distance; ``fit`` holds the mean, then the inverse covariance."""
    off = [F.get(x, F.lit(i)) - F.get(fit, F.lit(i)) for i in range(_N)]
    terms = [(1 if i == j else 2) * F.get(fit, F.lit(_N + i * _N + j)) * off[i] * off[j] for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with what ``groups`` says of its language and source."""
    renamed = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(small_side(renamed), same, "left").drop("_lang", "_source")


def group_estimates(vectors: DataFrame, steps: int = 3, core: float = 0.75, lean: float = 30) -> DataFrame:
    """(lang, source, fit, scale) from rows (lang, source, x).

    ``core`` is the share of a group's documents that the estimate rests on, and
    ``lean`` the weight, in documents, of the estimate over all groups. ``scale``
    makes the median squared distance that of a normal distribution.
    """
    x = [F.get("x", F.lit(i)) for i in range(_N)]
    middle = [F.percentile_approx(v, 0.5, 1000) for v in x]
    near = _grouped(vectors, stored(vectors.groupBy("lang", "source").agg(F.array(*middle).alias("_middle"))))
    off = [(v - F.get("_middle", F.lit(i))) ** 2 / float(_LEAST_VARIANCE[i]) for i, v in enumerate(x)]
    near = near.withColumn("_d", sum(off[1:], off[0]))
    for _ in range(steps):
        limits = stored(near.groupBy("lang", "source").agg(F.percentile_approx("_d", core, 1000).alias("_limit")))
        inner = _grouped(near, limits).where(F.col("_d") <= F.col("_limit"))
        sums = stored(inner.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("_n"), F.array(*[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in _PAIRS]).alias("_sums")))
        pooled = sums.agg(F.sum("_n"), *[F.sum(F.get("_sums", F.lit(k))) for k in range(_N + len(_PAIRS))]).first()
        fits = stored(sums.select("lang", "source", _estimator([float(v or 0) for v in pooled], lean)("_n", "_sums").alias("fit")))
        near = _grouped(vectors, fits).withColumn("_d", _distance("x", "fit"))
    spread = near.groupBy("lang", "source").agg(F.percentile_approx("_d", 0.5, 1000).alias("_median"))
    return stored(_grouped(fits, stored(spread)).select(
        "lang", "source", "fit", F.greatest(F.col("_median") / 4.35, F.lit(1.0)).alias("scale")))


def judge_quality(docs: DataFrame, cutoff: float = 60.0) -> DataFrame:
    """All columns of ``docs`` but the text, with the counts, ``base_failed``, ``distance`` and ``kept``.

    The fixed limits ask for 50 words, at most half of them in repeated windows.
    ``distance`` is the scaled squared distance from the group, null where they failed.
    """
    docs = docs.drop(*COUNTS, "base_failed", "distance", "kept", "_counts")
    counted = stored(docs.withColumn("_counts", text_counts(F.col("text"))).drop("text")).select("*", "_counts.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumn("x", F.when(~failed, F.array(*_statistics())))
    fits = group_estimates(counted.where("x is not null").select("lang", "source", "x"))
    near = F.coalesce(_distance("x", "fit") / F.col("scale"), F.lit(0.0)) <= cutoff
    return (_grouped(counted, fits).withColumn("kept", ~F.col("base_failed") & near)
            .withColumn("distance", _distance("x", "fit") / F.col("scale")).drop("_counts", "x", "fit", "scale"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
