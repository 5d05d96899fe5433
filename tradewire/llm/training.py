"""Labelled samples for the text classifiers, and the split that holds rows out."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.llm.storage import discard, stored


def held_out() -> Column:
    """True for the fifth of all documents that no classifier may learn from (by doc_id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame, label: str, per_class: int, train: Callable[[list[str], list[int]], Any]) -> Any:
    """The model that ``train(texts, labels)`` makes of at most ``per_class`` learnable documents of each class.

    One task reads the whole texts of this sample and trains; the driver receives the model alone.
    Documents are chosen by the hash of their doc_id, so every run picks the same. Rows without a
    label, a doc_id or a text are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(~held_out() & F.col("label").isin(0, 1))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    picked = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    ids = stored(picked[0].union(picked[1]).groupBy("doc_id").agg(F.min("label").alias("label")))
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
              .dropDuplicates(["doc_id"]).select("doc_id", "text", "label"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int64())])).sort_by("doc_id")
        model = train(rows["text"].to_pylist(), rows["label"].to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    row = sample.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("long")).repartition(1).mapInArrow(learn, "model binary").first()
    discard(ids)
    return pickle.loads(row.model) if row else train([], [])
