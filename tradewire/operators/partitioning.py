"""Partitioning helpers for CPU-heavy per-record stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch input that has fewer partitions than the cluster has
    cores, so that CPU-heavy per-record work (payload decoding) uses them all.

    Large inputs already arrive in many file splits and are returned unchanged,
    without a shuffle; streaming inputs are returned unchanged too.
    """
    if df.isStreaming:
        return df
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep their plan
        return df
    return df if have >= want else df.repartition(want)
