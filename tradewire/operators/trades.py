"""Envelopes to trades: unnest, rename, type and stamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions.columns import conditions_text, event_time


def flatten_envelopes(envelopes: DataFrame, keep: list[str], data_col: str = "data") -> DataFrame:
    """One row per element of ``data_col``: the ``keep`` columns, ``pos`` (0-based
    index) and the trade as symbol, price, volume, trade_timestamp (epoch
    milliseconds, exact) and trade_conditions (compact JSON text).

    A null or empty array gives no rows. The outer generator plus a filter on
    its own output is used because Spark infers a ``size(data) > 0`` filter
    from a plain explode and pushes it below earlier projections, repeating
    whatever computed ``data`` (such as frame validation) at the scan.
    """
    exploded = (envelopes.select(*keep, F.posexplode_outer(data_col).alias("pos", "_trade"))
                .where(F.col("pos").isNotNull()))
    trade = F.col("_trade")
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        trade["s"].alias("symbol"),
        trade["p"].alias("price"),
        trade["v"].alias("volume"),
        event_time(trade["t"]).alias("trade_timestamp"),
        conditions_text(trade["c"]).alias("trade_conditions"),
    )
