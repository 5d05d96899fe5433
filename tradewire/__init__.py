"""tradewire: market-trade feeds and partitioned message logs on Spark.

Batch and streaming jobs that validate and flatten trade feeds, decode and
encode the binary trade envelope, keep keyed and history tables for serving,
compute cumulative and windowed averages of traded value, check symbols against
a directory, and relay, replay, sort and archive partitioned message logs.

Every transform is a ``DataFrame -> DataFrame`` function shared by batch and
streaming; reading and writing stay at the edges (``sources`` and
``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
