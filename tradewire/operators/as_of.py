"""Join each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def join_latest_before(rows: DataFrame, others: DataFrame, key: str, at: str, other_at: str, name: str, span_us: int = HOUR_US,
                       times: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``name``: the row of ``others`` of the same ``key`` with the greatest ``other_at`` at or
    before ``at``, as a struct; NULL if there is none. ``others`` has one row for each key and time.

    Both tables are sorted together by key and time span, so a busy key is spread over many tasks. Each span
    of a key starts with the latest row before it, which is found among one row for each key and span.
    ``times`` has ``key`` and ``at`` of all ``rows``, if a table that is cheaper to compute does; it may have more.
    """
    span = F.floor(F.unix_micros(at) / span_us).alias("_span")
    known = others.select(key, F.col(other_at).alias(at), F.struct(*others.columns).alias("_other")).select("*", span)
    latest = known.groupBy(key, "_span").agg(F.max_by("_other", at).alias("_other"))
    asked = (rows if times is None else times).select(key, span).distinct()
    # In a span that both have, the row of ``asked`` comes first and so finds earlier spans only.
    earlier = Window.partitionBy(key).orderBy("_span", F.col("_other").isNotNull())
    of_key = F.when(F.col(key).isNotNull(), F.col("_other"))
    before = (latest.unionByName(asked, allowMissingColumns=True).withColumn("_before", F.last(of_key, ignorenulls=True).over(earlier))
              .where("_other is null and _before is not null").select(key, "_span", F.col("_before").alias("_other")))
    both = (rows.select("*", span, F.lit(True).alias("_asks")).unionByName(known, allowMissingColumns=True)
            .unionByName(before, allowMissingColumns=True))
    # Rows of ``before`` have no time and so come first; at equal times the other table's rows do.
    in_span = Window.partitionBy(key, "_span").orderBy(at, F.col("_asks").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(name, F.last("_other", ignorenulls=True).over(in_span)).where("_asks").select(*rows.columns, name)
