"""Batch jobs over the counter topic (table ``counter_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewire.operators import counters
from tradewire.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "counter_log")


def ascent_check(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: whether decoded values ascend in offset order."""
    return counters.counter_ascent(_records(spark, root))


def sorted_counters(spark: SparkSession, root: str) -> DataFrame:
    """All decodable counter values in ascending order, numbered."""
    return counters.sort_counters(_records(spark, root))


# Expected-result SQL (DuckDB dialect) over the tables registered as views by name.
# A value is kept when its UTF-8 text is a JSON integer that fits 64 bits.

_DECODED = """
    SELECT "partition", "offset", "timestamp",
           CASE WHEN regexp_full_match(decode(value), '[ \\t\\n\\r]*-?(0|[1-9][0-9]*)[ \\t\\n\\r]*')
                THEN TRY_CAST(trim(decode(value), ' \\t\\n\\r') AS BIGINT) END AS value
    FROM counter_log
"""

ASCENT_CHECK_SQL = f"""
WITH d AS ({_DECODED}),
k AS (SELECT *, lag(value) OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
      FROM d WHERE value IS NOT NULL)
SELECT a."partition", a.kept, a.set_aside, a.first_value, a.last_value,
       coalesce(b.repeats, 0) AS repeats, coalesce(b.descents, 0) AS descents,
       coalesce(b.descents, 0) = 0 AS ascending
FROM (SELECT "partition", count(value) AS kept, count(*) - count(value) AS set_aside,
             arg_min(value, "offset") FILTER (WHERE value IS NOT NULL) AS first_value,
             arg_max(value, "offset") FILTER (WHERE value IS NOT NULL) AS last_value
      FROM d GROUP BY "partition") a
LEFT JOIN (SELECT "partition", count(*) FILTER (WHERE value = prev) AS repeats,
                  count(*) FILTER (WHERE value < prev) AS descents
           FROM k GROUP BY "partition") b USING ("partition")
"""

SORTED_COUNTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY value, "timestamp", "partition", "offset") - 1 AS position,
       value, "partition", "offset"
FROM ({_DECODED}) WHERE value IS NOT NULL
"""
