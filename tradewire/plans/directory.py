"""Batch jobs over ticker search requests and the symbol directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewire.operators import symbols
from tradewire.sources.tables import read_table


def symbol_search(spark: SparkSession, root: str) -> DataFrame:
    """Directory symbols whose symbol or description contains each search term."""
    return symbols.search_symbols(read_table(spark, root, "ticker_requests"),
                                  read_table(spark, root, "symbol_directory"))


def ticker_validation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each requested term is exactly a listed symbol."""
    return symbols.validate_terms(read_table(spark, root, "ticker_requests"),
                                  read_table(spark, root, "symbol_directory"))


# Expected-result SQL (DuckDB dialect) over the tables registered as views by name.

SYMBOL_SEARCH_SQL = """
WITH q AS (
    SELECT request_id, term, lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS needle
    FROM ticker_requests),
d AS (SELECT DISTINCT symbol, description FROM symbol_directory)
SELECT DISTINCT q.request_id, q.term, d.symbol
FROM q JOIN d
  ON length(q.needle) > 0
 AND (contains(lower(d.symbol), q.needle) OR coalesce(contains(lower(d.description), q.needle), false))
"""

TICKER_VALIDATION_SQL = """
SELECT request_id, term,
       EXISTS (SELECT 1 FROM symbol_directory d WHERE d.symbol = r.term) AS valid
FROM ticker_requests r
"""
