"""The symbol directory: search, exact validation and subscription filters.

The directory is a dimension table of listed symbols. Validation is an
equi-join on the symbol; search is an equi-join on a shared n-gram followed by
the substring check. Spark broadcasts the directory side when its measured
size is under the broadcast threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions.columns import simple_lower

_GRAM = 3


def listed_symbols(directory: DataFrame) -> DataFrame:
    """Distinct listed symbols (repeated directory rows count once)."""
    return directory.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def mark_listed(rows: DataFrame, directory: DataFrame, column: str = "symbol",
                flag: str = "valid") -> DataFrame:
    """Add ``flag``: true when ``column`` equals a listed symbol byte for byte."""
    listed = listed_symbols(directory).select(F.col("symbol").alias("_listed"),
                                              F.lit(True).alias("_hit"))
    return (rows.join(listed, rows[column] == listed["_listed"], "left")
            .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_listed", "_hit"))


def keep_listed(rows: DataFrame, directory: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows whose ``column`` is a listed symbol; repeated directory rows do not repeat rows."""
    listed = listed_symbols(directory).select(F.col("symbol").alias("_listed"))
    return rows.join(listed, F.col(column) == F.col("_listed"), "left_semi")


def drop_listed(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows whose symbol is not listed (for quarantine)."""
    return rows.join(listed_symbols(directory), "symbol", "left_anti")


def split_listed(rows: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose symbol is listed, rows whose symbol is not) for storing and quarantine."""
    return keep_listed(rows, directory), drop_listed(rows, directory)


def subscribe(trades: DataFrame, symbols: list[str]) -> DataFrame:
    """Trades of the given symbols, compared byte for byte; an empty list keeps none."""
    if not symbols:
        return trades.where(F.lit(False))
    return trades.where(F.col("symbol").isin(list(symbols)))


def subscribe_envelopes(envelopes: DataFrame, symbols: list[str], data_col: str = "data") -> DataFrame:
    """Envelopes with their trades of unsubscribed symbols removed (byte-exact
    match), before any unnesting; positions of kept trades are renumbered."""
    wanted = F.array(*[F.lit(s) for s in symbols]) if symbols else F.array().cast("array<string>")
    return envelopes.withColumn(data_col, F.filter(data_col, lambda t: F.array_contains(wanted, t["s"])))


def validate_terms(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Each request with ``valid``: the term is exactly a listed symbol."""
    return mark_listed(requests, directory, column="term", flag="valid") \
        .select("request_id", "term", "valid")


def subscription(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct requested terms that validate exactly: the symbols to subscribe."""
    terms = requests.select(F.col("term").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    return terms.join(listed_symbols(directory), "symbol", "left_semi")


def search_symbols(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """For each request, the distinct directory symbols whose symbol or
    description contains the trimmed term, both lower-cased (simple mapping).

    A null or blank term matches nothing. Terms are joined to directory rows
    on a shared n-gram (the term's first n-gram, n = min(3, its length))
    before the substring check, so no term is compared with every row.
    """
    terms = (requests.select("request_id", "term",
                             simple_lower(F.regexp_replace("term", r"(?U)^\s+|\s+\z", "")).alias("_q"))
             .where(F.length("_q") > 0))
    entries = (directory.select("symbol", "description").distinct()
               .select("symbol", simple_lower(F.col("symbol")).alias("_s"),
                       simple_lower(F.col("description")).alias("_d")))
    found = F.col("_s").contains(F.col("_q")) | F.coalesce(F.col("_d").contains(F.col("_q")), F.lit(False))
    return _gram_join(terms, entries).where(found).select("request_id", "term", "symbol").distinct()


def _grams(text: Column, size: int) -> Column:
    """All substrings of ``text`` of exactly ``size`` characters."""
    text = F.coalesce(text, F.lit(""))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.filter(F.transform(starts, lambda i: F.substring(text, i, size)),
                    lambda g: F.length(g) == size)


def _gram_join(terms: DataFrame, entries: DataFrame) -> DataFrame:
    """Candidate pairs sharing the term's first n-gram (n = min(3, term length))."""
    probe = terms.withColumn("_g", F.substring("_q", 1, _GRAM))
    every_gram = F.array_distinct(F.flatten(F.array(
        *[_grams(F.col(c), size) for size in range(1, _GRAM + 1) for c in ("_s", "_d")])))
    index = entries.select("symbol", "_s", "_d", F.explode(every_gram).alias("_g"))
    return probe.join(index, "_g")
