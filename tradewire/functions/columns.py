"""Scalar column expressions shared by the trade and counter jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest epoch-millisecond magnitude whose microsecond timestamp fits 64 bits.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def event_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, exactly (no detour through double)."""
    return F.when(epoch_ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(epoch_ms))


def epoch_ms(ts: Column) -> Column:
    """Timestamp to whole epoch milliseconds, floored."""
    return F.unix_millis(ts)


def trade_notional(price: Column, volume: Column) -> Column:
    """Traded value of one trade: price times volume."""
    return price * volume


def conditions_text(conditions: Column) -> Column:
    """Condition list as compact JSON text: NULL, ``[]`` and null elements stay distinct."""
    return F.to_json(conditions)


def json_encode(value: Column) -> Column:
    """A value as UTF-8 JSON bytes (the counter producers' message format).

    Any Spark value is written as the JSON text ``to_json`` gives it inside a
    one-element array, without the brackets: numbers stay bare, strings are
    quoted and escaped, NULL becomes ``null``.
    """
    wrapped = F.to_json(F.array(value))
    return F.encode(wrapped.substr(F.lit(2), F.length(wrapped) - 2), "UTF-8")


def accept_repeated_fields(rows: DataFrame) -> DataFrame:
    """``rows``, with their session set to parse JSON objects that repeat a field name.

    A streaming batch has a session of its own, so jobs call this for each batch.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows


def json_value(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when it is not exactly one JSON document.

    The parser stops behind the first document, so the text is parsed as the
    first of two array elements; the second, its hash, is there only if nothing
    else follows the document. Objects may repeat a field name if the rows come from
    ``accept_repeated_fields``; the last value counts.
    """
    mark = F.md5(F.encode(text, "UTF-8"))
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == mark, F.try_variant_get(parsed, "$[0]", "variant"))


# A JSON string, kept as group 1, or white space outside of one.
_STRING_OR_SPACE = r"""("(?:[^"\\]++|\\.)*+")|[ \t\n\r]+"""


def json_compact(text: Column) -> Column:
    """A JSON document without the white space outside its strings, else as it
    was written; NULL when the text is not JSON."""
    return F.when(json_value(text).isNotNull(), F.regexp_replace(text, _STRING_OR_SPACE, "$1"))


# A JSON integer, with the white space JSON allows around a value. ``\\z`` (not
# ``$``) so that no trailing line terminator slips through.
_JSON_INTEGER = r"^[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*\z"


def json_integer(payload: Column) -> Column:
    """UTF-8 JSON integer payload to a 64-bit long; NULL when it is anything else.

    NULL, empty, malformed, fractional (``17.5``), quoted (``"17"``), JSON
    ``null`` and out-of-range values all give NULL.
    """
    digits = F.regexp_extract(payload.cast("string"), _JSON_INTEGER, 1)
    return digits.try_cast("bigint")


def simple_lower(text: Column) -> Column:
    """Lower-case with Unicode simple case mapping.

    Spark's ``lower`` uses full, context-sensitive mapping, which differs from
    the simple mapping only for capital I with dot above (to ``i`` plus a
    combining dot) and capital sigma (to final sigma at a word end); both are
    mapped to their single simple lower-case letters first.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))
