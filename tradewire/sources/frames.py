"""Feed frames: JSON text landed from the live trade feed.

Validation runs on the JVM: each body is parsed once into a VARIANT, whose
value types are exact (a quoted number stays a string, 1.0 is not an integer,
an integer beyond 64 bits is not a long). A frame is accepted only when every
trade in it is valid; otherwise the whole frame is rejected with the first
failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions.columns import accept_repeated_fields, json_value
from tradewire.operators.partitioning import spread
from tradewire.schemas import ENVELOPE

# Rejection reasons, in the order they are tested.
REASONS = ["malformed", "no_data", "no_type", "bad_trade"]

_NUMERIC = ("BIGINT", "DOUBLE")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    kind = _kind(v)
    return F.coalesce(kind.isin(*_NUMERIC) | kind.startswith("DECIMAL"), F.lit(False))


def _is_kind(v: Column, kind: str) -> Column:
    return F.coalesce(_kind(v) == F.lit(kind), F.lit(False))


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _conditions_ok(c: Column) -> Column:
    """Absent, JSON null, or an array of strings and nulls."""
    items_ok = F.forall(_as_array(c), lambda x: _kind(x).isin("STRING", "VOID"))
    return c.isNull() | F.is_variant_null(c) | F.coalesce(items_ok, F.lit(False))


def _trade_ok(e: Column) -> Column:
    return (_as_object(e).isNotNull()
            & _is_number(_field(e, "p")) & _is_number(_field(e, "v"))
            & _is_kind(_field(e, "s"), "STRING") & _is_kind(_field(e, "t"), "BIGINT")
            & _conditions_ok(_field(e, "c")))


def _trade_struct(e: Column) -> Column:
    """Typed trade of an element; ``try_`` casts because elements of rejected
    frames are typed too before the frame is accepted or rejected."""
    return F.struct(
        F.try_variant_get(e, "$.c", "array<string>").alias("c"),
        F.try_variant_get(e, "$.p", "double").alias("p"),
        F.try_variant_get(e, "$.s", "string").alias("s"),
        F.try_variant_get(e, "$.t", "bigint").alias("t"),
        F.try_variant_get(e, "$.v", "double").alias("v"),
    )


def check_frames(frames: DataFrame, body_col: str = "body") -> DataFrame:
    """All frame columns plus ``reason`` (NULL when accepted) and, for accepted
    frames, the typed envelope as ``data`` and ``type``."""
    return _with_envelope(_examined(frames, body_col), F.col("reason").isNull())


def partly_sound_frames(frames: DataFrame, body_col: str = "body") -> DataFrame:
    """As ``check_frames``, with an envelope for the frames that were rejected for a bad trade
    alone. In their ``data`` each unsound element is NULL, whatever it held."""
    return _with_envelope(_examined(frames, body_col), F.coalesce(F.col("reason") == "bad_trade", F.lit(False)))


def _examined(frames: DataFrame, body_col: str) -> DataFrame:
    """All frame columns plus ``reason``, the parsed body ``_v`` and its elements ``_trades`` (ok, trade).

    Each body is parsed once and each trade element is checked and typed in
    one pass; the three projections keep Catalyst from repeating the work.
    """
    parsed = spread(accept_repeated_fields(frames)).withColumn("_v", json_value(F.col(body_col)))
    v = F.col("_v")
    staged = parsed.withColumn("_is_object", _as_object(v).isNotNull()) \
        .withColumn("_elements", _as_array(v, "$.data")) \
        .withColumn("_type_ok", _is_kind(_field(v, "type"), "STRING"))
    checked = staged.withColumn(
        "_trades", F.transform("_elements", lambda e: F.struct(_trade_ok(e).alias("ok"),
                                                              _trade_struct(e).alias("trade"))))
    reason = (F.when(~F.col("_is_object"), F.lit("malformed"))
              .when(F.col("_elements").isNull(), F.lit("no_data"))
              .when(~F.col("_type_ok"), F.lit("no_type"))
              .when(~F.forall("_trades", lambda x: x["ok"]), F.lit("bad_trade")))
    return checked.withColumn("reason", reason).drop("_is_object", "_elements", "_type_ok")


def _with_envelope(examined: DataFrame, wanted: Column) -> DataFrame:
    """``data`` and ``type`` of the ``wanted`` frames, NULL for the others."""
    return (examined
            .withColumn("data", F.when(wanted, F.transform("_trades", lambda x: F.when(x["ok"], x["trade"])))
                        .cast(ENVELOPE["data"].dataType))
            .withColumn("type", F.when(wanted, F.try_variant_get("_v", "$.type", "string")))
            .drop("_v", "_trades"))


def rejects_of(checked: DataFrame) -> DataFrame:
    """Each rejected frame_id once, with its reason, from ``check_frames`` output."""
    return (checked.where(F.col("reason").isNotNull())
            .select("frame_id", "reason", "received_at")
            .dropDuplicates(["frame_id"]))


def accepted_of(checked: DataFrame, dedupe: bool = True) -> DataFrame:
    """frame_id, received_at, data and type of the accepted frames of
    ``check_frames`` output.

    Accepted frames are kept by an outer generator and a filter on its own
    output, not by a filter on ``reason`` (or a plain generator, from which
    Spark infers one): such a filter is pushed below earlier projections with
    the whole validation inlined, evaluating it twice. ``dedupe`` keeps one
    row per frame_id (a frame landed twice is the same row twice).
    """
    kept = F.when(F.col("reason").isNull(),
                  F.array(F.struct(F.lit(True).alias("_kept"), "frame_id", "received_at", "data", "type")))
    rows = checked.select(F.inline_outer(kept)).where(F.col("_kept")).drop("_kept")
    return rows.dropDuplicates(["frame_id"]) if dedupe else rows


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Each rejected frame_id once, with the first failing reason."""
    return rejects_of(check_frames(frames))


def accepted_envelopes(frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """frame_id, received_at, data and type of every accepted frame."""
    return accepted_of(check_frames(frames), dedupe)
