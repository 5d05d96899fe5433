"""Trade envelopes in topic records: binary Avro values as DataFrame columns.

The topics carry bare Avro datums (no container header and no schema id). Spark
partitions and retries the work; its tasks decode or encode a whole Arrow batch
at once (``tradewire.functions.envelopes``).
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tradewire.functions.envelopes import decode, encode
from tradewire.operators.partitioning import spread
from tradewire.schemas import ENVELOPE


def _mapped(rows: DataFrame, used: list[str], keep: list[str], added: list[T.StructField], columns) -> DataFrame:
    """``keep`` and the columns that ``columns`` makes of a batch; it also says which rows stay (None: all)."""
    schema = T.StructType([rows.schema[c] for c in keep] + added)

    def run(batches):
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            made, picked = columns(batch)
            kept = batch if picked is None else batch.filter(picked)
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in keep), *made], schema=arrow_schema)

    return spread(rows.select(*dict.fromkeys(keep + used))).mapInArrow(run, schema)


def decode_payloads(records: DataFrame, keep: list[str], value_col: str = "value", ok_col: str = "ok") -> DataFrame:
    """Decode ``value_col`` of every record.

    Returns ``keep`` columns, ``ok_col`` (true when the value is non-null and
    exactly one envelope with all bytes consumed), ``data`` and ``type``, both
    null when the record does not decode.
    """
    added = [T.StructField(ok_col, T.BooleanType(), False), *ENVELOPE.fields]
    return _mapped(records, [value_col], keep, added, lambda batch: (decode(batch.column(value_col)), None))


def encode_payloads(rows: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """Encode ``data`` and ``type`` of each row as one binary datum in ``value_col``."""
    return _mapped(rows, ["data", "type"], keep, [T.StructField(value_col, T.BinaryType(), True)],
                   lambda batch: ([encode(batch.column("data"), batch.column("type"))], None))


def reencode_payloads(records: DataFrame, keep: list[str], value_col: str = "value", out_col: str = "reencoded") -> DataFrame:
    """Decode each value and encode the envelope again, in one pass.

    Returns ``keep`` columns, ``out_col`` (the datum written back, non-empty
    arrays as one block) and ``same`` (byte-equal to the original). Values
    that do not decode give no row.
    """
    def columns(batch: pa.RecordBatch):
        ok, data, kind = decode(batch.column(value_col))
        again = encode(data.filter(ok), kind.filter(ok))
        return [again, pc.equal(again, batch.column(value_col).filter(ok))], ok

    return _mapped(records, [value_col], keep, [T.StructField(out_col, T.BinaryType(), True), T.StructField("same", T.BooleanType(), True)], columns)
