"""Decoding and encoding of push-message protobuf payloads.

The push message is a proto2 message with six required fields:
1 messageId (string), 2 taskId (string), 3 targetType (int32), 4 targetValue
(string), 5 pushType (int32), 6 targetCount (int32).

A payload decodes only when its bytes are a complete, well-formed encoding and
all six fields are present. Unknown fields are skipped, the last occurrence of a
repeated field wins, field order does not matter, and invalid UTF-8 in a string
becomes one U+FFFD per invalid byte. Encoding writes each field once in field
number order, negative int32 values as ten-byte varints.

The wire format work is a small per-payload helper that runs inside Arrow-batched
pandas UDFs; Spark partitions the records and keeps every other column in the JVM.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Field number, name and kind of the push message, in field-number order.
PUSH_FIELDS = [
    (1, "messageId", "string"),
    (2, "taskId", "string"),
    (3, "targetType", "int32"),
    (4, "targetValue", "string"),
    (5, "pushType", "int32"),
    (6, "targetCount", "int32"),
]

PUSH_MESSAGE = T.StructType(
    [T.StructField(name, T.StringType() if kind == "string" else T.IntegerType())
     for _, name, kind in PUSH_FIELDS])

DECODED = T.StructType([T.StructField("ok", T.BooleanType(), False)] + PUSH_MESSAGE.fields)

# Each byte that is not part of valid UTF-8 decodes to a lone surrogate U+DC80..U+DCFF
# under "surrogateescape"; these are then replaced one for one by U+FFFD.
_INVALID_BYTES = {code: "\ufffd" for code in range(0xDC80, 0xDD00)}


def utf8_text(data: bytes) -> str:
    """UTF-8 text with one U+FFFD per invalid byte."""
    return data.decode("utf-8", "surrogateescape").translate(_INVALID_BYTES)


class MalformedPayload(ValueError):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    result = 0
    shift = 0
    n = len(buf)
    while True:
        if i >= n or shift >= 70:
            raise MalformedPayload("truncated or overlong varint")
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, i
        shift += 7


def _skip_group(buf: bytes, i: int, field: int) -> int:
    while True:
        key, i = _varint(buf, i)
        wire = key & 7
        if wire == 4:
            if key >> 3 != field:
                raise MalformedPayload("mismatched end group")
            return i
        i = _skip(buf, i, key >> 3, wire)


def _skip(buf: bytes, i: int, field: int, wire: int) -> int:
    if wire == 0:
        return _varint(buf, i)[1]
    if wire == 1:
        i += 8
    elif wire == 2:
        size, i = _varint(buf, i)
        i += size
    elif wire == 5:
        i += 4
    elif wire == 3:
        return _skip_group(buf, i, field)
    else:
        raise MalformedPayload(f"wire type {wire}")
    if i > len(buf):
        raise MalformedPayload("truncated field")
    return i


_KINDS = {number: (name, kind) for number, name, kind in PUSH_FIELDS}


def decode_push(buf: bytes | None) -> dict | None:
    """The six fields of one payload, or None when it is malformed or incomplete."""
    if buf is None:
        return None
    buf = bytes(buf)
    out: dict = {}
    i = 0
    n = len(buf)
    try:
        while i < n:
            key, i = _varint(buf, i)
            field, wire = key >> 3, key & 7
            if field == 0:
                raise MalformedPayload("field number 0")
            spec = _KINDS.get(field)
            if spec and spec[1] == "string" and wire == 2:
                size, i = _varint(buf, i)
                if i + size > n:
                    raise MalformedPayload("truncated string")
                out[spec[0]] = utf8_text(buf[i:i + size])
                i += size
            elif spec and spec[1] == "int32" and wire == 0:
                raw, i = _varint(buf, i)
                raw &= 0xFFFFFFFF
                out[spec[0]] = raw - (1 << 32) if raw >= 1 << 31 else raw
            else:
                i = _skip(buf, i, field, wire)
    except (MalformedPayload, RecursionError):  # groups nested too deeply are malformed too
        return None
    if len(out) != len(PUSH_FIELDS):
        return None
    return out


def _put_varint(out: bytearray, value: int) -> None:
    value &= 0xFFFFFFFFFFFFFFFF
    while value >= 0x80:
        out.append((value & 0x7F) | 0x80)
        value >>= 7
    out.append(value)


def encode_push(row: dict) -> bytes:
    """The proto2 encoding of one message; every field is required."""
    out = bytearray()
    for number, name, kind in PUSH_FIELDS:
        value = row[name]
        if value is None:
            raise ValueError(f"required field {name} is null")
        if kind == "string":
            data = value.encode("utf-8")
            _put_varint(out, number << 3 | 2)
            _put_varint(out, len(data))
            out += data
        else:
            _put_varint(out, number << 3)
            _put_varint(out, int(value))
    return bytes(out)


@F.pandas_udf(DECODED)
def _decode_udf(values: pd.Series) -> pd.DataFrame:
    decoded = [decode_push(v) for v in values]
    columns = {"ok": pd.Series([d is not None for d in decoded], dtype=bool)}
    for _, name, kind in PUSH_FIELDS:
        data = [None if d is None else d[name] for d in decoded]
        columns[name] = pd.Series(data, dtype="Int32" if kind == "int32" else object)
    return pd.DataFrame(columns)


@F.pandas_udf(T.BinaryType())
def _encode_udf(message: pd.DataFrame) -> pd.Series:
    return pd.Series([encode_push(r) for r in message.to_dict("records")], dtype=object)


def decode_push_column(value: Column) -> Column:
    """Struct ``ok`` plus the six message fields; ``ok`` is false for undecodable payloads."""
    return _decode_udf(value)


def encode_push_column(*fields: Column) -> Column:
    """Protobuf payload of the six message fields, given in field-number order."""
    return _encode_udf(F.struct(*fields))


def decode_push_records(records: DataFrame) -> DataFrame:
    """Topic records with a decoded ``m`` struct column added."""
    return records.withColumn("m", decode_push_column(F.col("value")))
