"""Lenient decoding of JSON order payloads into typed columns.

A payload is accepted when it is UTF-8 text holding one JSON object; anything
else (NULL, empty, invalid UTF-8, invalid JSON, arrays and scalars) is rejected.
Inside an accepted object a missing, null or badly typed field gives NULL:

* ``user_id``: a JSON string as is, a number or boolean as its JSON text, so ``12.50`` stays ``12.50``.
* ``order_amount``: a JSON number, or a string holding a decimal number.
* ``log_ts``: a string ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` between date
  and time and an optional fraction of up to nine digits, truncated to
  milliseconds; zone suffixes, invalid dates and numbers give NULL.

Of a field that occurs twice the last value counts.

Everything is built from Spark SQL expressions (variant parsing), so decoding
runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .variants import NUMERIC_VARIANT, accept_repeated_names

# Field names of the order payload and the variant struct they are read into.
ORDER_STRUCT = "struct<user_id:variant,order_amount:variant,log_ts:variant,channel:variant>"

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})([.]([0-9]{1,9}))?\z"


def _before_digest(value: Column, digest: Column) -> Column:
    """The payload parsed as the first of two array elements, the second being its digest."""
    text = value.cast("string")
    return F.when(value.isNotNull() & F.is_valid_utf8(text),
                  F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))))


def _object_of(pair: Column, digest: Column, fields: str) -> Column:
    return F.when(F.try_variant_get(pair, "$[1]", "string") == digest, F.try_variant_get(pair, "$[0]", fields))


def payload_object(value: Column, fields: str = ORDER_STRUCT) -> Column:
    """The payload's top-level JSON object as a struct of variants, else NULL.

    The parser ignores what follows the first value. So the payload is parsed as the first of
    two array elements, before its own digest: only after a single value is the digest the second one.
    """
    digest = F.md5(value)
    return _object_of(_before_digest(value, digest), digest, fields)


def with_payload_object(records: DataFrame, fields: str = ORDER_STRUCT) -> DataFrame:
    """``records`` with ``_o``, the ``payload_object`` of ``value``.

    Digest and parsed payload have projections of their own, so that each is computed once per record.
    """
    digest, pair = F.col("_digest"), F.col("_pair")
    parsed = records.withColumn("_digest", F.md5("value")).withColumn("_pair", _before_digest(F.col("value"), digest))
    return parsed.select(*records.columns, _object_of(pair, digest, fields).alias("_o"))


# Strings, brackets, colons, commas, and what lies between them.
TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]:,]|[^\s{}\[\]:,"]+)'


def top_level_token(text: Column, field: str) -> Column:
    """The value of a top-level field exactly as the JSON object writes it, for values of a single token.

    The tokens are folded from left to right, with the depth of brackets and the last field name.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("last"), F.lit("").alias("name"),
                     F.lit(None).cast("string").alias("found"))

    def step(done: Column, token: Column) -> Column:
        top = done["depth"] == 1
        name = done["name"]
        # Letters of a name may be escaped.
        named = F.when(name.contains("\\"), F.try_variant_get(F.try_parse_json(name), "$", "string") == field).otherwise(
            name == f'"{field}"')
        change = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct((done["depth"] + change).alias("depth"), token.alias("last"),
                        F.when(top & (token == ":"), done["last"]).otherwise(name).alias("name"),
                        F.when(top & (done["last"] == ":") & named, token).otherwise(done["found"]).alias("found"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(1)), start, step, lambda done: done["found"])


def field_parts(field: str) -> Column:
    """The JSON type of a field of ``_o`` and its value as a string."""
    v = F.col(f"_o.{field}")
    return F.struct(F.schema_of_variant(v).alias("kind"), F.try_variant_get(v, "$", "string").alias("text"))


def json_text(kind: Column, text: Column, payload: Column, field: str) -> Column:
    """A JSON string as is, a number or boolean as ``payload`` writes it; objects, arrays, null: NULL."""
    return (F.when(kind == "STRING", text)
            .when(kind.rlike(NUMERIC_VARIANT), top_level_token(payload, field))
            .when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), text))


def json_decimal_number(kind: Column, text: Column, v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double."""
    return (F.when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))
             .when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "double")))


def json_timestamp_ms(kind: Column, text: Column) -> Column:
    """A local date-time string as TIMESTAMP_NTZ truncated to milliseconds."""
    # The pattern fixes where date, time and fraction stand.
    fraction = F.rpad(F.substring(text, 21, 3), 3, "0")
    canonical = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("."), fraction)
    return F.when((kind == "STRING") & text.rlike(TIMESTAMP_TEXT), canonical.try_cast("timestamp_ntz"))


RECORD_ID = ["topic", "partition", "offset"]


def decode_orders(records: DataFrame, channel: bool = False) -> DataFrame:
    """Topic records with ``order``: the decoded fields, or NULL for a rejected payload.

    The payload is parsed once per record, in a projection; callers keep or drop
    records with a generator over ``order`` (zero or one row per record), which the
    optimizer cannot move below the parse. ``channel`` adds the sales channel to the fields.
    """
    accept_repeated_names(records.sparkSession)
    payload = F.col("value").cast("string")
    names = ["user_id", "order_amount", "log_ts", *(["channel"] if channel else [])]
    parsed = with_payload_object(records.select("topic", "partition", "offset", "value"))
    fields = parsed.select("*", *[field_parts(name).alias(f"_{name}") for name in names])
    part = lambda name: (F.col(f"_{name}.kind"), F.col(f"_{name}.text"))
    extra = [json_text(*part("channel"), payload, "channel").alias("channel")] if channel else []
    order = F.when(F.col("_o").isNotNull(), F.struct(
        json_text(*part("user_id"), payload, "user_id").alias("user_id"),
        json_decimal_number(*part("order_amount"), F.col("_o.order_amount")).alias("order_amount"),
        json_timestamp_ms(*part("log_ts")).alias("log_ts"), *extra))
    return fields.select("topic", "partition", "offset", "value", order.alias("order"))


def accepted_orders(records: DataFrame, dedupe: bool = True, channel: bool = False) -> DataFrame:
    """Decoded order rows of the accepted payloads: partition, offset, user_id, order_amount, log_ts[, channel].

    With ``dedupe`` a record read twice (same topic, partition and offset) gives one
    row. A re-read record is an exact copy, so copies are dropped after decoding with
    a hash-aggregated ``distinct`` over the small decoded rows: the exchange carries
    no payloads, and the copies are combined before it.
    """
    decoded = decode_orders(records, channel)
    # The record id passes through the generator unchanged, so an exchange on it
    # before decoding still serves the grouping below.
    rows = decoded.select(*RECORD_ID, F.explode(F.filter(F.array("order"), lambda o: o.isNotNull()))
                          .alias("o")).select(*RECORD_ID, "o.*")
    if dedupe:
        rows = rows.distinct()
    return rows.drop("topic")


def rejected_orders(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records whose payload is not a JSON object: partition, offset and the raw value."""
    decoded = decode_orders(records)
    raw = F.struct("value")
    rows = decoded.select(*RECORD_ID, F.explode(F.filter(F.array(F.when(F.col("order").isNull(), raw)),
                                                         lambda o: o.isNotNull())).alias("r")
                          ).select(*RECORD_ID, "r.value")
    if dedupe:
        rows = rows.distinct()
    return rows.drop("topic")
