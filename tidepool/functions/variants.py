"""Typed fields of parsed JSON, without conversion between JSON types."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)\z"


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the session parse JSON objects that name a field twice; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_field(document: Column, path: str, data_type: T.DataType) -> Column:
    """The value at ``path`` if its JSON type fits ``data_type``, else NULL.

    Strings fit text, numbers fit floating-point types, and integers within range fit integer
    types. A number in quotes fits no number type.
    """
    value = F.try_variant_get(document, path, "variant")
    kind = F.schema_of_variant(value)
    if isinstance(data_type, T.StringType):
        fits = kind == "STRING"
    elif isinstance(data_type, T.IntegralType):
        fits = kind == "BIGINT"
    else:
        fits = kind.rlike(NUMERIC_VARIANT)
    return F.when(fits, F.try_variant_get(value, "$", data_type.simpleString()))


def json_object(document: Column, path: str, fields: T.StructType) -> Column:
    """The JSON object at ``path`` as a struct of typed fields; NULL if there is no object."""
    kind = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    columns = [json_field(document, f"{path}.{f.name}", f.dataType).alias(f.name) for f in fields.fields]
    return F.when(kind.startswith("OBJECT"), F.struct(*columns))
