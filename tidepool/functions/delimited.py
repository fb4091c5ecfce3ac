"""Strict parsing of comma-separated user and behavior lines.

A line is split on every comma and trailing empty fields are removed, so ``12,``
has one field. There is no quoting and no trimming. An integer field is an
optional sign and ASCII digits within the signed 64-bit range; ``' 12'``,
``'12.0'`` and ``'x12'`` are not integers. Fields beyond the required ones are
ignored.

Every line gets a reject reason or NULL; the first failing check wins:
``not_an_integer`` when field 1 is missing or not an integer; for behaviors
``too_few_fields`` when field 2 is missing and ``not_an_integer`` when it is not
an integer; ``too_few_fields`` when the last required field is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
TRAILING_EMPTY_FIELDS = r",+\z"


def split_fields(line: Column) -> Column:
    """Fields of a line, with trailing empty fields removed."""
    return F.split(F.regexp_replace(line, TRAILING_EMPTY_FIELDS, ""), ",", -1)


def strict_long(text: Column) -> Column:
    """The text as BIGINT when it is a signed decimal integer within 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def _fields(lines: DataFrame, required: int) -> DataFrame:
    fields = split_fields(F.col("line"))
    cols = [F.get(fields, i).alias(f"_f{i + 1}") for i in range(required)]
    return lines.select("seq", "line", F.size(fields).alias("_n"), *cols)


def annotate_user_lines(lines: DataFrame) -> DataFrame:
    """User lines with ``user_id``, ``user_name`` and ``reason`` (NULL when valid)."""
    parts = _fields(lines, 2)
    user_id = strict_long(F.col("_f1"))
    reason = (F.when(user_id.isNull(), F.lit("not_an_integer"))
               .when(F.col("_n") < 2, F.lit("too_few_fields")))
    return parts.select("seq", "line", user_id.alias("user_id"),
                        F.col("_f2").alias("user_name"), reason.alias("reason"))


def annotate_behavior_lines(lines: DataFrame) -> DataFrame:
    """Behavior lines with ``user_id``, ``item_id``, ``behavior`` and ``reason``."""
    parts = _fields(lines, 3)
    user_id = strict_long(F.col("_f1"))
    item_id = strict_long(F.col("_f2"))
    reason = (F.when(user_id.isNull(), F.lit("not_an_integer"))
               .when(F.col("_n") < 2, F.lit("too_few_fields"))
               .when(item_id.isNull(), F.lit("not_an_integer"))
               .when(F.col("_n") < 3, F.lit("too_few_fields")))
    return parts.select("seq", "line", user_id.alias("user_id"), item_id.alias("item_id"),
                        F.col("_f3").alias("behavior"), reason.alias("reason"))


def _valid(annotated: DataFrame, mode: str) -> DataFrame:
    if mode == "drop":
        return annotated.where(F.col("reason").isNull())
    if mode == "fail":
        return annotated.where(F.col("reason").isNull() | F.raise_error(
            F.concat(F.lit("unparsable line "), F.col("seq").cast("string"), F.lit(": "),
                     F.col("reason"))).isNull())
    raise ValueError(f"mode must be 'drop' or 'fail', not {mode!r}")


def parse_user_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Typed users ``seq, user_id, user_name``; bad lines are dropped or fail the job."""
    return _valid(annotate_user_lines(lines), mode).select("seq", "user_id", "user_name")


def parse_behavior_lines(lines: DataFrame, mode: str = "drop") -> DataFrame:
    """Typed behaviors ``seq, user_id, item_id, behavior``; bad lines are dropped or fail."""
    return (_valid(annotate_behavior_lines(lines), mode)
            .select("seq", "user_id", "item_id", "behavior"))


def line_rejects(user_lines: DataFrame, behavior_lines: DataFrame) -> DataFrame:
    """Lines of either kind that fail to parse: source, seq, line, reason."""
    users = (annotate_user_lines(user_lines).where(F.col("reason").isNotNull())
             .select(F.lit("user").alias("source"), "seq", "line", "reason"))
    behaviors = (annotate_behavior_lines(behavior_lines).where(F.col("reason").isNotNull())
                 .select(F.lit("behavior").alias("source"), "seq", "line", "reason"))
    return users.unionByName(behaviors)
