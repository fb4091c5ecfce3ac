"""Schemas of the inputs the jobs consume, and how to locate stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic records, with the column names and types of Spark's Kafka source.
TOPIC_RECORD = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")

# One row image of the keyed score table carried by its change feed.
SCORE_IMAGE = "struct<id:int,name:string,gender:string,score:double>"

# Change events of the score table: position, operation and row images.
CHANGE_EVENT = (f"pos bigint, op string, before {SCORE_IMAGE}, after {SCORE_IMAGE}, "
                "db string, tbl string, ts timestamp")

# Delimited text lines with their arrival number.
NUMBERED_LINE = "seq bigint, line string"

# Free text lines.
TEXT_LINE = "value string"

# The keyless student table.
STUDENT = "id bigint, name string, age int"

SCHEMAS = {
    "order_topic": TOPIC_RECORD,
    "profile_topic": TOPIC_RECORD,
    "push_topic": TOPIC_RECORD,
    "score_feed": CHANGE_EVENT,
    "user_lines": NUMBERED_LINE,
    "behavior_lines": NUMBERED_LINE,
    "text_lines": TEXT_LINE,
    "students": STUDENT,
}


def table_path(root: str, name: str) -> str:
    """Path of the stored table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A glob naming the stored table, usable as a file-stream source path.

    A streaming file source lists a folder or a glob; a brace glob lets it follow a
    table stored as a single file as well as a folder of landed files.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a stored table, or of a folder of landed files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, name))


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as TIMESTAMP_NTZ holding its UTC wall-clock time.

    Computed from the exact microseconds since the epoch, so the result does not
    depend on the session time zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
