"""Streams over several landed files: records in mixed order, late, repeated, of two topics."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions.json_payload import payload_object
from tidepool.plans.orders import read_landed, start_hourly_landing
from tidepool.session import fresh_dir
from tidepool.sources.topic import distinct_records, landed_records
from tidepool.streaming.latest_values import latest_record_stream, tagged_values
from tidepool.streaming.runner import start_foreach_batch, wait
from tidepool.tables import TOPIC_RECORD

DAY = dt.datetime(2026, 3, 3, 12)


def record(topic, offset, hours):
    """A made-up order record."""
    at = DAY + dt.timedelta(hours=hours)
    value = f'{{"user_id":"u{offset}","order_amount":1.5,"log_ts":"{at:%Y-%m-%d %H:%M:%S}.000"}}'
    return (None, bytearray(value.encode()), topic, 0, offset, at, 0)


# One file per batch: late by hours, offsets out of order, a copy in a later file, two topics.
FILES = [
    [record("a", 10, 9), record("a", 11, 9)],
    [record("a", 0, 0), record("a", 11, 9)],
    [record("b", 0, 1), record("a", 1, -20)],
    [record("b", 5, 10), record("b", 0, 1)],
]


def landed_files(spark, scratch):
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/in/file={i}")
    source = landed_records(spark, f"{scratch}/in/*", stream=True, max_files_per_trigger=1)
    return distinct_records(source)


def test_stream_keeps_late_and_unordered_records_once(spark, scratch):
    out = f"{scratch}/out"
    query = start_foreach_batch(landed_files(spark, scratch),
                                lambda rows, i: rows.write.mode("overwrite").parquet(f"{out}/batch={i}"), f"{scratch}/cp")
    wait(query)
    got = sorted((r.topic, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [("a", 0), ("a", 1), ("a", 10), ("a", 11), ("b", 0), ("b", 5)]


def test_landing_keeps_late_and_unordered_records_once(spark, scratch):
    table = f"late_files_{scratch.rsplit('-', 1)[-1]}"
    wait(start_hourly_landing(spark, landed_files(spark, scratch), table, f"{scratch}/table", f"{scratch}/cp", trigger=None))
    assert sorted(r.user_id for r in read_landed(spark, f"{scratch}/table").collect()) == ["u0", "u0", "u1", "u10", "u11", "u5"]


def test_latest_record_keeps_large_item_ids(spark):
    users = spark.createDataFrame([(1, 1, "ann"), (1, 5, "bo"), (2, 2, None)], "user_id bigint, seq bigint, user_name string")
    behaviors = spark.createDataFrame([(1, 3, 9007199254740993, "buy"), (1, 2, 5, "view"), (3, 9, -2**63, "buy")],
                                      "user_id bigint, seq bigint, item_id bigint, behavior string")
    got = {tuple(r) for r in latest_record_stream(tagged_values(users, behaviors)).collect()}
    assert got == {(1, "bo", 9007199254740993, "buy"), (2, None, None, None)}


def test_payload_must_be_one_object(spark):
    texts = ['{"user_id":"a"}', ' {"user_id":"a"} ', '{"user_id":"a"} junk', '{"user_id":"a"}{"user_id":"b"}',
             '{"user_id":"a"},{"user_id":"b"}', '{"user_id":"a"},7', '{"user_id":"a"},7]', '[]', '7', '', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.where(payload_object(F.col("t").cast("binary")).isNotNull()).collect()
    assert sorted(r.i for r in got) == [0, 1]
