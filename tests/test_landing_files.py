"""Files, copies and backfills of the hourly landing job, on made-up order records."""

import datetime as dt
from collections import Counter

import pytest

from tidepool.plans import orders as O
from tidepool.sources.topic import landed_records
from tidepool.streaming.runner import start_foreach_batch, wait
from tidepool.streaming.seen_offsets import SeenOffsets
from tidepool.tables import TOPIC_RECORD

DAY = dt.datetime(2026, 3, 3)


def record(offset, hour):
    value = f'{{"user_id":"u{offset}","order_amount":1.0,"log_ts":"{DAY:%Y-%m-%d} {hour:02d}:00:00"}}'
    return (None, bytearray(value.encode()), "orders", offset % 3, offset, DAY, 0)


def land(spark, scratch, name):
    source = landed_records(spark, f"{scratch}/in/*", stream=True, max_files_per_trigger=1)
    wait(O.start_hourly_landing(spark, source, name, f"{scratch}/table", f"{scratch}/checkpoint", trigger=None))


def users(spark, scratch):
    return sorted(int(r.user_id[1:]) for r in O.read_landed(spark, f"{scratch}/table").collect())


def files_per_hour(spark, path):
    return Counter(r.file.split("/hr=")[1].split("/")[0] for r in
                   O.read_landed(spark, path).selectExpr("_metadata.file_path AS file").distinct().collect())


def test_small_hours_are_one_file_and_large_ones_are_split_in_a_stream_with_copies(spark, scratch):
    rows = [record(i, 9 if i < 300 else i % 5) for i in range(400)]
    spark.createDataFrame(rows + rows[:50], TOPIC_RECORD).repartition(8).write.parquet(f"{scratch}/in")
    O.create_landing_table(spark, "landing_files", f"{scratch}/table")
    handler = O.landing_batch_handler(spark, "landing_files", f"{scratch}/table", f"{scratch}/checkpoint", rows_per_file=100)
    wait(start_foreach_batch(landed_records(spark, f"{scratch}/in", stream=True), handler, f"{scratch}/checkpoint"))
    assert users(spark, scratch) == list(range(400))
    assert files_per_hour(spark, f"{scratch}/table") == {"09": 3, **{f"0{hour}": 1 for hour in range(5)}}


def test_backfill_while_the_stream_is_behind_doubles_no_row(spark, scratch):
    spark.createDataFrame([record(i, i) for i in (0, 1)], TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/in/file=0")
    land(spark, scratch, "backfill_behind")
    topic = spark.createDataFrame([record(i, i) for i in range(4)], TOPIC_RECORD)
    backfill = lambda: O.backfill_day(spark, "backfill_behind", f"{scratch}/table", f"{scratch}/checkpoint", topic, "2026-03-03")
    backfill()
    assert users(spark, scratch) == [0, 1]
    topic.where("offset > 0").coalesce(1).write.parquet(f"{scratch}/in/file=1")
    land(spark, scratch, "backfill_behind")
    assert users(spark, scratch) == [0, 1, 2, 3]
    backfill()
    assert users(spark, scratch) == [0, 1, 2, 3]


def test_batch_repeated_after_a_backfill_doubles_no_row(spark, scratch):
    O.create_landing_table(spark, "backfill_retry", f"{scratch}/table")
    batch = spark.createDataFrame([record(i, i) for i in range(3)], TOPIC_RECORD)

    def stop(_):
        raise RuntimeError("stopped after writing")

    with pytest.raises(RuntimeError):
        O.landing_batch_handler(spark, "backfill_retry", f"{scratch}/table", f"{scratch}/checkpoint", after_write=stop)(batch, 0)
    O.backfill_day(spark, "backfill_retry", f"{scratch}/table", f"{scratch}/checkpoint", batch, "2026-03-03")
    O.landing_batch_handler(spark, "backfill_retry", f"{scratch}/table", f"{scratch}/checkpoint")(batch, 0)
    assert users(spark, scratch) == [0, 1, 2]


def test_offsets_are_kept_by_bit(spark, scratch):
    seen = SeenOffsets(spark, f"{scratch}/seen")
    offsets = [0, 1, 7, 8, 9, 32767, 32768, 32769, 100_000, 3_000_000_000]
    rows = spark.createDataFrame([("a", p, o) for p in (0, 1) for o in offsets], "topic string, partition int, offset bigint")
    first = rows.where("offset % 2 = partition")
    assert seen.unseen(rows, 0).count() == len(offsets) * 2 and seen.seen(rows, 5).count() == 0
    seen.record(first, 0)
    seen.record(rows.where("offset = 8"), 1)
    want = {tuple(r) for r in first.collect()}
    assert {tuple(r) for r in seen.seen(rows, 1).collect()} == want
    assert {tuple(r) for r in seen.unseen(rows, 2).collect()} == {tuple(r) for r in rows.collect()} - want - {("a", 1, 8)}
    assert spark.read.parquet(f"{scratch}/seen").count() <= 10


def landed_in_pieces(spark, scratch, name, hours=(1, 2), batches=3, per_batch=20):
    """Three batches of made-up orders, so that each hour has three files; a last order commits the hours."""
    for batch in range(batches):
        rows = [record(batch * per_batch + i, hours[i % len(hours)]) for i in range(per_batch)]
        rows += [record(1000, 23)] if batch == batches - 1 else []
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/in/file={batch}")
    land(spark, scratch, name)
    return list(range(batches * per_batch)) + [1000]


def test_compaction_keeps_every_row_and_fills_files(spark, scratch):
    want = landed_in_pieces(spark, scratch, "compact_rows")
    args = (spark, "compact_rows", f"{scratch}/table", f"{scratch}/checkpoint")
    commits = lambda: sorted(map(tuple, O.partition_commits(*args[:3]).collect()))
    assert files_per_hour(spark, f"{scratch}/table") == {"01": 3, "02": 3, "23": 1}
    before = commits()
    assert O.compact_landed(*args, rows_per_file=25) == [("2026-03-03", "01"), ("2026-03-03", "02")]
    assert files_per_hour(spark, f"{scratch}/table") == {"01": 2, "02": 2, "23": 1}
    assert users(spark, scratch) == want and commits() == before
    assert O.compact_landed(*args, rows_per_file=25) == []
    O.compact_landed(*args)
    assert files_per_hour(spark, f"{scratch}/table") == {"01": 1, "02": 1, "23": 1}
    # Late orders of a merged hour land beside the merged file.
    spark.createDataFrame([record(2000, 1)], TOPIC_RECORD).write.parquet(f"{scratch}/in/file=9")
    land(spark, scratch, "compact_rows")
    assert users(spark, scratch) == want + [2000]
    # The catalog lists committed hours only, so the last order is not in the table yet.
    assert sorted(int(r.user_id[1:]) for r in spark.table("compact_rows").collect()) == [n for n in want if n != 1000] + [2000]


def test_batch_repeated_after_compaction_doubles_no_row(spark, scratch):
    landed_in_pieces(spark, scratch, "compact_retry")
    late = spark.createDataFrame([record(2000, 1), record(2001, 5)], TOPIC_RECORD)
    handle = O.landing_batch_handler(spark, "compact_retry", f"{scratch}/table", f"{scratch}/checkpoint")
    handle(late, 3)
    want = users(spark, scratch)
    O.compact_landed(spark, "compact_retry", f"{scratch}/table", f"{scratch}/checkpoint")
    handle(late, 3)
    assert users(spark, scratch) == want


def test_compaction_stopped_between_its_renames_is_finished(spark, scratch, monkeypatch):
    from tidepool.streaming import compaction
    want = landed_in_pieces(spark, scratch, "compact_stop", hours=(1,))
    args = (spark, "compact_stop", f"{scratch}/table", f"{scratch}/checkpoint")
    move = compaction._move

    def stop(fs, source, target):
        if target.startswith(f"{scratch}/table/"):
            raise RuntimeError("stopped between the renames")
        move(fs, source, target)

    monkeypatch.setattr(compaction, "_move", stop)
    with pytest.raises(RuntimeError):
        O.compact_landed(*args)
    monkeypatch.undo()
    land(spark, scratch, "compact_stop")  # the landing job starts again
    assert users(spark, scratch) == want
    assert files_per_hour(spark, f"{scratch}/table") == {"01": 1, "23": 1}


def test_backfill_decodes_only_what_may_fall_on_its_day(spark, scratch):
    # Made-up payloads; the third one writes the first digit of its year as an escape.
    times = ["2026-03-02 05:00:00", "2026-03-03 05:00:00", "\\u0032026-03-03 06:00:00"]
    records = [(None, bytearray(f'{{"user_id":"u{i}","order_amount":1.0,"log_ts":"{t}"}}'.encode()), "orders", 0, i, DAY, 0)
               for i, t in enumerate(times)]
    spark.createDataFrame(records, TOPIC_RECORD).write.parquet(f"{scratch}/in/0")
    stored = landed_records(spark, f"{scratch}/in/0")
    assert sorted(r.offset for r in stored.where(O.may_fall_on("2026-03-03")).collect()) == [1, 2]
    land(spark, scratch, "day_prefilter")
    O.backfill_day(spark, "day_prefilter", f"{scratch}/table", f"{scratch}/checkpoint", stored, "2026-03-03")
    assert users(spark, scratch) == [0, 1, 2]
