"""Multi-batch behavior of the streaming jobs, driven batch by batch on made-up rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tidepool.plans import lines as L
from tidepool.plans import orders as O
from tidepool.sources.topic import distinct_records, landed_records
from tidepool.streaming import partition_commit as PC
from tidepool.streaming.runner import wait
from tidepool.tables import TOPIC_RECORD

from .helpers import bag


def order_batch(spark, start_offset, times):
    rows = []
    for i, t in enumerate(times):
        payload = json.dumps({"user_id": "u", "order_amount": 1.0, "log_ts": t}).encode()
        rows.append((None, payload, "orders", 0, start_offset + i, dt.datetime(2026, 3, 2), 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_partition_commit_timeline(spark, scratch):
    table = "commit_timeline_test"
    path, ck = f"{scratch}/table", f"{scratch}/checkpoint"
    O.create_landing_table(spark, table, path)
    handle = O.landing_batch_handler(spark, table, path, ck)
    steps = [("2026-03-02 10:00:03", False), ("2026-03-02 10:00:10", False),
             ("2026-03-02 10:00:11", True), ("2026-03-02 11:00:02", True),
             ("2026-03-02 10:30:00", True)]
    for batch_id, (t, hour10_committed) in enumerate(steps):
        handle(order_batch(spark, batch_id, [t]), batch_id)
        assert PC.is_committed(spark, table, path, "2026-03-02", "10") == hour10_committed
        assert not PC.is_committed(spark, table, path, "2026-03-02", "11")
    counts = {(r["dt"], r["hr"]): r["row_count"] for r in O.partition_commits(spark, table, path).collect()}
    assert counts == {("2026-03-02", "10"): 4, ("2026-03-02", "11"): 1}
    # A retried batch replaces its own files instead of adding to them.
    handle(order_batch(spark, 4, ["2026-03-02 10:30:00"]), 4)
    assert O.read_landed(spark, path).count() == 5
    O.flush_pending_partitions(spark, table, path, ck)
    assert PC.is_committed(spark, table, path, "2026-03-02", "11")


def test_redelivered_records_land_once(spark, scratch):
    path = f"{scratch}/table"
    for i in (0, 1):  # the second file repeats two records of the first
        order_batch(spark, i, ["2026-03-02 10:00:00"] * 3).coalesce(1).write.parquet(f"{scratch}/in/file={i}")
    source = distinct_records(landed_records(spark, f"{scratch}/in/*", stream=True, max_files_per_trigger=1))
    wait(O.start_hourly_landing(spark, source, "redelivery_test", path, f"{scratch}/checkpoint", trigger=None))
    assert O.read_landed(spark, path).count() == 4


def line_batch(spark, kind, seq, line):
    return spark.createDataFrame([(kind, seq, line)], "kind string, seq bigint, line string")


SEQUENCE = [("user", 1, "1,ann"), ("behavior", 2, "1,10,view"), ("behavior", 3, "1,11,buy"),
            ("behavior", 4, "2,12,view"), ("user", 5, "2,bo")]


def test_latest_behavior_topic_sequence(spark, scratch):
    import time as _time
    from tidepool.streaming.runner import wait
    for i, (kind, seq, line) in enumerate(SEQUENCE):
        line_batch(spark, kind, seq, line).coalesce(1).write.parquet(f"{scratch}/lines/f{i:03d}")
        _time.sleep(0.05)
    source = (spark.readStream.schema("kind string, seq bigint, line string")
              .option("maxFilesPerTrigger", "1").parquet(f"{scratch}/lines/*/*.parquet"))
    wait(L.start_latest_behavior_topic(spark, source, f"{scratch}/topic", f"{scratch}/ck"))
    expected = [
        {(1, "ann", None, None)},
        {(1, "ann", 10, "view")},
        {(1, "ann", 11, "buy")},
        {(1, "ann", 11, "buy")},
        {(1, "ann", 11, "buy"), (2, "bo", 12, "view")},
    ]
    from tidepool.sinks.topic import upsert_topic_table
    from tidepool.tables import TOPIC_RECORD
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{scratch}/topic/*")
    written = records.withColumn("_batch", F.shiftright("offset", 32))
    for batch_id, want in enumerate(expected):
        upto = written.where(F.col("_batch") <= batch_id).drop("_batch")
        got = {tuple(r) for r in upsert_topic_table(upto, L.PROFILE_KEY, L.USER_BEHAVIOR,
                                                    "user_id").collect()}
        assert got == want, f"batch {batch_id}"
    per_key = records.groupBy("key").agg(F.countDistinct("partition").alias("p")).collect()
    assert all(r["p"] == 1 for r in per_key)
    value = json.loads(records.orderBy(F.col("offset").desc()).first()["value"].decode())
    assert set(value) == {"user_id", "user_name", "item_id", "behavior"}


def test_left_join_sequence(spark, scratch):
    handle = L.left_join_batch_handler(spark, f"{scratch}/state", f"{scratch}/changes")
    sizes = [1, 1, 2, 2, 3]
    for batch_id, ((kind, seq, line), size) in enumerate(zip(SEQUENCE, sizes)):
        handle(line_batch(spark, kind, seq, line), batch_id)
        rows = L.net_join_rows(spark, f"{scratch}/changes").collect()
        assert len(rows) == size, f"batch {batch_id}"
    final = bag(L.net_join_rows(spark, f"{scratch}/changes").collect())
    assert final == bag([(1, 1, "ann", 2, 10, "view"), (1, 1, "ann", 3, 11, "buy"),
                         (5, 2, "bo", 4, 12, "view")])


def test_late_rows_blocks_do_not_change_result(spark, sf01):
    from tidepool.operators.orders import late_rows
    rows = O.order_rows(spark, sf01)
    assert bag(late_rows(rows, 5, block_offsets=37).collect()) == bag(late_rows(rows, 5).collect())


def test_salted_join_splits_hot_keys(spark):
    from tidepool.operators.skew import salted_inner_join
    narrow = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    wide = spark.createDataFrame([(1 if i % 3 else 2, i) for i in range(300)] + [(None, -1)],
                                 "k int, seq int")
    got = salted_inner_join(narrow, wide, "k", "seq", hot_rows=10)
    want = [(k, v, s) for k, v in [(1, "a"), (1, "b"), (2, "c")]
            for kk, s in [(1 if i % 3 else 2, i) for i in range(300)] if kk == k]
    assert bag(got.select("k", "v", "seq").collect()) == bag(want)


def test_line_metrics_in_progress_and_totals(spark, scratch):
    from tidepool.plans.text import start_metered_upper
    from tidepool.streaming import metrics as M
    from tidepool.streaming.runner import wait
    # Made-up lines, written as three landed files.
    for i, texts in enumerate([["a", "b"], ["", "ß"], ["x"]]):
        spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1).write.parquet(
            f"{scratch}/lines/f{i}")
    source = (spark.readStream.schema("value string").option("maxFilesPerTrigger", "1")
              .parquet(f"{scratch}/lines/*/*.parquet"))
    q = wait(start_metered_upper(spark, source, f"{scratch}/up", f"{scratch}/m", f"{scratch}/ck"))
    observed = [p["observedMetrics"]["line_metrics"] for p in q.recentProgress
                if p.get("observedMetrics")]
    assert sum(int(m["counter"]) for m in observed) == 5
    assert sum(int(m["gauge"]) for m in observed) == 10
    assert [tuple(r) for r in M.totals(spark, f"{scratch}/m").collect()] == [(5, 10)]
    ups = sorted(r["value"] for r in spark.read.schema("value string").parquet(f"{scratch}/up").collect())
    assert ups == ["", "A", "B", "SS", "X"]


def test_left_join_reads_only_the_buckets_of_its_users(spark, scratch):
    rows = spark.range(1000).selectExpr("id AS seq", "id AS user_id", "CAST(id AS string) AS user_name")
    kept = L.BucketedRows(spark, f"{scratch}/users", "seq bigint, user_id bigint, user_name string", 16)
    kept.write(rows, 0)
    kept.write(rows, 0)  # a repeated batch
    kept.write(rows.where("user_id < 10"), 1)
    again = L.BucketedRows(spark, f"{scratch}/users", kept.schema, 99)
    found = again.earlier(rows.where("user_id = 7"), 2)
    assert again.buckets == 16 and len({f.split("bucket=")[1].split("/")[0] for f in found.inputFiles()}) == 1
    assert found.where("user_id = 7").count() == 2 and 20 < found.count() < 200
    assert again.earlier(rows.where("user_id = 7"), 1).where("user_id = 7").count() == 1
