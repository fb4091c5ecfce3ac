"""Versions, commit delays, the order table kept from change events, and task completion."""

import datetime as dt
import json
import uuid

from tidepool.operators.as_of import latest_at
from tidepool.operators.push import task_completion
from tidepool.operators.versions import commit_lag
from tidepool.streaming.named_query import current_result, start_sql_over_stream
from tidepool.streaming.runner import wait

from .helpers import bag

T0 = dt.datetime(2026, 3, 2, 10)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_commit_lag_carries_over_blocks(spark):
    times = [0, 50, 10, 70, 65, 70, 200, 20]
    events = spark.createDataFrame([(p, at(m)) for p, m in enumerate(times)], "pos bigint, ts timestamp_ntz")
    want = [(at(0), 4, 2, 180 * 60_000), (at(60), 3, 1, 5 * 60_000), (at(180), 1, 0, 0)]
    for block in (1, 3, 100):
        assert bag(commit_lag(events, block).collect()) == bag(want)


def envelope(pos, op, order, status="paid"):
    row = {"order_id": order, "user_id": 7, "amount": 1.5, "status": status}
    return json.dumps({"op": op, "before": row if op == "d" else None, "after": None if op == "d" else row,
                       "source": {"db": "shop", "table": "customer_order", "pos": pos, "ts_ms": pos}}).encode()


def test_sql_over_a_stream_is_kept_over_restarts(spark, scratch):
    for i, words in enumerate((["a", "b", "a"], ["a", None])):
        spark.createDataFrame([(w,) for w in words], "word string").coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = spark.readStream.schema("word string").parquet(f"{scratch}/in/*")
        wait(start_sql_over_stream(stream, "words", "SELECT word, COUNT(*) AS n FROM words GROUP BY word",
                                   f"{scratch}/out", f"{scratch}/checkpoint"))
    assert bag(current_result(spark, f"{scratch}/out", ["word"]).collect()) == bag([("a", 3), ("b", 1), (None, 1)])


def test_task_completion(spark):
    # Made-up messages: task, devices, declared target, minutes.
    rows = [("t", "a,b", 3, at(0)), ("t", "a,b", 3, at(5)), ("t", "b,c,,d", 4, at(90)), ("t", "e", 3, at(95)),
            ("u", "a", 2, at(1)), ("v", ",", 0, at(2)), ("w", "a", 2, at(3)), ("w", "b", 2, at(4))]
    messages = spark.createDataFrame(rows, "taskId string, targetValue string, targetCount int, timestamp timestamp_ntz")
    assert bag(task_completion(messages).collect()) == bag([
        ("t", 4, 5, at(0), at(90)), ("u", 2, 1, at(1), None), ("v", 0, 0, at(2), at(2)), ("w", 2, 2, at(3), at(4))])


def test_latest_state_at_event_time(spark):
    # Made-up members: states hours before their events, after them in the same hour, and at equal times.
    states = spark.createDataFrame(
        [("a", at(0), 1, "old"), ("a", at(0), 2, "new"), ("a", at(200), 3, None), ("b", at(10), 1, "b1")],
        "k string, t timestamp_ntz, o int, state string")
    events = spark.createDataFrame(
        [("a", at(-1), 1), ("a", at(0), 2), ("a", at(130), 3), ("a", at(190), 4), ("a", at(201), 5), ("b", at(9), 6),
         ("b", at(300), 7), (None, at(5), 8), ("a", None, 9), ("c", at(5), 10)], "k string, t timestamp_ntz, n int")
    found = {r["n"]: r["state"] for r in latest_at(events, states, "k", "t", "o").collect()}
    assert found == {1: None, 2: "new", 3: "new", 4: "new", 5: None, 6: None, 7: "b1", 8: None, 9: None, 10: None}
