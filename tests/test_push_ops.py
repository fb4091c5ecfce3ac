"""Push-message operators against plain Python over the decoded messages."""

from collections import Counter, defaultdict

from tidepool.functions.protobuf import decode_push
from tidepool.plans import push as P

from .helpers import assert_same_rows, bag


def messages(spark, sf01):
    out = []
    for r in spark.read.parquet(f"{sf01}/push_topic.parquet").collect():
        d = decode_push(r["value"])
        if d is not None:
            out.append({"partition": r["partition"], "offset": r["offset"],
                        "timestamp": r["timestamp"], **d})
    return out


def test_device_targets_and_counts(spark, sf01):
    msgs = messages(spark, sf01)
    targets, types, reach = [], Counter(), defaultdict(lambda: [set(), 0, set()])
    for m in msgs:
        pieces = m["targetValue"].split(",")
        kept = [(i + 1, p) for i, p in enumerate(pieces) if p != ""]
        targets += [(m["partition"], m["offset"], i, m["taskId"], m["targetType"], p) for i, p in kept]
        types[(m["targetType"], m["pushType"])] += 0
        r = reach[m["taskId"]]
        r[0].add(m["messageId"])
        r[1] += len(kept)
        r[2].update(p for _, p in kept)
    assert_same_rows(P.push_device_targets(spark, sf01), targets)
    type_rows = defaultdict(lambda: [0, 0])
    for m in msgs:
        t = type_rows[(m["targetType"], m["pushType"])]
        t[0] += 1
        t[1] += sum(1 for p in m["targetValue"].split(",") if p != "")
    assert_same_rows(P.push_target_type_counts(spark, sf01),
                     [(k[0], k[1], v[0], v[1]) for k, v in type_rows.items()])
    assert_same_rows(P.push_task_device_reach(spark, sf01),
                     [(k, len(v[0]), v[1], len(v[2])) for k, v in reach.items()])
    est = {r["taskId"]: r["devices_est"] for r in P.push_task_device_reach_approx(spark, sf01).collect()}
    assert set(est) == set(reach)
    for task, v in reach.items():
        assert abs(est[task] - len(v[2])) <= 0.05 * len(v[2])


def test_first_delivery_per_message(spark, sf01):
    best = {}
    for m in messages(spark, sf01):
        key = (m["timestamp"], m["partition"], m["offset"])
        if m["messageId"] not in best or key < best[m["messageId"]][0]:
            best[m["messageId"]] = (key, m)
    want = [(k, m["partition"], m["offset"], m["taskId"], m["targetType"], m["targetValue"],
             m["pushType"], m["targetCount"]) for k, (_, m) in best.items()]
    assert_same_rows(P.push_message_dedup(spark, sf01), want)


def test_stream_sinks(spark, sf01):
    msgs = messages(spark, sf01)
    fields = ["messageId", "taskId", "targetType", "targetValue", "pushType", "targetCount"]
    assert_same_rows(P.push_message_orc_archive(spark, sf01), [tuple(m[f] for f in fields) for m in msgs])
    assert_same_rows(P.push_messages_to_warehouse(spark, sf01),
                     [(m["messageId"], m["targetValue"]) for m in msgs])
    rows = P.push_messages_to_orc(spark, sf01).collect()
    assert len(rows) == len(msgs)
    for r in rows:
        assert 0 <= r["a1"] < 100 and 0 <= r["b2"] < 100 and 0 <= float(r["c3"]) < 100


def test_hourly_users_estimate_within_five_percent(spark, sf01):
    from tidepool.plans import orders as O
    exact = {(r["dt"], r["hr"]): r["users"] for r in O.order_hourly_totals(spark, sf01).collect()}
    est = {(r["dt"], r["hr"]): r["users_est"] for r in O.order_hourly_users_approx(spark, sf01).collect()}
    assert set(exact) == set(est)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_metered_lines(spark, sf01):
    from tidepool.plans import text as T
    values = [r["value"] for r in spark.read.parquet(f"{sf01}/text_lines.parquet").collect()]
    upper = T.metered_uppercase_lines(spark, sf01).collect()
    assert bag(upper) == bag([(v.upper(),) for v in values])
    for r in upper:
        assert r["value"].upper() == r["value"]
    assert [tuple(r) for r in T.line_stream_metrics(spark, sf01).collect()] == [(len(values), 2 * len(values))]


def test_device_overlap(spark, sf01):
    per_device = defaultdict(lambda: [set(), set(), 0])
    for m in messages(spark, sf01):
        for p in m["targetValue"].split(","):
            if p != "":
                d = per_device[p]
                d[0].add(m["taskId"])
                d[1].add(m["messageId"])
                d[2] += 1
    want = [(k, len(v[0]), len(v[1]), v[2]) for k, v in per_device.items() if len(v[0]) > 1]
    assert_same_rows(P.push_device_overlap(spark, sf01), want)
