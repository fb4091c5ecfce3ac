"""Decoding of JSON order payloads and delimited lines, on small made-up rows."""

import datetime as dt

from tidepool.functions.delimited import line_rejects, parse_behavior_lines, parse_user_lines
from tidepool.functions.json_payload import accepted_orders, rejected_orders
from tidepool.tables import TOPIC_RECORD


def records(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8") if isinstance(p, str) else p,
             "t", 0, i, dt.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_lenient_json(spark):
    # Made-up payloads, including deliberately broken and badly typed ones.
    payloads = [
        '{"user_id":"a","order_amount":1.5,"log_ts":"2024-01-01 10:00:00.123456"}',
        '{"user_id":"a"}',
        '{"user_id":7,"order_amount":"2.5"}',
        '{"user_id":"b","order_amount":"x","log_ts":"bad"}',
        '{}',
        '{oops',
        '[1]',
        '{"user_id":" 5","log_ts":"2024-01-01T10:00:00","order_amount":-3}',
        '{"log_ts":"2024-01-01 10:00:00.1Z"}',
        '{"log_ts":"2024-02-30 10:00:00"}',
        '{"log_ts":1700000000,"order_amount":true,"user_id":true}',
        '{"user_id":{"x":1},"order_amount":"1e3"}',
        '"text"', '42', 'null', '', None, b'\xff{"user_id":"a"}',
    ]
    got = {r["offset"]: (r["user_id"], r["order_amount"], r["log_ts"])
           for r in accepted_orders(records(spark, payloads)).collect()}
    assert got == {
        0: ("a", 1.5, dt.datetime(2024, 1, 1, 10, 0, 0, 123000)),
        1: ("a", None, None),
        2: ("7", 2.5, None),
        3: ("b", None, None),
        4: (None, None, None),
        7: (" 5", -3.0, dt.datetime(2024, 1, 1, 10, 0, 0)),
        8: (None, None, None),
        9: (None, None, None),
        10: ("true", None, None),
        11: (None, None, None),
    }
    rejected = sorted(r["offset"] for r in rejected_orders(records(spark, payloads)).collect())
    assert rejected == [5, 6, 12, 13, 14, 15, 16, 17]


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "seq bigint, line string")


def test_user_lines(spark):
    # Made-up lines, including deliberately malformed ones.
    texts = ["1,ann", "1,ann,extra", "1,,extra", "1,", "1", "x,ann", "1.0,ann", " 1,ann",
             "+2,bo", "-3,cy\r", "99999999999999999999,big", "", "4,dee ", "5,e,"]
    got = {r["seq"]: (r["user_id"], r["user_name"]) for r in parse_user_lines(lines(spark, texts)).collect()}
    assert got == {1: (1, "ann"), 2: (1, "ann"), 3: (1, ""), 9: (2, "bo"), 10: (-3, "cy\r"),
                   13: (4, "dee "), 14: (5, "e")}


def test_behavior_lines_and_rejects(spark):
    texts = ["1,10,view", "1,10,", "1,10", "1,x,view", "1 ,10,view", "1,-5, Buy,more", "", "2,,view"]
    b = lines(spark, texts)
    got = {r["seq"]: (r["user_id"], r["item_id"], r["behavior"]) for r in parse_behavior_lines(b).collect()}
    assert got == {1: (1, 10, "view"), 6: (1, -5, " Buy")}
    u = lines(spark, ["12,", "", "x", "7,ok"])
    reasons = {(r["source"], r["seq"]): r["reason"] for r in line_rejects(u, b).collect()}
    assert reasons == {
        ("user", 1): "too_few_fields", ("user", 2): "not_an_integer", ("user", 3): "not_an_integer",
        ("behavior", 2): "too_few_fields", ("behavior", 3): "too_few_fields",
        ("behavior", 4): "not_an_integer", ("behavior", 5): "not_an_integer",
        ("behavior", 7): "not_an_integer", ("behavior", 8): "not_an_integer",
    }


def test_numbers_keep_their_text_and_the_last_of_repeated_fields_counts(spark):
    payloads = [('{"user_id":12.50}', "12.50"), ('{"user_id" : 1e3 ,"order_amount":2}', "1e3"), ('{"user_id":-0.0}', "-0.0"),
                ('{"user_id":123456789012345678901234567890123456789012}', "123456789012345678901234567890123456789012"),
                ('{"user_id":"a","user_id":"b"}', "b"), ('{"user_id":1.0,"user_id":7.10}', "7.10"), ('{"user_id":7.0,"user_id":null}', None),
                ('{"items":[{"user_id":5.0}],"x":{"user_id":6.0},"note":"\\"user_id\\":8.0, {[","user_id":3.30}', "3.30"),
                ('{"user\\u005fid":4.40}', "4.40"), ('{"user_id":true}', "true"), ('{"user_id":" 12.0"}', " 12.0"), ('{"user_id":[1]}', None)]
    records = spark.createDataFrame([(None, bytearray(p.encode()), "orders", 0, i, None, 0) for i, (p, _) in enumerate(payloads)], TOPIC_RECORD)
    got = {r.offset: r.user_id for r in accepted_orders(records).collect()}
    assert got == {i: want for i, (_, want) in enumerate(payloads)}
