"""Push-message protobuf decoding and encoding."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.functions.protobuf import decode_push, encode_push
from tidepool.plans import push as P
from tidepool.tables import TOPIC_RECORD

from .helpers import assert_same_rows, bag

# Made-up payloads (some deliberately truncated or incomplete): hex, then the decoded
# fields or None when the payload is skipped.
CASES = [
    ("0a0137120137180022016128013007", ("7", "7", 0, "a", 1, 7)),
    ("0a013712013718ffffffffffffffffff012203612c6228023002", ("7", "7", -1, "a,b", 2, 2)),
    ("0a01371201371800220161280130073801", ("7", "7", 0, "a", 1, 7)),
    ("0a01371201371800220161280130073009", ("7", "7", 0, "a", 1, 9)),
    ("0a01ff120137180022016128013007", ("�", "7", 0, "a", 1, 7)),
    ("3007280122016118001201370a0137", ("7", "7", 0, "a", 1, 7)),
    ("0a013712013718002201612801", None),
    ("0a01371201371800220161280130", None),
    ("", None),
]
NAMES = ["messageId", "taskId", "targetType", "targetValue", "pushType", "targetCount"]


def test_worked_payloads():
    for hexed, want in CASES:
        got = decode_push(bytes.fromhex(hexed))
        assert (None if got is None else tuple(got[n] for n in NAMES)) == want, hexed


def test_invalid_utf8_is_replaced_per_byte():
    # A made-up message whose first field is corrupted on purpose.
    payload = encode_push(dict(zip(NAMES, ["x", "t", 2, "d", 1, 1])))
    bad = payload.replace(b"\x0a\x01x", b"\x0a\x03\xe2\x82y")
    assert decode_push(bad)["messageId"] == "��y"


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
int32 = st.integers(min_value=-(1 << 31), max_value=(1 << 31) - 1)


@settings(max_examples=200, deadline=None)
@given(text, text, int32, text, int32, int32)
def test_round_trip(a, b, c, d, e, f):
    row = dict(zip(NAMES, [a, b, c, d, e, f]))
    assert decode_push(encode_push(row)) == row


def test_spark_decode_matches_python(spark):
    rows = [(None, bytes.fromhex(h), "push", 0, i, dt.datetime(2026, 3, 2), 0)
            for i, (h, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, TOPIC_RECORD)
    expected = [(0, i, *want) for i, (_, want) in enumerate(CASES) if want is not None]
    assert_same_rows(P.decoded_messages(records), expected)
    rejects = sorted(r["offset"] for r in P.rejected_messages(records).collect())
    assert rejects == [i for i, (_, want) in enumerate(CASES) if want is None]


def test_ingest_over_table_matches_python(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/push_topic.parquet").select("partition", "offset", "value").collect()
    expected = []
    for r in raw:
        d = decode_push(r["value"])
        if d is not None:
            expected.append((r["partition"], r["offset"], *[d[n] for n in NAMES]))
    assert_same_rows(P.push_protobuf_ingest(spark, sf01), expected)


def test_publish_round_trip(spark, sf01):
    for r in P.push_protobuf_publish(spark, sf01).collect():
        assert decode_push(r["payload"])["messageId"] == r["messageId"]
    ingest = {(r["partition"], r["offset"]): tuple(r[n] for n in NAMES)
              for r in P.push_protobuf_ingest(spark, sf01).collect()}
    for r in P.push_protobuf_publish(spark, sf01).collect():
        d = decode_push(r["payload"])
        assert tuple(d[n] for n in NAMES) == ingest[(r["partition"], r["offset"])]


def test_publish_to_record_files_and_read_back(spark, sf01, scratch):
    messages = P.push_protobuf_ingest(spark, sf01)
    P.publish(messages, path=f"{scratch}/topic", batch_id=0)
    records = spark.read.parquet(f"{scratch}/topic/*")
    assert records.where("key IS NOT NULL").count() == 0
    back = P.decoded_messages(records.selectExpr("0 AS partition", "0L AS offset", "value"))
    assert bag(back.drop("partition", "offset").collect()) == bag(messages.drop("partition", "offset").collect())
