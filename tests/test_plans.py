"""Physical plans: Python only where protobuf payloads are decoded or encoded, and scans
that read only the columns a job needs."""

import re

import pytest

from tidepool.plans import orders, push


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_push_decoding_runs_python_once(spark, sf01):
    text = plan(push.push_protobuf_ingest(spark, sf01))
    assert text.count("ArrowEvalPython") == 1


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text)


def test_order_scans_read_only_needed_columns(spark, sf01):
    df = orders.order_hourly_totals(spark, sf01)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    for schema in read_schemas(text) or [text]:
        assert "key:" not in schema and "timestampType" not in schema


def test_order_payloads_are_parsed_once(spark, sf01):
    assert plan(orders.order_json_ingest(spark, sf01)).count("parseJson(concat(") == 1


def test_spread_adds_an_exchange_only_for_few_splits(spark):
    import datetime as dt

    from tidepool.sources.topic import spread
    from tidepool.tables import TOPIC_RECORD
    rows = [(None, b"{}", "t", p, o, dt.datetime(2026, 3, 2), 0) for p in range(4) for o in range(50)]
    few = spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1)
    many = spark.createDataFrame(rows, TOPIC_RECORD).repartition(32)
    assert "hashpartitioning(topic" in plan(spread(few))
    assert spread(many) is many
