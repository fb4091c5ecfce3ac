"""Leaderboard, sums and current rows kept through inserts, updates and deletes,
checked after every micro-batch against the batch query over the current rows."""

import datetime as dt
import math
import random

from .helpers import bag

T0 = dt.datetime(2026, 3, 2)


def ev(pos, op, before=None, after=None, tbl="exam_score", ts=T0):
    return (pos, op, before, after, "school", tbl, ts)


def board_rows(tables):
    return sorted((r["gender"], r["rn"], r["name"], r["sum_score"])
                  for r in tables.board.read_latest().collect())


def totals_of(current):
    """Sums and row counts per gender and name, added up in Python."""
    groups = {}
    for r in current.collect():
        groups.setdefault((r["gender"], r["name"]), []).append(r["score"])
    known = lambda scores: [s for s in scores if s is not None]
    return bag([(*key, math.fsum(known(scores)) if known(scores) else None, len(scores)) for key, scores in groups.items()])


WORKED_BATCHES = [
    [ev(1, "r", after=(1, "a", "F", 50.0)), ev(2, "r", after=(2, "a", "F", 40.0)),
     ev(3, "r", after=(3, "b", "F", 80.0)), ev(4, "r", after=(4, "c", "F", 70.0)),
     ev(5, "r", after=(5, "d", "M", 60.0))],
    [ev(6, "d", before=(2, None, None, None))],
    [ev(7, "u", after=(4, "c", "F", 80.0))],
    [ev(8, "u", before=(3, "b", "F", 80.0), after=(3, "b", "M", 80.0))],
    [ev(9, "d", before=(5, "d", "M", 60.0))],
    [ev(10, "c", after=(6, "e", "M", None))],
]
WORKED_BOARDS = [
    [("F", 1, "a", 90.0), ("F", 2, "b", 80.0), ("M", 1, "d", 60.0)],
    [("F", 1, "b", 80.0), ("F", 2, "c", 70.0), ("M", 1, "d", 60.0)],
    [("F", 1, "b", 80.0), ("F", 2, "c", 80.0), ("M", 1, "d", 60.0)],
    [("F", 1, "c", 80.0), ("F", 2, "a", 50.0), ("M", 1, "b", 80.0), ("M", 2, "d", 60.0)],
    [("F", 1, "c", 80.0), ("F", 2, "a", 50.0), ("M", 1, "b", 80.0)],
    [("F", 1, "c", 80.0), ("F", 2, "a", 50.0), ("M", 1, "b", 80.0), ("M", 2, "e", None)],
]


def random_history(rng, keys=12, events=160):
    names = ["a", "b", "b ", "B", None]
    genders = ["F", "M", "M ", "", None]
    rows, live, pos = [], {}, 0
    for _ in range(events):
        pos += 1
        k = rng.randrange(keys)
        row = (k, rng.choice(names), rng.choice(genders),
               rng.choice([None, round(rng.uniform(0, 100), 2)]))
        if k in live and rng.random() < 0.3:
            before = live.pop(k) if rng.random() < 0.8 else (k, None, None, None)
            rows.append(ev(pos, "d", before=before))
        elif k in live:
            rows.append(ev(pos, "u", before=live[k] if rng.random() < 0.9 else None, after=row))
            live[k] = row
        else:
            rows.append(ev(pos, "c" if pos > 20 else "r", after=row))
            live[k] = row
        if rng.random() < 0.05:
            rows.append(rows[-1])
        if rng.random() < 0.05:
            rows.append(ev(10_000 + pos, "c", after=row, tbl="exam_score_old"))
    return rows


def test_number_within_groups_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rng = random.Random(3)
    rows = [(rng.choice(["F"] * 8 + ["M", None]), f"n{i}", rng.choice([None, rng.randint(0, 50)]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "gender string, name string, sum_exact int")
    order = [F.col("sum_exact").desc_nulls_last(), F.col("name").asc_nulls_last()]
    from tidepool.operators.ranking import number_within_groups
    got = number_within_groups(df, ["gender"], order, num_partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("gender").orderBy(*order)))
    assert bag(got.collect()) == bag(want.collect())


def test_catalog_listing(spark):
    from tidepool.sinks.catalog import table_columns, use_database
    use_database(spark, "tidepool_catalog_test")
    spark.sql("CREATE TABLE IF NOT EXISTS t1 (a INT, dt STRING) USING parquet PARTITIONED BY (dt)")
    cols = {(r["table"], r["column"], r["is_partition"]) for r in table_columns(spark).collect()}
    assert cols == {("t1", "a", False), ("t1", "dt", True)}
    use_database(spark, "default", create=False)
