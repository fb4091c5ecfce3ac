"""Readers and writers against an in-memory Derby database and small files."""

import uuid
from tidepool.sources.lines import csv_scan

from .helpers import bag

# Made-up student rows, with NULLs, a repeated row and a repeated id.
STUDENTS = [(1, "ann", 20), (1, "ann", 20), (2, None, None), (None, "  padded ", 0),
            (5, "bo", 212), (900, "long name with words", 17), (-4, "neg", 18)]


def derby(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = spark.createDataFrame(STUDENTS, "ID bigint, NAME string, AGE int")
    df.write.format("jdbc").option("url", url).option("dbtable", "STUDENTS").save()
    return url


def test_csv_scan_has_no_quoting_or_trimming(spark, scratch):
    path = f"{scratch}/file.csv"
    # Made-up lines: quotes, tabs, spaces, an empty first field and an empty line.
    text = 'a,b\n"q,1",x\n\tx\n,tail\n\n  \nsolo\n'
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    assert [r["f0"] for r in csv_scan(spark, path).collect()] == ['a', '"q', "\tx", "", "  ", "solo"]


def test_command_line_runs_a_job(spark, sf01, scratch, capsys):
    from tidepool.__main__ import main
    main(["order_top_users", sf01, "--out", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 10


def test_byte_order_marks_stay_in_every_file(spark, scratch):
    import gzip
    import os
    os.makedirs(f"{scratch}/in put")
    # Made-up files: with a mark, with two, without one, with nothing else, with a mark later on, empty, and compressed.
    files = {"a b.csv": "\ufeffone,1\ntwo\n", "b%20.csv": "\ufeff\ufeffx", "c.csv": "plain\n\ufeffy\n", "d.csv": "\ufeff\nz",
             "e.csv": "q\n\ufeffr,\ufeff", "f.csv": "", "g.csv": "\ufeff\"long" + "w" * 70_000 + "\nend\n"}
    for name, text in files.items():
        with open(f"{scratch}/in put/{name}", "wb") as f:
            f.write(text.encode())
    with gzip.open(f"{scratch}/in put/h.csv.gz", "wb") as f:
        f.write("\ufeffpacked\nlast".encode())
    want = [line.split(",")[0] for text in [*files.values(), "\ufeffpacked\nlast"] for line in text.split("\n") if line]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "20000"):  # the long file is read by one task, then by several
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(r["f0"] for r in csv_scan(spark, f"{scratch}/in put").collect()) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_reads_of_a_keyed_topic_start_at_its_snapshot(spark, scratch):
    from tidepool.plans.lines import read_keyed_topic
    from tidepool.sinks import topic as K
    from pyspark.sql import functions as F
    schema = "user_id bigint, user_name string, item_id bigint, behavior string, gone boolean"

    def write(batch, rows):
        records = K.upsert_records(spark.createDataFrame(rows, schema).drop("gone"), ["user_id"])
        deleted = [r[0] for r in rows if r[4]]
        user = F.get_json_object(F.col("key").cast("string"), "$.user_id").cast("bigint")
        records = records.withColumn("value", F.when(~user.isin(deleted), F.col("value")))
        K.write_record_files(K.numbered_records(records, "t", 3, batch), path, batch)

    path = f"{scratch}/topic"
    current = lambda: bag(read_keyed_topic(spark, path).collect())
    assert current() == bag([])
    write(0, [(u, f"n{u}", None, None, False) for u in range(20)])
    assert K.compact_record_files(spark, path, "user_id bigint") is None
    write(1, [(3, None, None, None, True), (4, "new", 7, "buy", False)])
    write(2, [(5, None, None, None, True)])
    want = current()
    assert sum(want.values()) == 18
    assert K.compact_record_files(spark, path, "user_id bigint") == 1
    assert current() == want
    assert not any("batch-000000000000" in f or "batch-000000000001" in f for f in K.read_record_files(spark, path).inputFiles())
    write(3, [(3, "back", None, None, False)])
    assert K.compact_record_files(spark, path, "user_id bigint") == 2
    assert K.read_record_files(spark, path).count() == 19
    assert current() == want + bag([(3, "back", None, None)])
