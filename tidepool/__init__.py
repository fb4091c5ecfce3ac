"""tidepool: streaming ingestion and changelog analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators, readers and writers,
plus the composed jobs that land topic data, keep aggregates and rankings
current through inserts, updates and deletes, and deliver results to files,
catalog tables, databases and keyed topics.

Layout:
    sources/    readers for topic records, change feeds, text lines, JDBC
    functions/  column-level decoding: JSON, delimited lines, protobuf, time parts
    operators/  relational building blocks: changelog state, rankings, joins, aggregates
    sinks/      writers: idempotent file commits, JDBC append and upsert, keyed topics
    streaming/  stream runner, commit watermark, partition commit, metrics
    plans/      the composed jobs, each callable as ``job(spark, root)``
"""

__version__ = "0.1.0"
