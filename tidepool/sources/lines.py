"""Text lines: landed line files read as a stream, and CSV files without quoting."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.files import REQUESTS

MARK = "\ufeff"  # the byte-order mark, three bytes in UTF-8


def line_files(spark: SparkSession, path: str, stream: bool = True,
               stored_as: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines from landed files, one row per line, values exactly as stored.

    ``stored_as='parquet'`` reads files with a ``value`` column; ``'text'`` reads
    newline-separated text files.
    """
    reader = spark.readStream if stream else spark.read
    if max_files_per_trigger and stream:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stored_as == "text":
        return reader.option("lineSep", "\n").text(path)
    return reader.schema("value string").parquet(path)


def _starts_with_mark(spark: SparkSession, file) -> bool:
    """Whether the (decompressed) content of a file starts with a byte-order mark."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        content = codec.createInputStream(stream) if codec else stream
        return all(content.read() == byte for byte in MARK.encode())
    finally:
        stream.close()


def _restore_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the mark before the first line of each file; a task reads the lines of a file in order."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column("file").to_numpy(zero_copy_only=False)
        first = np.append(files[0] != last, files[1:] != files[:-1]) & (batch.column("start").to_numpy() == 0)
        last = files[-1]
        values = batch.column("value")
        marked = pc.binary_join_element_wise(pa.scalar(MARK, values.type), values, pa.scalar("", values.type))
        yield pa.record_batch([pc.if_else(pa.array(first), marked, values)], ["value"])


def exact_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, which end at ``\\n``, with every character kept.

    Spark's reader drops a byte-order mark at the start of a file. The first bytes of all files are
    therefore looked at, several files at a time, and lines of files with a mark get it back.
    """
    read = lambda paths: spark.read.option("lineSep", "\n").text(paths)
    lines = read(path)
    jvm = spark.sparkContext._jvm
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in lines.inputFiles()]
    with ThreadPoolExecutor(REQUESTS) as pool:
        marked = list(pool.map(lambda file: _starts_with_mark(spark, file), files))
    if not any(marked):
        return lines
    named = lambda wanted: [file.toString() for file, mark in zip(files, marked) if mark == wanted]
    restored = (read(named(True)).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"))
                .mapInArrow(_restore_marks, "value string"))
    return restored if all(marked) else read(named(False)).select("value").union(restored)


def csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Comma-separated lines into positional string fields ``f0, f1, ...``.

    The format has no header, no quoting and no trimming: quotes, tabs, spaces and
    byte-order marks are ordinary characters. Lines end at ``\\n``. An empty line
    gives no row; a missing or empty field is the empty string, never NULL.
    """
    columns = columns or ["f0"]
    lines = exact_lines(spark, path).where(F.col("value") != "")
    fields = F.split(F.col("value"), ",", -1)
    return lines.select(*[F.coalesce(F.get(fields, i), F.lit("")).alias(name)
                          for i, name in enumerate(columns)])
