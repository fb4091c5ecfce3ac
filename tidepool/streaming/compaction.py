"""Merging the small files of hourly partitions, beside the stream that lands them.

Merged files are prepared outside the table. Each partition folder is then exchanged for its successor by
two renames. A merge that was stopped between them is finished by ``finish_merges`` before the
table is next written; a merge that was stopped earlier has changed nothing. Replaced folders are kept
below the merge's work folder (``old``), for whoever runs the table to remove.

The stream may repeat its last batch after a restart. Each merge therefore lists the partitions that hold
all rows up to that batch, and the repeated batch leaves these out (``merged_hours``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.files import FileSystem, each


def _merges(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/merges"


def _folder(dt: str, hr: str) -> str:
    return f"dt={dt}/hr={hr}"


def merged_hours(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """Partitions, as ``dt=../hr=..``, whose merged files already hold the rows of ``batch_id``."""
    folder = _merges(checkpoint)
    fs = FileSystem(spark, folder)
    runs = [name for name in fs.list_names(folder) if int(name.split("-")[0]) >= batch_id]
    return sorted({hour for name in runs if fs.exists(f"{folder}/{name}/hours")
                   for hour in fs.read_text(f"{folder}/{name}/hours").splitlines()})


def _move(fs: FileSystem, source: str, target: str) -> None:
    fs.mkdirs(target.rsplit("/", 1)[0])
    if not fs.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")


def finish_merges(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Put the merged folder of every partition in place whose exchange was stopped halfway."""
    folder, path = _merges(checkpoint), path.rstrip("/")
    fs = FileSystem(spark, folder)
    for name in fs.list_names(folder):
        run = f"{folder}/{name}"
        if fs.exists(f"{run}/done") or not fs.exists(f"{run}/hours"):
            continue
        for hour in fs.read_text(f"{run}/hours").splitlines():
            if fs.exists(f"{run}/old/{hour}") and fs.exists(f"{run}/new/{hour}") and not fs.exists(f"{path}/{hour}"):
                _move(fs, f"{run}/new/{hour}", f"{path}/{hour}")
        fs.touch(f"{run}/done")


def _numbered(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with ``_place``, their number from 0 within their partition: by file, then by row."""
    before = F.sum("n").over(Window.partitionBy("dt", "hr").orderBy("file")) - F.col("n")
    starts = counts.select(F.col("file").alias("_file"), before.alias("_before"))
    named = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return named.join(starts, "_file").withColumn("_place", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def merge_files(spark: SparkSession, path: str, checkpoint: str, schema: str, partitions: list[tuple[str, str]],
                last_batch: int, rows_per_file: int) -> list[tuple[str, str]]:
    """Rewrite those of ``partitions`` that have more or larger files than ``rows_per_file`` asks for.

    Rows are numbered within their partition and cut into files by number, so that large partitions are
    written by several tasks and every file but the last is full. Nothing else may write to the table
    meanwhile. Partitions with files of a batch after ``last_batch``, which was stopped midway, are left for
    a later merge. Returns the partitions that were rewritten.
    """
    path = path.rstrip("/")
    fs = FileSystem(spark, path)
    read = lambda hours: (spark.read.schema(schema).option("basePath", path)
                          .parquet(*[f"{path}/{_folder(*hour)}" for hour in hours]))
    if not partitions:
        return []
    counts = read(partitions).groupBy("dt", "hr", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n")).persist()
    try:
        batch = F.regexp_extract("file", r"/batch-(\d+)-[^/]*$", 1).try_cast("bigint")
        hours = (counts.groupBy("dt", "hr").agg(F.sum("n").alias("n"), F.max("n").alias("largest"), F.count("*").alias("files"),
                                                F.max(batch).alias("batch")).collect())
        wanted = [(h["dt"], h["hr"]) for h in sorted(hours) if (h["batch"] is None or h["batch"] <= last_batch)
                  and (h["files"] != -(-h["n"] // rows_per_file) or h["largest"] > rows_per_file)]
        if not wanted:
            return []
        run = f"{_merges(checkpoint)}/{last_batch:012d}-{len(fs.list_names(_merges(checkpoint))):06d}"
        files = sum(-(-h["n"] // rows_per_file) for h in hours if (h["dt"], h["hr"]) in set(wanted))
        numbered = _numbered(read(wanted), counts).withColumn("_part", F.expr(f"_place DIV {rows_per_file}")).drop("_place")
        (numbered.repartition(max(1, min(files, spark.sparkContext.defaultParallelism * 4)), "dt", "hr", "_part")
         .write.partitionBy("dt", "hr", "_part").parquet(f"{run}/parts"))
    finally:
        counts.unpersist()

    def prepare(hour: str) -> None:
        fs.mkdirs(f"{run}/new/{hour}")
        for part in fs.list_names(f"{run}/parts/{hour}"):
            for file in fs.list_data_files(f"{run}/parts/{hour}/{part}"):
                ending = file.rsplit("/", 1)[-1].split(".", 1)[-1]
                _move(fs, file, f"{run}/new/{hour}/merged-{last_batch:012d}-{int(part.split('=')[1]):05d}.{ending}")
        fs.touch(f"{run}/new/{hour}/_SUCCESS")

    def exchange(hour: str) -> None:
        _move(fs, f"{path}/{hour}", f"{run}/old/{hour}")
        _move(fs, f"{run}/new/{hour}", f"{path}/{hour}")

    folders = [_folder(*hour) for hour in wanted]
    each(prepare, folders)
    fs.write_text(f"{run}/hours", "\n".join(folders))
    each(exchange, folders)
    fs.touch(f"{run}/done")
    return wanted
