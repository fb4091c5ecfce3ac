"""Event-time partition commit for hourly partitioned tables.

The commit watermark is the largest event time seen so far less a lag; NULL times
never move it. A partition (dt, hr) has partition time ``dt hr:00:00`` and commits
once the watermark is strictly later than that time plus a delay. Committing
registers the partition in the catalog and then writes a ``_SUCCESS`` marker in its
folder. A committed partition that receives late rows becomes pending again and is
committed again. The default partition (NULL time) is never committed by time.

The watermark, the pending partitions and the highest offset landed per topic
partition are saved per batch id in the job's checkpoint folder, so a restarted
batch starts from the state its first attempt started from.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from ..sinks.files import FileSystem, each

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def _fmt(ts: datetime | None) -> str | None:
    return ts.strftime(TIME_FORMAT) if ts else None


def _parse(text: str | None) -> datetime | None:
    return datetime.strptime(text, TIME_FORMAT) if text else None


class CommitState:
    """Watermark inputs and pending partitions after a batch."""

    def __init__(self, max_event_time: datetime | None = None,
                 pending: list[tuple[str | None, str | None]] | None = None,
                 offsets: dict[str, int] | None = None):
        self.max_event_time = max_event_time
        self.pending = sorted(set(pending or []), key=lambda p: (p[0] or "", p[1] or ""))
        self.offsets = dict(offsets or {})

    def to_json(self) -> str:
        return json.dumps({"max_event_time": _fmt(self.max_event_time),
                           "pending": [list(p) for p in self.pending],
                           "offsets": self.offsets})

    @staticmethod
    def from_json(text: str) -> "CommitState":
        d = json.loads(text)
        return CommitState(_parse(d.get("max_event_time")),
                           [tuple(p) for p in d.get("pending", [])], d.get("offsets", {}))


def state_dir(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/partition-commit"


def load_state(spark: SparkSession, checkpoint: str, before_batch: int | None = None) -> CommitState:
    """State saved by the latest batch before ``before_batch`` (any batch if None)."""
    folder = state_dir(checkpoint)
    fs = FileSystem(spark, folder)
    ids = sorted(int(n.split(".")[0]) for n in fs.list_names(folder) if n.endswith(".json"))
    if before_batch is not None:
        ids = [i for i in ids if i < before_batch]
    if not ids:
        return CommitState()
    return CommitState.from_json(fs.read_text(f"{folder}/{ids[-1]:012d}.json"))


_SAVED: dict[str, set[int]] = {}


def save_state(spark: SparkSession, checkpoint: str, batch_id: int, state: CommitState,
               keep: int = 20) -> None:
    """Save the state of a batch; older state files saved by this process are pruned."""
    folder = state_dir(checkpoint)
    fs = FileSystem(spark, folder)
    fs.mkdirs(folder)
    fs.write_text(f"{folder}/{batch_id:012d}.json", state.to_json())
    mine = _SAVED.setdefault(folder, set())
    mine.add(batch_id)
    ids = sorted(int(n.split(".")[0]) for n in fs.list_names(folder) if n.endswith(".json"))
    for old in ids[:-keep]:
        if old in mine:
            fs.delete(f"{folder}/{old:012d}.json", False)
            mine.discard(old)


def partition_time(dt: str | None, hr: str | None) -> datetime | None:
    if dt is None or hr is None:
        return None
    try:
        return datetime.strptime(f"{dt} {hr}", "%Y-%m-%d %H")
    except ValueError:
        return None


def commit_watermark(state: CommitState, lag_seconds: int) -> datetime | None:
    if state.max_event_time is None:
        return None
    return state.max_event_time - timedelta(seconds=lag_seconds)


def is_due(dt: str | None, hr: str | None, watermark: datetime | None, delay_seconds: int) -> bool:
    start = partition_time(dt, hr)
    return start is not None and watermark is not None and \
        watermark > start + timedelta(seconds=delay_seconds)


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_folder(table_path: str, dt: str | None, hr: str | None) -> str:
    return f"{table_path.rstrip('/')}/dt={dt or DEFAULT_PARTITION}/hr={hr or DEFAULT_PARTITION}"


def commit_partitions(spark: SparkSession, table: str, table_path: str,
                      partitions: list[tuple[str, str]]) -> None:
    """Register the partitions in the catalog (one statement), then write their success markers."""
    if not partitions:
        return
    specs = " ".join(f"PARTITION (dt={_sql_text(dt)}, hr={_sql_text(hr)})" for dt, hr in partitions)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    fs = FileSystem(spark, table_path)
    each(lambda partition: fs.touch(f"{partition_folder(table_path, *partition)}/_SUCCESS"), partitions)


def is_committed(spark: SparkSession, table: str, table_path: str, dt: str | None,
                 hr: str | None, registered: set | None = None) -> bool:
    """True if the catalog lists the partition and its success marker exists."""
    if dt is None or hr is None:
        return False
    if registered is None:
        registered = registered_partitions(spark, table)
    marker = f"{partition_folder(table_path, dt, hr)}/_SUCCESS"
    return (dt, hr) in registered and FileSystem(spark, table_path).exists(marker)


def registered_partitions(spark: SparkSession, table: str) -> set:
    out = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(kv.split("=", 1) for kv in row[0].split("/"))
        out.add((spec.get("dt"), spec.get("hr")))
    return out


def commit_due(spark: SparkSession, table: str, table_path: str, state: CommitState,
               lag_seconds: int, delay_seconds: int, flush: bool = False) -> list:
    """Commit the pending partitions that are due (all time partitions when ``flush``)."""
    wm = commit_watermark(state, lag_seconds)
    done, still = [], []
    for dt, hr in state.pending:
        if partition_time(dt, hr) is not None and (flush or is_due(dt, hr, wm, delay_seconds)):
            done.append((dt, hr))
        else:
            still.append((dt, hr))
    commit_partitions(spark, table, table_path, done)
    state.pending = still
    return done
