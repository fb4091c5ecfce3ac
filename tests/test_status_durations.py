"""Time in each status, on made-up order versions."""

import datetime as dt

from tidepool.operators.versions import status_durations

T = dt.datetime(2026, 3, 2)


def at(seconds):
    return None if seconds is None else T + dt.timedelta(seconds=seconds)


def test_stays_run_over_other_changes_and_split_at_gaps(spark):
    versions = [(1, 1, "paid", 0, 10), (1, 2, "paid", 10, 15), (1, 3, "sent", 15, 15), (1, 4, "paid", 15, None),
                (2, 1, "paid", 0, 4), (2, 2, "paid", 6, 9), (3, 1, None, 0, 1), (3, 2, None, 1, 3), (4, 1, "new", 0, None)]
    rows = [(key, version, status, at(a), at(b)) for key, version, status, a, b in versions]
    df = spark.createDataFrame(rows, "order_id long, version long, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r.status: tuple(r)[1:] for r in status_durations(df, "order_id").collect()}
    assert got == {"paid": (3, 1, 22000 / 3, 4000.0, 15000), "sent": (1, 0, 0.0, 0.0, 0), None: (1, 0, 3000.0, 3000.0, 3000),
                   "new": (0, 1, None, None, None)}
