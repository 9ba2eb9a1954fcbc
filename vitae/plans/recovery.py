"""Snapshot, restore and catch-up jobs over a profile store.

A snapshot keeps the change-log position of every row and the hidden
tombstones of deleted ones.  Restoring writes it as a new table version (one
step that readers cannot see half done); replaying the log from a fresh
checkpoint then brings the table current again, since each row ignores only
changes at or below its own position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae import schema
from vitae.operators import queue as qu
from vitae.operators import snapshots as sn
from vitae.operators import sync as sy
from vitae.plans.sync import ProfileStore, run_name
from vitae.session import checkpoint_dir

RESTORE_RESULT = T.StructType(
    [
        T.StructField("snapshot_name", T.StringType()),
        T.StructField("restored_count", T.LongType()),
        T.StructField("previous_count", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)
NO_SNAPSHOT_MESSAGE = "No backup tables found for emergency restore"


def log_position(store: ProfileStore) -> int:
    """The highest change position applied to the store's table (-1 if none)."""
    row = store.stored().agg(F.max("_seq").alias("p")).first()
    return -1 if row is None or row["p"] is None else int(row["p"])


def take_snapshot(store: ProfileStore, snapshots: sn.SnapshotStore, now: dt.datetime) -> DataFrame:
    """Snapshots the store's rows with their positions and tombstones."""
    return snapshots.create(store.stored(), now, log_position(store))


def restore_snapshot(
    store: ProfileStore, snapshots: sn.SnapshotStore, name: str, now: dt.datetime | None = None, run: str | None = None
) -> DataFrame:
    """Replaces the table with snapshot ``name``; fails before any change if unknown.

    Every restored row queues one embedding job, at the time ``now`` (by default the
    current one).  A retry under the same ``run`` name repeats nothing that was already written.
    """
    checkpoint_dir(store.spark)
    run = run_name(run)
    entry = snapshots.entries().filter(F.col("snapshot_name") == name).first()
    if entry is None:
        raise sn.SnapshotError(f"snapshot {name} does not exist")
    previous = store.read().count()
    rows = snapshots.read(name)
    if "_seq" not in rows.columns:  # a snapshot of a plain flat table
        position = entry["log_position"] if entry["log_position"] is not None else -1
        rows = sy.as_stored(sn.restorable(rows), position)
    version = store.write_run(rows.select(schema.STORED_COLUMNS), f"restore-{run}")
    live = sy.visible(store.flat.read(version))
    store.queue_rows(live.select(sy.KEY), qu.RESTORE, run, version, now or dt.datetime.now(dt.timezone.utc))
    restored = live.count()
    message = f"Restored {restored} records from {name} (previous count: {previous})"
    return store.spark.createDataFrame([(name, restored, previous, message)], RESTORE_RESULT)


def restore_latest(store: ProfileStore, snapshots: sn.SnapshotStore) -> tuple[DataFrame, str]:
    """Restores the snapshot with the greatest name, or reports that none exists."""
    names = snapshots.names() if snapshots.catalog.exists() else []
    if not names:
        empty = store.spark.createDataFrame([], RESTORE_RESULT)
        return empty.select("snapshot_name", "restored_count", "previous_count"), NO_SNAPSHOT_MESSAGE
    latest = max(names)
    result = restore_snapshot(store, snapshots, latest)
    return result.select("snapshot_name", "restored_count", "previous_count"), result.first()["message"]
