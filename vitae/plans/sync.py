"""The profile store and the jobs that write it.

A store is one folder holding the flat table (versioned, with tombstones and
change positions) and its side tables: per-change outcomes, a dead-letter
table of failed changes, the quarantine of failed backfill rows, the
embedding queue, its log and its outbox.  Side tables are written per batch
id, so a retried batch replaces its own rows instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae import schema
from vitae.operators import queue as qu
from vitae.operators import sync as sy
from vitae.operators.flatten import flatten_rows
from vitae.operators.keyed import RANGE_WIDTH
from vitae.plans.backfill import backfill_counts, backfill_stored
from vitae.session import checkpoint_dir, configure
from vitae.sources.exports import imported_rows, read_csv
from vitae.sources.store import BatchTable, BucketedTable

OUTCOMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("original_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
DEAD_LETTERS = T.StructType(schema.CHANGES.fields + [T.StructField("reason", T.StringType())])
QUARANTINE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("original_id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUEUE_LOG = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
BACKFILL_REPORT = T.StructType(
    [
        T.StructField("source_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
        T.StructField("failed_count", T.LongType()),
        T.StructField("warning", T.BooleanType()),
    ]
)
OUTBOX = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)


class ProfileStore:
    """The flat table and its side tables under one root folder.

    The flat table is split into ``buckets`` hash buckets of original_id (the
    count is fixed when the store is first written).  A change batch reads only the
    buckets holding keys it changes and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        configure(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.flat = BucketedTable(spark, f"{self.root}/flat", schema.STORED, sy.KEY, buckets)
        self.outcomes = BatchTable(spark, f"{self.root}/outcomes", OUTCOMES)
        self.dead_letters = BatchTable(spark, f"{self.root}/dead_letters", DEAD_LETTERS)
        self.quarantine = BatchTable(spark, f"{self.root}/quarantine", QUARANTINE)
        self.queue = BatchTable(spark, f"{self.root}/queue", schema.QUEUE)
        self.queue_log = BatchTable(spark, f"{self.root}/queue_log", QUEUE_LOG)
        self.outbox = BatchTable(spark, f"{self.root}/outbox", OUTBOX)
        self.reports = BatchTable(spark, f"{self.root}/backfill_reports", BACKFILL_REPORT)

    def read(self) -> DataFrame:
        """The live flat rows of the newest version."""
        return sy.visible(self.flat.read())

    def stored(self) -> DataFrame:
        return self.flat.read()

    def record_outcomes(self, classified: DataFrame, batch_id: str) -> None:
        """Writes the outcome of each change once, and failed ones whole to the dead letters."""
        self.outcomes.write(sy.distinct_changes(sy.sync_outcomes(classified)), batch_id)
        self.dead_letters.write(sy.distinct_changes(classified.filter(F.col("outcome") == sy.FAILED)), batch_id)

    def write_run(self, rows: DataFrame, name: str) -> int:
        """Writes the whole table as the version of a named run, once however often it is tried."""
        version = self.flat.version_tagged(name)
        return self.flat.write(rows, tag=name) if version is None else version

    def queue_rows(self, written: DataFrame, kind: str, run: str, version: int, now: dt.datetime) -> None:
        """Queues one embedding job per row that a bulk write has written."""
        numbered = written.select(
            sy.KEY, F.lit(version).cast("bigint").alias("seq"), F.lit(now).cast("timestamp").alias("ts")
        )
        self.publish_jobs(qu.enqueue_vectorization(numbered, kind, run), f"{kind}-{run}")

    def publish_jobs(self, queue: DataFrame, batch_id: str) -> DataFrame:
        """Appends jobs not queued before, with their log lines and messages."""
        queue = queue.checkpoint(eager=True)
        # Equal jobs have equal positions, so only that part of the queue is read.
        span = queue.agg(F.min("seq").alias("first"), F.max("seq").alias("last")).first()
        fresh = queue
        if span["first"] is not None:
            known = self.queue.read().filter(F.col("seq").between(span["first"], span["last"]))
            fresh = qu.new_jobs(queue, known).checkpoint(eager=True)
        # The queue comes last: a retry takes jobs as new until all three are written.
        self.queue_log.write(qu.vectorization_log(fresh), batch_id)
        self.outbox.write(qu.vectorization_requests(fresh), batch_id)
        self.queue.write(fresh, batch_id)
        self.outbox.announce(batch_id)
        return fresh


def run_name(run: str | None) -> str:
    """The given name of a bulk write's run, or a new one."""
    return run or uuid.uuid4().hex


def merged_rows(current: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows after ``new`` ones are written over or beside ``current`` ones.

    A row keeps the position of the last change applied to its key, so an older
    change can't undo it.  Tombstones and rows not written again are carried over.
    """
    carried = current.join(new.select(sy.KEY), sy.KEY, "left_anti")
    positions = current.select(sy.KEY, F.col("_seq").alias("_position"))
    placed = new.join(positions, sy.KEY, "left").withColumn("_seq", F.greatest("_seq", "_position"))
    return carried.unionByName(placed.drop("_position"))


def run_backfill(
    store: ProfileStore,
    src: DataFrame,
    now: dt.datetime,
    with_labels: bool = False,
    replace: bool = False,
    seq: int = -1,
    run: str | None = None,
    queue_jobs: bool = True,
) -> int:
    """Backfills ``src`` into the store as one new complete version.

    ``replace`` starts from an empty table (a full refresh); readers see the
    old version until the new one is committed.  Failing documents go to the
    quarantine table with their reason.  Every written row queues one embedding job,
    unless ``queue_jobs`` is false.  A retry under the same ``run`` name repeats nothing
    that was already written.
    """
    run = run_name(run)
    checkpoint_dir(store.spark)
    current = None if replace or not store.flat.exists() else store.stored()
    # The table and the quarantine both come from one parse of the source, kept in the shared folder.
    rows = flatten_rows(src).checkpoint(eager=True)
    new, rejects = backfill_stored(src, now, current, with_labels, seq, rows)
    if current is not None:
        new = merged_rows(current, new)
    version = store.write_run(new, f"backfill-{run}")
    store.quarantine.write(rejects, f"backfill-{run}")
    store.reports.write(backfill_counts(src, store.read()), f"backfill-{run}")
    if queue_jobs:
        written = rows.filter(F.col("_eligible") & ~F.col("_failed")).select(sy.KEY).distinct()
        store.queue_rows(written, qu.BACKFILL, run, version, now)
    return version


def run_import(store: ProfileStore, path: str, now: dt.datetime, run: str | None = None) -> int:
    """Appends a CSV export to the store's table and queues one embedding job per row.

    Fails before any write when the files hold an id twice or one the table already
    has.  A retry under the same ``run`` name repeats nothing that was already written.
    """
    checkpoint_dir(store.spark)
    run = run_name(run)
    version = store.flat.version_tagged(f"import-{run}")
    if version is None:
        new = sy.as_stored(imported_rows(store.spark, path, store.read()))
        version = store.write_run(merged_rows(store.stored(), new), f"import-{run}")
    store.queue_rows(read_csv(store.spark, path).select(sy.KEY), qu.IMPORT, run, version, now)
    return version


BATCH_LOG = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("base_version", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)


def run_change_batch(
    store: ProfileStore,
    changes: DataFrame,
    batch_id: str | None = None,
    range_width: int = RANGE_WIDTH,
) -> tuple[int, DataFrame]:
    """Applies one batch of changes and writes the next table version.

    Also writes per-change outcomes, failed changes to the dead-letter table
    and one queue job, log line and outbox message per applied upsert.  Side
    outputs are written under the batch id and always computed from the version
    the batch first started from, so a retry gives the same ones.  The table is
    built on the newest version: what others wrote before a retry stays, and
    the position of each key tells which changes are still to be applied.
    Returns the version holding the batch and the applied changes.
    """
    checkpoint_dir(store.spark)
    log = BatchTable(store.spark, f"{store.root}/batch_log", BATCH_LOG)
    done = log.read().filter(F.col("batch_id") == batch_id).first() if batch_id is not None else None
    if done:
        base_version = done["base_version"]
    else:
        base_version = store.flat.latest()
        if batch_id is not None:
            # Recorded before any write, so a retry finds the version it started from.
            entry = store.spark.createDataFrame([(batch_id, base_version, None)], BATCH_LOG)
            log.write(entry, batch_id)
    # The documents stay where they are parsed; positions and outcomes tell which of them count.
    classified = sy.classify_changes(changes).checkpoint(eager=True)
    distinct = sy.distinct_changes(classified.select("seq", "ts", sy.KEY, "outcome")).checkpoint(eager=True)
    # Only buckets holding a changed key are read; there are at most as many
    # as the table has buckets.
    keys = distinct.filter(F.col("outcome").isin(sy.SYNCED, sy.DELETED)).select(sy.KEY).distinct()
    counts = dict(keys.groupBy(store.flat.bucket_of(F.col(sy.KEY))).count().collect())
    touched = sorted(counts)
    stored = store.flat.read(base_version, buckets=touched)
    applied = sy.applied_changes(stored, distinct, range_width).checkpoint(eager=True)
    tag = f"batch{batch_id}" if batch_id is not None else ""
    version = store.flat.version_tagged(tag) if tag else None
    if version is None:
        newest = store.flat.latest()
        pending = applied
        if newest != base_version:
            current = store.flat.read(newest, buckets=touched)
            pending = sy.applied_changes(current, distinct, range_width).checkpoint(eager=True)
        version = store.flat.write_changes(sy.changed_rows(pending, classified), counts, tag=tag, base=newest)
    batch = batch_id if batch_id is not None else f"v{version}"
    store.record_outcomes(classified, batch)
    written = applied.filter(F.col("outcome") == sy.SYNCED).select(sy.KEY, "seq", "ts")
    # After a restore, a replayed log applies changes again whose jobs are queued already.
    store.publish_jobs(qu.enqueue_vectorization(written), batch)
    return version, applied


def run_relabel(store: ProfileStore, requests: DataFrame, now: dt.datetime) -> int:
    """Applies label requests to live rows, writes a version, queues their jobs.

    Only the buckets holding a requested id are read and rewritten.
    """
    checkpoint_dir(store.spark)
    wanted = sy.latest_relabels(requests).checkpoint(eager=True)
    touched = sorted(r[0] for r in wanted.select(store.flat.bucket_of(F.col(sy.KEY))).distinct().collect())
    base = store.flat.latest()
    stored = store.flat.read(base, buckets=touched)
    live = stored.filter(~F.col("_deleted"))
    relabeled = sy.relabel_profiles(live.drop("_deleted"), requests).checkpoint(eager=True)
    carried = stored.filter("_deleted").select(schema.STORED_COLUMNS)
    rows = relabeled.drop("_relabeled").withColumn("_deleted", F.lit(False))
    version = store.flat.write(
        carried.unionByName(rows.select(schema.STORED_COLUMNS)), buckets=touched, base=base
    )
    reached = relabeled.filter("_relabeled").join(wanted, sy.KEY)
    jobs = reached.select(sy.KEY, F.col("request_id").alias("seq"), F.lit(now).cast("timestamp").alias("ts"))
    store.publish_jobs(qu.enqueue_vectorization(jobs, qu.RELABEL), f"relabel-{version}")
    return version
