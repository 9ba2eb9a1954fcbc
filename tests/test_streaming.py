"""Streaming sync and file loading equal their batch forms across restarts."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from tests.conftest import data_folder
from vitae.operators.queue import enqueue_vectorization, vectorization_requests
from vitae.plans import jobs
from vitae.plans.sync import OUTBOX, ProfileStore, run_backfill
from vitae.session import work_dir
from vitae.sources.store import BatchTable
from vitae.streaming.outbox import deliver_requests
from vitae.streaming.sync_stream import sync_change_stream

START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def write_parts(df, root, parts, seed=7):
    """Writes ``df`` as ``parts`` Parquet files in random row order, one per folder step."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(root)
        time.sleep(0.05)


def rows_without_created(df):
    return {r["original_id"]: {k: v for k, v in r.asDict().items() if k != "created_at"} for r in df.collect()}


def test_stream_with_restarts_equals_batch(spark):
    folder = data_folder("sf0.01")
    changes = jobs.changes(spark, folder)
    landing = work_dir(spark, "changes")
    first, second = changes.randomSplit([0.5, 0.5], seed=3)
    write_parts(first, landing, 2)
    store = ProfileStore(spark, work_dir(spark, "stream"))
    run_backfill(store, jobs.source(spark, folder), START, with_labels=True, queue_jobs=False)
    checkpoint = work_dir(spark, "checkpoint")
    sync_change_stream(spark, landing, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    write_parts(second, landing, 2, seed=11)
    sync_change_stream(spark, landing, store, checkpoint, max_files_per_trigger=1).awaitTermination()
    # A third start finds nothing new and changes nothing.
    sync_change_stream(spark, landing, store, checkpoint).awaitTermination()
    got = rows_without_created(store.read())
    want = rows_without_created(jobs.apply_change_batch_job(spark, folder))
    assert got == want
    outbox = store.outbox.read()
    assert outbox.count() == outbox.dropDuplicates(["profile_id", "seq"]).count()
    live = {(r["profile_id"], r["seq"]) for r in outbox.collect()}
    batch_jobs = {(r["profile_id"], r["seq"]) for r in jobs.enqueue_vectorization_job(spark, folder).collect()}
    assert live <= batch_jobs
    tombstones = store.stored().filter("_deleted").count()
    assert tombstones > 0


def test_retried_batch_replaces_its_own_outputs(spark):
    from vitae.plans.sync import run_change_batch

    folder = data_folder("sf0.001")
    store = ProfileStore(spark, work_dir(spark, "retry"))
    run_backfill(store, jobs.source(spark, folder), START, with_labels=True)
    changes = jobs.changes(spark, folder)
    run_change_batch(store, changes, batch_id="7")
    versions = store.flat.versions()
    queue = sorted(map(tuple, store.queue.read().collect()))
    run_change_batch(store, changes, batch_id="7")
    assert store.flat.versions() == versions
    assert sorted(map(tuple, store.queue.read().collect())) == queue


def test_a_consumer_gets_every_request_once_and_nothing_of_failed_attempts(spark):
    # Keys, requests and the failed attempt are made up for the test.
    store = ProfileStore(spark, work_dir(spark, "outbox"))
    received = BatchTable(spark, work_dir(spark, "received"), OUTBOX)
    checkpoint = work_dir(spark, "outbox-checkpoint")

    def written(*rows):
        frame = spark.createDataFrame([(key, seq, START) for key, seq in rows], "original_id string, seq long, ts timestamp")
        return enqueue_vectorization(frame)

    def deliver():
        deliver_requests(spark, store, checkpoint, received.write).awaitTermination()
        return sorted((r.profile_id, r.seq) for r in received.read().collect())

    assert deliver() == []
    failed = f"{store.outbox.root}/batch=one"
    vectorization_requests(written(("a", 1))).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(failed)
    assert store.outbox.read().count() == 0
    store.publish_jobs(written(("a", 1), ("b", 2)), "one")
    assert deliver() == [("a", 1), ("b", 2)]
    store.publish_jobs(written(("a", 1), ("b", 2)), "one")
    store.publish_jobs(written(("b", 2), ("c", 3)), "two")
    assert deliver() == [("a", 1), ("b", 2), ("c", 3)]
    assert deliver() == [("a", 1), ("b", 2), ("c", 3)]
