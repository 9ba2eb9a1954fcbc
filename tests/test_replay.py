"""Replays, retries and restores never lose or undo a change.  All profiles are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from vitae import schema
from vitae.functions.json import parse_document
from vitae.operators import snapshots as sn
from vitae.plans.recovery import restore_snapshot, take_snapshot
from vitae.plans.sync import BATCH_LOG, ProfileStore, run_backfill, run_change_batch, run_import, run_relabel
from vitae.session import work_dir
from vitae.sources.exports import export_csv
from vitae.sources.store import BatchTable
from vitae.streaming.sync_stream import sync_change_stream

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def changes(spark, *rows):
    """Updates given as (seq, id, name)."""
    made = [(seq, NOW, "UPDATE", i, json.dumps({"id": i, "name": name}), None) for seq, i, name in rows]
    return spark.createDataFrame(made, schema.CHANGES)


def names(store):
    return {r.original_id: r.full_name for r in store.read().collect()}


def stream(spark, log, store):
    sync_change_stream(spark, log, store, work_dir(spark, "checkpoint")).awaitTermination()


def test_replay_after_a_restore_and_a_second_log(spark):
    store = ProfileStore(spark, work_dir(spark, "store"), buckets=2)
    snaps = sn.SnapshotStore(spark, work_dir(spark, "snapshots"))
    run_change_batch(store, changes(spark, (8, "a", "a8"), (1, "b", "b1")))
    name = take_snapshot(store, snaps, NOW).first()["snapshot_name"]
    logs = [work_dir(spark, "log") for _ in range(2)]
    # The change of b is older than the newest position of the snapshot, but newer than b's own.
    changes(spark, (5, "a", "late"), (6, "b", "b6"), (9, "c", "c9")).write.parquet(logs[0])
    changes(spark, (10, "c", "c10")).write.parquet(logs[1])
    stream(spark, logs[0], store)
    after = {"a": "a8", "b": "b6", "c": "c9"}
    assert names(store) == after
    restore_snapshot(store, snaps, name)
    assert names(store) == {"a": "a8", "b": "b1"}
    stream(spark, logs[0], store)
    assert names(store) == after
    stream(spark, logs[1], store)
    assert names(store) == after | {"c": "c10"}


def test_a_retry_keeps_what_was_written_since(spark):
    store = ProfileStore(spark, work_dir(spark, "store"), buckets=2)
    run_change_batch(store, changes(spark, (1, "a", "a1")))
    entry = spark.createDataFrame([("x", store.flat.latest(), None)], BATCH_LOG)
    BatchTable(spark, f"{store.root}/batch_log", BATCH_LOG).write(entry, "x")  # logged, then lost before any write
    requests = spark.createDataFrame([(1, "a", "new label", NOW)], schema.RELABEL_REQUESTS)
    run_relabel(store, requests, NOW)
    run_change_batch(store, changes(spark, (2, "b", "b2")), batch_id="x")
    assert {r.original_id: r.label for r in store.read().collect()} == {"a": "new label", "b": None}
    # The relabel's request 1 and change 1 of the same profile are two jobs.
    assert store.queue.read().filter("profile_id = 'a'").select("id").distinct().count() == 2


def test_a_backfill_keeps_change_positions(spark):
    store = ProfileStore(spark, work_dir(spark, "store"), buckets=2)
    run_change_batch(store, changes(spark, (8, "a", "a8"), (7, "b", "b7")))
    source = spark.createDataFrame([("a", '{"id": "a", "name": "source"}', None)], schema.SOURCE)
    run_backfill(store, source, NOW)
    run_change_batch(store, changes(spark, (5, "a", "late"), (5, "b", "late")))
    assert names(store) == {"a": "source", "b": "b7"}


def test_text_after_the_document_makes_it_invalid(spark):
    texts = ['{"a":1}', ' [1, 2]\n', '{"a":1}] junk', '{"a":1}, "x"]', '{"a":1} {', "1,2", "", "7", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in rows.filter(parse_document(rows.t).isNotNull()).collect()}
    assert got == {0, 1, 7}


def test_bulk_writes_queue_each_row_once_a_run(spark):
    store = ProfileStore(spark, work_dir(spark, "store"), buckets=2)
    snaps = sn.SnapshotStore(spark, work_dir(spark, "snapshots"))
    rows = [("a", '{"name": "A"}', None), ("a", '{"name": "B"}', None), ("c", '{"name": "C"}', None), ("d", "not json", None)]
    source = spark.createDataFrame(rows, schema.SOURCE)
    for run in ("first", "first", "second"):  # a retry, then a new run
        run_backfill(store, source, NOW, run=run)
    name = take_snapshot(store, snaps, NOW).first()["snapshot_name"]
    restore_snapshot(store, snaps, name, NOW, run="first")
    restore_snapshot(store, snaps, name, NOW, run="first")
    path = work_dir(spark, "csv")
    export_csv(store.read(), path)
    other = ProfileStore(spark, work_dir(spark, "store"), buckets=2)
    for _ in range(2):
        run_import(other, path, NOW, run="first")
    assert names(other) == names(store)
    queued = [(r.writer, r.profile_id) for s in (store, other) for r in s.queue.read().collect()]
    expected = [("backfill", i) for i in "aacc"] + [("import", i) for i in "ac"] + [("restore", i) for i in "ac"]
    assert sorted(queued) == expected
    for table in (store.queue_log, store.outbox):
        assert table.read().count() == 6
    assert store.queue.read().select("id").distinct().count() == 6
