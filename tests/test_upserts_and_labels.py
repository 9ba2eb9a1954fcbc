"""Upserts, deletes, relabels and backfills on small invented tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vitae import schema
from vitae.operators import sync as sy
from vitae.plans.backfill import backfill
from vitae.plans.sync import ProfileStore, run_backfill, run_change_batch, run_relabel
from vitae.session import work_dir

NOW = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def source(spark, rows):
    return spark.createDataFrame([(i, json.dumps(d) if d is not None else None, lab) for i, d, lab in rows], schema.SOURCE)


def by_id(df):
    return {r["original_id"]: r.asDict() for r in df.collect()}


def test_backfill_leaves_labels_and_deletes_nothing(spark):
    first = source(spark, [("a", {"name": "A"}, "L1"), ("b", {"name": "B"}, "L2")])
    flat, _ = backfill(first, NOW, with_labels=True)
    again = source(spark, [("a", {"name": "A2"}, "X"), ("c", {"name": "C"}, "L3")])
    merged, _ = backfill(again, LATER, target=flat, with_labels=False)
    got = by_id(merged)
    assert set(got) == {"a", "b", "c"}
    assert (got["a"]["full_name"], got["a"]["label"]) == ("A2", "L1")
    assert got["c"]["label"] is None and got["b"]["full_name"] == "B"
    assert got["a"]["created_at"].year == 2023 and got["a"]["last_updated"].year == 2024


def test_backfill_twice_gives_the_same_table(spark):
    src = source(spark, [("a", {"name": "A"}, "L1"), (None, {"id": "b", "name": "B"}, None), ("a", {"name": "Z"}, "L0")])
    once, _ = backfill(src, NOW, with_labels=True)
    twice, _ = backfill(src, NOW, target=once, with_labels=True)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert by_id(once)["a"]["full_name"] == "A"  # the smaller profile text wins


def test_dedupe_prefers_own_id_then_text_then_null_label(spark):
    rows = spark.createDataFrame(
        [("k", None, "{\"b\":1}", None), ("k", "k", "{\"z\":1}", "L"), ("k", "k", "{\"z\":1}", None)],
        "original_id string, id string, profile string, label string",
    )
    win = sy.dedupe_rows(rows, ["id", "profile", "label"]).first()
    assert (win["id"], win["profile"], win["label"]) == ("k", '{"z":1}', None)


def test_upsert_columns_keeps_labels_and_nulls_new_keys(spark):
    target = spark.createDataFrame([("a", "A", "L")], "original_id string, full_name string, label string")
    incoming = spark.createDataFrame([("a", None, "X"), ("b", "B", "Y")], "original_id string, full_name string, label string")
    got = by_id(sy.upsert_columns(target, incoming, ["full_name"]))
    assert got == {"a": {"original_id": "a", "full_name": None, "label": "L"},
                   "b": {"original_id": "b", "full_name": "B", "label": None}}
    replaced = by_id(sy.upsert_rows(target, incoming))
    assert replaced["a"] == {"original_id": "a", "full_name": None, "label": "X"}


def test_relabel_takes_the_latest_request_and_ignores_unknown_ids(spark):
    store = ProfileStore(spark, work_dir(spark, "relabel"), buckets=4)
    run_backfill(store, source(spark, [("a", {"name": "A"}, "L1"), ("b", {"name": "B"}, "L2")]), NOW, with_labels=True, queue_jobs=False)
    t0 = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, "a", "new", t0), (2, "a", None, t0 + dt.timedelta(hours=1)), (2, "a", None, t0 + dt.timedelta(hours=1)),
         (3, " b", "pad", t0), (4, "zzz", "x", t0), (5, None, "x", t0)],
        schema.RELABEL_REQUESTS,
    )
    run_relabel(store, requests, LATER)
    got = {k: v["label"] for k, v in by_id(store.read()).items()}
    assert got == {"a": None, "b": "L2"}
    assert store.queue.read().select("profile_id").distinct().collect()[0][0] == "a"
    run_relabel(store, requests, LATER)
    assert store.queue.read().count() == 1


def test_delete_of_missing_row_does_nothing(spark):
    target = spark.createDataFrame([("a",)], "original_id string")
    deletes = spark.createDataFrame([("DELETE", "zzz"), ("DELETE", None), ("UPDATE", "a")], "op string, original_id string")
    assert [r[0] for r in sy.delete_profiles(target, deletes).collect()] == ["a"]
    assert sy.delete_profiles(target, deletes.withColumn("original_id", F.lit("a"))).count() == 0


def test_failed_changes_are_kept_whole_as_dead_letters(spark):
    rows = [
        (1, None, "INSERT", "a", '{"name": "a"}', "x"), (2, None, "UPDATE", "a", "not json", "y"),
        (3, None, "DELETE", "b", "not json", None), (4, None, "INSERT", None, "[]", None), (5, None, "INSERT", "c", "{}", None),
    ]
    store = ProfileStore(spark, work_dir(spark, "dead-letters"))
    run_change_batch(store, spark.createDataFrame(rows, schema.CHANGES), batch_id="1")
    assert [tuple(r) for r in store.dead_letters.read().collect()] == [(*rows[1], "document is not one valid JSON value")]
    outcomes = {r.seq: r.outcome for r in store.outcomes.read().collect()}
    assert outcomes == {1: "synced", 2: "failed", 3: "deleted", 4: "no_id", 5: "empty"}
