"""Exports, imports and snapshots round-trip; retention and restore rules hold.

The rows below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from vitae import schema
from vitae.operators import snapshots as sn
from vitae.operators import sync as sy
from vitae.plans import jobs
from vitae.plans.recovery import restore_latest, restore_snapshot, take_snapshot
from vitae.plans.sync import ProfileStore, run_backfill, run_change_batch
from vitae.session import work_dir
from vitae.sources.exports import DuplicateKeyError, export_csv, export_json, import_csv, read_csv, read_json

UTC = dt.timezone.utc
TS = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)


def tricky_flat(spark):
    text = [None, "", "  padded  ", 'quote " and, comma', "line\nbreak\r\nend", "ünïcødé ✓", "\\N", "a\"\"b"]
    rows = []
    for i, value in enumerate(text):
        row = {c: value for c in schema.FLAT_TEXT_COLUMNS}
        row["original_id"] = f"id-{i}"
        row["full_jsonb"] = '{"name": "x"}'
        row["search_text"] = None
        row["label"] = value
        row["created_at"] = TS
        row["last_updated"] = None if i % 2 else TS
        rows.append(row)
    df = spark.createDataFrame(rows, schema.FLAT)
    return sn.restorable(df)


def test_csv_round_trip_keeps_nulls_empties_quotes_and_microseconds(spark):
    flat = tricky_flat(spark)
    path = work_dir(spark, "csv")
    export_csv(flat, path)
    back = read_csv(spark, path)
    key = "original_id"
    want = {r[key]: r.asDict() for r in flat.drop("search_text").collect()}
    got = {r[key]: r.asDict() for r in back.collect()}
    assert got == want
    header = spark.read.text(path).filter(F.col("value").startswith("original_id")).first()["value"]
    assert header.split(",")[:3] == ["original_id", "full_name", "current_title"]


def test_import_rebuilds_search_text_and_refuses_duplicate_ids(spark):
    flat = tricky_flat(spark)
    path = work_dir(spark, "csv")
    export_csv(flat, path)
    empty = spark.createDataFrame([], schema.FLAT)
    imported = import_csv(spark, path, empty)
    assert {r["original_id"]: r["search_text"] for r in imported.collect()} == {
        r["original_id"]: r["search_text"] for r in flat.collect()
    }
    with pytest.raises(DuplicateKeyError):
        import_csv(spark, path, imported)


def test_json_lines_round_trip(spark):
    flat = tricky_flat(spark)
    path = work_dir(spark, "json")
    assert export_json(flat, path) == flat.count()
    got = sorted(map(tuple, read_json(spark, path).collect()))
    assert got == sorted(map(tuple, flat.collect()))
    raw = spark.read.text(path).first()["value"]
    assert '"last_updated":null' in raw or '"last_updated":"' in raw


def catalog(spark, names):
    rows = [(n, dt.datetime(2025, 1, 1, tzinfo=UTC), 1, None, None) for n in names]
    return spark.createDataFrame(rows, sn.CATALOG)


def test_expiry_keeps_exactly_the_retention_window(spark):
    names = [
        "profile_flat_backup_2024_12_11_00_00_00",  # 30 days before 2025-01-10: kept
        "profile_flat_backup_2024_12_10_23_59_59",  # 31 days: dropped
        "profile_flat_backup_2024_02_30_00_00_00",  # not a date: kept
        "profile_flat_backup_latest",  # no date: kept
        "PROFILE_FLAT_BACKUP_2020_01_01_00_00_00",  # not listed
    ]
    plan = {r["snapshot_name"]: (r["name_date"], r["action"]) for r in sn.expiry_plan(catalog(spark, names), dt.date(2025, 1, 10)).collect()}
    assert plan == {
        names[0]: (dt.date(2024, 12, 11), "kept"),
        names[1]: (dt.date(2024, 12, 10), "dropped"),
        names[2]: (None, "kept"),
        names[3]: (None, "kept"),
    }


def test_listing_orders_by_name_and_takes_latest_entry(spark):
    rows = [
        ("profile_flat_backup_2024_01_01_00_00_00", dt.datetime(2024, 1, 1, tzinfo=UTC), 5, None, None),
        ("profile_flat_backup_2024_01_01_00_00_00", dt.datetime(2024, 1, 2, tzinfo=UTC), None, None, None),
        ("profile_flat_backup_2024_01_01_00_00_00", dt.datetime(2024, 1, 2, tzinfo=UTC), 7, None, None),
        ("profile_flat_backup_2024_02_01_00_00_00", dt.datetime(2024, 2, 1, tzinfo=UTC), 1, None, None),
    ]
    listed = sn.list_snapshots(spark.createDataFrame(rows, sn.CATALOG)).collect()
    assert [(r["snapshot_name"][-19:-9], r["record_count"], r["position"]) for r in listed] == [
        ("2024_02_01", 1, 1),
        ("2024_01_01", 7, 2),
    ]


def test_snapshot_restore_and_latest(spark):
    folder = data_folder("sf0.001")
    store = ProfileStore(spark, work_dir(spark, "restore"))
    run_backfill(store, jobs.source(spark, folder), dt.datetime(2023, 1, 1, tzinfo=UTC), with_labels=True)
    before = sorted(map(tuple, store.read().collect()))
    snaps = sn.SnapshotStore(spark, work_dir(spark, "snaps"))
    made = take_snapshot(store, snaps, dt.datetime(2025, 1, 1, tzinfo=UTC)).first()
    assert made["snapshot_name"] == "profile_flat_backup_2025_01_01_00_00_00"
    assert made["message"] == f"Backup completed: {made['snapshot_name']} ({len(before)} records)"
    with pytest.raises(sn.SnapshotError):
        take_snapshot(store, snaps, dt.datetime(2025, 1, 1, tzinfo=UTC))
    run_change_batch(store, jobs.changes(spark, folder))
    changed = store.read().count()
    versions = store.flat.versions()
    with pytest.raises(sn.SnapshotError):
        restore_snapshot(store, snaps, "profile_flat_backup_1999_01_01_00_00_00")
    assert store.flat.versions() == versions
    result = restore_snapshot(store, snaps, made["snapshot_name"]).first()
    assert (result["restored_count"], result["previous_count"]) == (len(before), changed)
    assert sorted(map(tuple, store.read().collect())) == before
    latest, message = restore_latest(store, sn.SnapshotStore(spark, work_dir(spark, "none")))
    assert latest.count() == 0 and message == "No backup tables found for emergency restore"


def test_old_snapshot_without_label_restores_with_null_labels(spark):
    flat = tricky_flat(spark).drop("label")
    restored = sn.restorable(flat)
    assert restored.columns == schema.FLAT_COLUMNS
    assert restored.filter(F.col("label").isNotNull()).count() == 0


def test_verify_integrity_on_empty_and_full_tables(spark):
    empty = sn.verify_integrity(spark.createDataFrame([], schema.FLAT))
    got = {r["check_name"]: (r["status"], r["details"]) for r in empty.collect()}
    assert got["Record Count"] == ("FAIL", "0 records found")
    assert got["Recent Activity"] == ("WARN", "No records")
    full = {r["check_name"]: r for r in sn.verify_integrity(tricky_flat(spark)).collect()}
    assert full["Essential Fields"]["details"] == "2 profiles missing essential data"
    assert full["Recent Activity"]["details"] == "Latest update: 2024-05-06 07:08:09"


def test_tombstones_hidden_from_readers(spark):
    stored = sy.as_stored(tricky_flat(spark)).withColumn("_deleted", F.col("original_id") == "id-0")
    assert sy.visible(stored).count() == stored.count() - 1
