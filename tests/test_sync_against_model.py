"""Applying the change log equals applying it one change at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import model
from tests.conftest import data_folder
from vitae.operators import sync as sy
from vitae.plans import jobs
from vitae.plans.sync import ProfileStore, run_backfill, run_change_batch
from vitae.schema import PROFILE_COLUMNS
from vitae.session import work_dir

FOLDERS = ["sf0.01", "odd"]
START = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def expected(spark, folder):
    src = [r.asDict() for r in jobs.source(spark, folder).collect()]
    changes = [r.asDict() for r in jobs.changes(spark, folder).collect()]
    flat = model.backfill(src, with_labels=True)
    start = START.replace(tzinfo=None)
    return model.apply_changes(flat, changes, start_created=start), changes


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@pytest.mark.parametrize("name", FOLDERS)
def test_apply_change_batch_matches_model(spark, name):
    folder = data_folder(name)
    (table, created, updated, counts, model_jobs), _ = expected(spark, folder)
    got = {r["original_id"]: r.asDict() for r in jobs.apply_change_batch_job(spark, folder).collect()}
    assert set(got) == set(table)
    for key, row in table.items():
        for column in PROFILE_COLUMNS:
            if column != "search_text":
                assert got[key][column] == row[column], (key, column)
        assert got[key]["search_text"] == model.document_lexemes(row["full_jsonb"])
        assert naive(got[key]["last_updated"]) == naive(updated[key]), key
        assert naive(got[key]["created_at"]) == naive(created[key]), key
    c = jobs.change_counts_job(spark, folder).first()
    assert (c["inserts"], c["updates"], c["deletes"]) == (counts["inserts"], counts["updates"], counts["deletes"])
    queued = {(r["profile_id"], r["seq"]) for r in jobs.enqueue_vectorization_job(spark, folder).collect()}
    assert queued == set(model_jobs)
    assert len(queued) == jobs.enqueue_vectorization_job(spark, folder).count()


@pytest.mark.parametrize("name", FOLDERS)
def test_outcomes_match_model(spark, name):
    folder = data_folder(name)
    changes = [r.asDict() for r in jobs.changes(spark, folder).collect()]
    by_seq = {}
    for c in changes:
        by_seq.setdefault(c["seq"], c)
    got = {r["seq"]: r for r in jobs.sync_outcomes_job(spark, folder).collect()}
    assert set(got) == set(by_seq)
    for seq, c in by_seq.items():
        key, outcome = model.outcome(c)
        assert (got[seq]["original_id"], got[seq]["outcome"]) == (key, outcome), seq
        assert (got[seq]["reason"] is None) == (outcome in ("synced", "deleted"))


def test_small_ranges_give_same_table(spark):
    """Following keys in tiny ranges of positions changes nothing."""
    folder = data_folder("sf0.01")
    base = ProfileStore(spark, work_dir(spark, "hot"))
    run_backfill(base, jobs.source(spark, folder), START, with_labels=True)
    run_change_batch(base, jobs.changes(spark, folder), range_width=7)
    got = {r["original_id"]: r.asDict() for r in base.read().collect()}
    want = {r["original_id"]: r.asDict() for r in jobs.apply_change_batch_job(spark, folder).collect()}
    assert got == want


def test_rerun_of_the_same_log_changes_nothing(spark):
    folder = data_folder("sf0.001")
    store = ProfileStore(spark, work_dir(spark, "rerun"))
    run_backfill(store, jobs.source(spark, folder), START, with_labels=True)
    run_change_batch(store, jobs.changes(spark, folder))
    first = sorted(map(tuple, store.read().collect()))
    _, applied = run_change_batch(store, jobs.changes(spark, folder))
    assert applied.count() == 0
    assert sorted(map(tuple, store.read().collect())) == first
    assert store.queue.read().count() == store.queue.read().dropDuplicates(["id"]).count()


def test_any_split_into_batches_gives_the_same_table(spark):
    folder = data_folder("sf0.001")
    changes = jobs.changes(spark, folder)
    whole = {r["original_id"]: r.asDict() for r in jobs.apply_change_batch_job(spark, folder).collect()}
    store = ProfileStore(spark, work_dir(spark, "split"))
    run_backfill(store, jobs.source(spark, folder), START, with_labels=True)
    seqs = sorted(r["seq"] for r in changes.select("seq").distinct().collect())
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    for i, (lo, hi) in enumerate([(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]):
        part = changes
        if lo is not None:
            part = part.filter(part.seq >= lo)
        if hi is not None:
            part = part.filter(part.seq < hi)
        run_change_batch(store, part, batch_id=str(i))
    got = {r["original_id"]: r.asDict() for r in store.read().collect()}
    assert set(got) == set(whole)
    for key in whole:
        a, b = dict(got[key]), dict(whole[key])
        assert a == b, key


def test_a_small_batch_rewrites_only_its_buckets(spark):
    folder = data_folder("sf0.001")
    store = ProfileStore(spark, work_dir(spark, "buckets"), buckets=16)
    run_backfill(store, jobs.source(spark, folder), START, with_labels=True)
    before = {r["original_id"]: r.asDict() for r in store.read().collect()}
    key = sorted(before)[0]
    one = spark.createDataFrame(
        [(10**9, dt.datetime(2025, 1, 1), "DELETE", key, None, None)], jobs.changes(spark, folder).schema
    )
    version, _ = run_change_batch(store, one)
    written = store.flat._written_buckets(store.flat._name(version))
    assert len(written) <= 1
    after = {r["original_id"]: r.asDict() for r in store.read().collect()}
    assert set(after) == set(before) - {key}
    assert all(after[k] == before[k] for k in after)
