"""Embedding jobs and nearest profiles, against a plain computation over all pairs."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitae.operators import embeddings as em
from vitae.plans import jobs
from vitae.plans.recovery import restore_snapshot, take_snapshot
from vitae.plans.sync import run_change_batch
from vitae.plans.vectorize import embedding_table, job_status, run_vectorization

NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def dense(row):
    vector = defaultdict(int)
    for entry in row.entries:
        vector[entry.dim] += entry.weight
    return vector


def nearest(profiles, query, rows):
    """The nearest profiles by comparing all of them."""
    length = math.sqrt(sum(w * w for w in query.values()))
    found = []
    for key, vector in profiles.items():
        product = sum(w * vector.get(dim, 0) for dim, w in query.items())
        if product > 0:
            similarity = round(product / (length * math.sqrt(sum(w * w for w in vector.values()))), 6)
            if similarity > 0:
                found.append((-similarity, key))
    return [(rank, key, -s) for rank, (s, key) in enumerate(sorted(found)[:rows], 1)]


@pytest.fixture(scope="module")
def stored(spark, small):
    return jobs.flat_store(spark, small, "embeddings").stored().filter("not _deleted")


def test_nearest_equals_all_pairs(spark, stored):
    some = stored.select("full_name", "skills", "current_company").limit(12).collect()
    queries = [" ".join(filter(None, r)) for r in some] + [
        "software engineer", "ENGINEER, software", "name", "candidate skills python", "zzz", "the of", "", None, "python python java"
    ]
    rows = [(i, q, [None, 3, 1, 25, 0][i % 5]) for i, q in enumerate(queries)]
    requests = spark.createDataFrame(rows, "request_id long, query string, max_rows int")
    embeddings = em.profile_embeddings(stored)
    profiles = {r.original_id: dense(r) for r in embeddings.collect()}
    analysed = em.with_embedding(em.with_lexemes(requests, F.col("query"), "lx", "n"), "lx", "n")
    vectors = {r.request_id: dense(r) for r in analysed.collect()}
    got = defaultdict(list)
    for r in em.nearest_profiles(embeddings, requests).orderBy("request_id", "rank").collect():
        got[r.request_id].append((r.rank, r.original_id, r.similarity))
    for i, query, limit in rows:
        want = nearest(profiles, vectors[i] if query else {}, 10 if limit is None else limit)
        assert [(a, b, pytest.approx(c, abs=2e-6)) for a, b, c in want] == got[i], query


def test_nearest_works_out_each_vector_once_and_in_any_blocks(spark, stored, monkeypatch):
    rows = [(1, "software engineer", 2000), (2, "registered nurse", None), (3, "python", 7), (4, "headline", 3)]
    requests = spark.createDataFrame(rows, "request_id long, query string, max_rows int")

    def answers():
        return em.nearest_profiles(em.profile_embeddings(stored), requests)

    plan = answers()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("zip_with(") == 1
    whole = sorted(map(tuple, answers().collect()))
    assert {r[0] for r in whole} == {1, 2, 3, 4}
    monkeypatch.setattr(em, "PART_PROFILES", 40)
    monkeypatch.setattr(em, "MIN_PARTS", 3)
    monkeypatch.setattr(em, "BLOCK_ANSWERS", 150)
    assert sorted(map(tuple, answers().collect())) == whole


def test_norm_counts_lexemes_of_one_place_together(spark, monkeypatch):
    monkeypatch.setattr(em, "DIMENSIONS", 2)
    row = em.with_embedding(spark.sql("select array('a', 'b', 'c', 'd') as lx, array(1, 2, 3, 40) as n"), "lx", "n").first()
    assert row.norm == pytest.approx(math.sqrt(sum(w * w for w in dense(row).values())))
    empty = em.with_embedding(spark.sql("select cast(null as array<string>) as lx, cast(null as array<int>) as n"), "lx", "n").first()
    assert (empty.entries, empty.norm) == ([], 0)


def test_pending_jobs_are_done_once(spark, small):
    store = jobs.applied_store(spark, small, "vectorize")
    queued = store.queue.read()
    assert run_vectorization(store, NOW) == queued.count()
    status = job_status(store)
    live = {r[0] for r in store.read().select("original_id").collect()}
    assert status.count() == queued.count()
    assert all((r.status == "done") == (r.profile_id in live) and r.updated_at for r in status.collect())
    table = embedding_table(store)
    assert {r[0] for r in table.read().select("original_id").collect()} == live & {r.profile_id for r in queued.collect()}
    version = table.latest()
    assert run_vectorization(store, NOW) == 0
    assert table.latest() == version


def test_a_restored_and_replayed_log_queues_no_job_twice(spark, small):
    from vitae.operators.snapshots import SnapshotStore
    from vitae.session import work_dir

    store, snapshots = jobs.flat_store(spark, small, "replayed"), SnapshotStore(spark, work_dir(spark, "snapshots"))
    name = take_snapshot(store, snapshots, NOW).first()["snapshot_name"]
    log = jobs.changes(spark, small)
    run_change_batch(store, log)
    first = store.queue.read().count()
    restore_snapshot(store, snapshots, name, NOW)
    restored = store.read().count()
    run_change_batch(store, log)
    ids = store.queue.read().select("id")
    assert ids.count() == ids.distinct().count() == first + restored
    assert store.queue_log.read().count() == store.outbox.read().count() == first + restored
