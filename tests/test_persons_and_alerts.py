"""Persons, saved searches and kept report counts against plain computations."""

from __future__ import annotations

import json

import pytest

from vitae.operators import reports as rp
from vitae.operators.persons import same_person_profiles
from vitae.plans import jobs
from vitae.plans.report_counts import ReportCounts
from vitae.plans.sync import run_change_batch


def test_persons_are_chains_of_shared_contacts(spark):
    """Contacts are made up for the test."""
    rows = [("p9", " HTTP://x/A ", "m1@x"), ("p1", "http://x/a", None), ("p5", None, "M1@X "), ("p3", "", ""), ("p4", None, None)]
    rows += [("p7", "m1@x", " ")] + [(f"q{i}", f"u{i // 2}", f"m{(i + 1) // 2}") for i in range(40)]
    flat = spark.createDataFrame([(i, url, json.dumps({"email": mail})) for i, url, mail in rows], "original_id string, linkedin string, full_jsonb string")
    got = {r.original_id: (r.person_id, r.profiles) for r in same_person_profiles(flat).collect()}
    want = {"p9": ("p1", 3), "p1": ("p1", 3), "p5": ("p1", 3), "p3": ("p3", 1), "p4": ("p4", 1), "p7": ("p7", 1)}
    # Along this chain, neighbours share a URL and an address in turns.
    assert {k: v for k, v in got.items() if k.startswith("p")} == want
    assert {v for k, v in got.items() if k.startswith("q")} == {("q0", 40)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_kept_counts_equal_full_reports(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = jobs.refresh_report_counts_job(spark, folder).collect()
    for side, flat in (("count_before", jobs.flat_store(spark, folder)), ("count_after", jobs.applied_store(spark, folder))):
        flat, counts = flat.read(), {}
        for r in rows:
            counts.setdefault(r.report, {})[r.value] = r[side]
        everything = 10**6
        for report in ("top_skills", "top_companies", "top_locations"):
            want = {r[0]: r[1] for r in getattr(rp, report)(flat, everything).collect()}
            assert {k: n for k, n in counts[report].items() if n} == want
        assert counts["completeness_counts"] == rp.completeness_counts(flat).first().asDict()
        percents, n = rp.completeness_pct(flat).first().asDict(), counts["completeness_counts"]["total_profiles"]
        for column, part in counts["completeness_pct"].items():
            assert float(percents[column]) == pytest.approx(100 * part / n, abs=0.006)
    assert len(counts["completeness_pct"]) == 6


def test_counts_follow_any_part_of_the_log(spark, small):
    store = jobs.flat_store(spark, small, "counts")
    counts, log = ReportCounts(store), jobs.changes(spark, small)
    for part in (log.limit(0), log.filter("seq % 3 = 0"), log, log):
        run_change_batch(store, part)
        counts.refresh()
        kept = {(r.report, r.value): r.n for r in counts.read().collect()}
        full = {(r.report, r.value): r["count"] for r in rp.report_values(store.read()).groupBy("report", "value").count().collect()}
        assert {k: n for k, n in kept.items() if n} == full
