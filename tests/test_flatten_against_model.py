"""The flat table equals the row-at-a-time model on whole test tables."""

from __future__ import annotations

import pytest

from tests import model
from vitae.plans import jobs
from vitae.schema import PROFILE_COLUMNS

FOLDERS = ["sf0.01", "odd"]


def source_rows(spark, folder):
    return [r.asDict() for r in jobs.source(spark, folder).collect()]


@pytest.mark.parametrize("name", FOLDERS)
def test_backfill_matches_model(spark, name):
    from tests.conftest import data_folder

    folder = data_folder(name)
    expected = model.backfill(source_rows(spark, folder), with_labels=True)
    got = {r["original_id"]: r.asDict() for r in jobs.flat_table(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for column in PROFILE_COLUMNS:
            if column == "search_text":
                assert got[key][column] == model.document_lexemes(row["full_jsonb"]), (key, column)
            else:
                assert got[key][column] == row[column], (key, column)


@pytest.mark.parametrize("name", FOLDERS)
def test_resolve_and_eligibility_match_model(spark, name):
    from tests.conftest import data_folder

    folder = data_folder(name)
    rows = jobs.resolve_profile_id_job(spark, folder).collect()
    for r in rows:
        assert r["original_id"] == model.resolve_exact(r["id"], r["profile"])
    eligible = jobs.eligible_profiles_job(spark, folder).count()
    assert eligible == sum(1 for r in rows if model.eligible(r["original_id"], r["profile"]))
