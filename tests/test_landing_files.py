"""Landing files: what is loaded, what is rejected.  All files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.conftest import data_folder
from vitae.plans import jobs
from vitae.schema import SOURCE

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def files(spark, *contents):
    return spark.createDataFrame([(f"f{i}", c, NOW) for i, c in enumerate(contents)], "path string, content string, modified_at timestamp")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_full_refresh_keeps_what_files_have_brought(spark, name):
    def rows(flat):
        return {r.original_id: r.asDict() | {"full_jsonb": None} for r in flat.collect()}

    folder = data_folder(name)
    kept = rows(jobs.refresh_with_landed_files_job(spark, folder))
    assert kept == rows(jobs.ingest_profile_files_job(spark, folder))
    assert len(kept) > jobs.flat_table(spark, folder).count()
