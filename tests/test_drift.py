"""Drift between a fresh flattening and the table.  All profiles are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_folder
from vitae import schema
from vitae.operators.drift import find_drifted_profiles
from vitae.plans import jobs

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def flat(spark, rows):
    """Flat rows given as id -> (document, name)."""
    made = [
        tuple({"original_id": i, "full_name": name, "full_jsonb": doc, "search_text": []}.get(c) for c in schema.FLAT_COLUMNS)
        for i, (doc, name) in rows.items()
    ]
    return spark.createDataFrame(made, schema.FLAT)


def test_documents_compare_as_values_and_texts_exactly(spark):
    fresh = {
        "layout": ('{"a": 1, "b": [1.0, "\\u00e9"]}', "x"),
        "number": ('{"a": 100}', "x"),
        "repeated": ('{"a": 1, "a": 2}', "x"),
        "boolean": ('{"a": 1}', "x"),
        "order": ('{"a": [1, 2]}', "x"),
        "null": ('{"a": 1}', None),
        "only fresh": ("{}", "x"),
    }
    table = {
        "layout": ('{"b":[1,"é"],"a":1}', "x"),
        "number": ('{"a": 1e2}', "x"),
        "repeated": ('{"a": 2}', "x"),
        "boolean": ('{"a": true}', "x "),
        "order": ('{"a": [2, 1]}', "x"),
        "null": ('{"a": 1}', ""),
        "only table": ("{}", "x"),
    }
    got = {r.original_id: (r.status, r.changed_columns) for r in find_drifted_profiles(flat(spark, fresh), flat(spark, table)).collect()}
    assert got == {
        "boolean": ("stale", ["full_name", "full_jsonb"]),
        "order": ("stale", ["full_jsonb"]),
        "null": ("stale", ["full_name"]),
        "only fresh": ("missing", None),
        "only table": ("orphan", None),
    }


def test_a_full_refresh_leaves_no_drift(spark):
    folder = data_folder("sf0.001")
    assert jobs.find_drifted_profiles_job(spark, folder).count() > 0
    assert find_drifted_profiles(jobs.flat_table(spark, folder), jobs.full_refresh_backfill_job(spark, folder)).count() == 0
