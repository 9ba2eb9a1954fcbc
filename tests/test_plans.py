"""Plan shapes that keep jobs balanced at scale."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_folder
from vitae.operators import sync as sy
from vitae.plans import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_application_never_windows_over_a_whole_key(spark):
    """Windows run per (key, seq range), or per key over range summaries."""
    folder = data_folder("sf0.001")
    stored = sy.as_stored(jobs.flat_table(spark, folder))
    classified = sy.distinct_changes(sy.classify_changes(jobs.changes(spark, folder)))
    plan = executed(sy.applied_changes(stored, classified))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        assert "_range" in line, line


def test_dedupe_and_top_skills_aggregate_on_the_map_side(spark):
    folder = data_folder("sf0.001")
    plan = executed(jobs.top_skills_job(spark, folder))
    assert "partial_min" in plan and "partial_count" in plan
    assert "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1


def test_reports_do_not_read_search_lexemes(spark):
    plan = executed(jobs.completeness_pct_job(spark, data_folder("sf0.001")))
    assert "ArrowEvalPython" not in plan


def test_python_gets_long_documents_in_small_batches(spark):
    @F.pandas_udf("long")
    def rows_at_once(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    texts = spark.range(0, 2000, 1, 1).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit(" word"), 2000)).alias("text"))
    assert texts.select(rows_at_once("text").alias("n")).agg(F.max("n")).first()[0] < 500
