"""Sketch-based reports stay within their error bounds of the exact ones."""

from __future__ import annotations

from tests.conftest import data_folder
from vitae.operators import reports as rp
from vitae.plans import jobs


def test_approx_top_skills_within_bounds(spark):
    flat = jobs.flat_table(spark, data_folder("sf0.1"))
    exact = {r["skill"]: r["frequency"] for r in rp.skill_pieces(flat).groupBy("skill").count()
             .withColumnRenamed("count", "frequency").collect()}
    total = sum(exact.values())
    approx = {r["skill"]: r["frequency"] for r in rp.approx_top_skills(flat).collect()}
    assert len(approx) <= 20
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[min(19, len(ranked) - 1)]
    for skill, freq in approx.items():
        assert abs(freq - exact[skill]) <= 0.005 * total
        assert exact[skill] >= kth - 0.01 * total
    for skill, freq in exact.items():
        if freq > kth + 0.01 * total:
            assert skill in approx


def test_approx_distinct_values_within_five_percent(spark):
    flat = jobs.flat_table(spark, data_folder("sf0.1"))
    estimates = {r["column_name"]: r["n_distinct_estimate"] for r in rp.approx_distinct_values(flat).collect()}
    for column in rp.PROFILED_COLUMNS:
        exact = flat.filter(flat[column].isNotNull()).select(column).distinct().count()
        assert abs(estimates[column] - exact) <= 0.05 * exact, column
