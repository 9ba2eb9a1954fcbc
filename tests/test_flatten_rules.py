"""Flattening rules on small hand-written documents (all values are made up)."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitae.operators import flatten as fl
from vitae.operators.reports import search_text_coverage
from vitae.plans import jobs
from vitae.plans.validation import validation_summary
from vitae.schema import SOURCE
from vitae.session import work_dir


def flat_of(spark, documents, ids=None):
    ids = ids or [f"p{i}" for i in range(len(documents))]
    rows = [(i, d if d is None or isinstance(d, str) else json.dumps(d), "L") for i, d in zip(ids, documents)]
    src = spark.createDataFrame(rows, SOURCE)
    return {r["original_id"]: r.asDict() for r in fl.flatten_profiles(src).collect()}


def one(spark, document):
    rows = flat_of(spark, [document])
    return rows.get("p0")


def test_nested_value_beats_legacy_only_when_not_null(spark):
    assert one(spark, {"candidate": {"full_name": ""}, "name": "B"})["full_name"] == ""
    assert one(spark, {"candidate": {"full_name": None}, "name": "B"})["full_name"] == "B"
    assert one(spark, {"candidate": "text", "name": "B"})["full_name"] == "B"


@pytest.mark.parametrize(
    "skills,expected",
    [(["a", None, 3], "a, 3"), ([], None), ([None], None), ([""], ""), ("a,b", "a,b"), ({"k": 1}, '{"k":1}'), (None, None)],
)
def test_skills(spark, skills, expected):
    assert one(spark, {"skills": skills})["skills"] == expected


def test_workexp_null_hides_legacy_list(spark):
    row = one(spark, {"workexp": None, "work_experience": [{"company": "X"}]})
    assert row["current_company"] is None and row["past_experience"] is None


def test_duration_key_decides_shape(spark):
    row = one(spark, {"workexp": [{"company": "X", "duration": {}}]})
    assert row["current_company"] is None  # nested job with a string company
    row = one(spark, {"work_experience": [{"company": {"name": "X"}}]})
    assert row["current_company"] == '{"name":"X"}'


def test_nested_end_date_null_is_past(spark):
    row = one(spark, {"workexp": [{"company": {"name": "X"}, "duration": {"end_date": None}}]})
    assert row["past_experience"] == " at X" and row["current_company"] is None
    row = one(spark, {"workexp": [{"company": {"name": "X"}, "duration": None}]})
    assert row["current_company"] == "X"


@pytest.mark.parametrize("end", [None, "", "Presently", "ONGOING", "till current"])
def test_legacy_current_end_dates(spark, end):
    job = {"company": "X", "title": "T"}
    if end is not None:
        job["end_date"] = end
    assert one(spark, {"work_experience": [job]})["current_company"] == "X"
    assert one(spark, {"work_experience": [{"company": "X", "end_date": None}]})["current_company"] == "X"


@pytest.mark.parametrize("flag", ["on", " Yes", "1", "t", "TRUE", "y", True])
def test_to_present_true_words(spark, flag):
    job = {"company": {"name": "X"}, "duration": {"end_date": {"$date": "2020"}, "to_present": flag}}
    assert one(spark, {"workexp": [job]})["current_company"] == "X"


@pytest.mark.parametrize("flag", ["off", "of", "0", "f", "no", "N", False])
def test_to_present_false_words(spark, flag):
    job = {"company": {"name": "X"}, "duration": {"end_date": {"$date": "2020"}, "to_present": flag}}
    row = one(spark, {"workexp": [job]})
    assert row["current_company"] is None and row["past_experience"] == " at X"


@pytest.mark.parametrize("flag", ["maybe", "2", "yess", ""])
def test_unreadable_to_present_fails_the_profile(spark, flag):
    job = {"company": {"name": "X"}, "duration": {"to_present": flag}}
    assert one(spark, {"workexp": [{"company": {"name": "A"}, "duration": {}}, job]}) is None


def test_first_current_job_wins_and_later_ones_vanish(spark):
    jobs = [{"company": "X", "title": "A"}, {"company": "Y", "title": "B"}]
    row = one(spark, {"work_experience": jobs})
    assert (row["current_company"], row["current_title_from_workexp"], row["past_experience"]) == ("X", "A", None)


def test_current_slot_taken_by_null_item_with_independent_fallbacks(spark):
    row = one(spark, {"headline": "H", "current_company": "Z", "work_experience": [None, {"company": "X"}]})
    assert (row["current_company"], row["current_title_from_workexp"]) == ("Z", "H")


def test_past_text_with_dates(spark):
    doc = {"work_experience": [{"title": "T", "company": "X", "start_date": "2019", "end_date": "2020"},
                               {"title": "U", "company": "Y", "end_date": "2018"}]}
    assert one(spark, doc)["past_experience"] == "T at X (2019 - 2020); U at Y"


def test_nested_title_from_first_project_only(spark):
    job = {"company": {"name": "X"}, "projects": [{"role_and_group": {"title": "Lead"}}, {"role_and_group": {"title": "No"}}],
           "duration": {"to_present": True}}
    assert one(spark, {"workexp": [job]})["current_title_from_workexp"] == "Lead"


def test_empty_and_non_object_documents(spark):
    rows = flat_of(spark, [None, "{ }", "[]", "null", '"text"', "12", '{"a":1} trailing', '{"a":'])
    assert set(rows) == {"p2", "p3", "p4", "p5"}
    assert all(rows[k]["full_name"] is None and rows[k]["skills"] is None for k in rows)


def test_ids_resolve_from_row_then_document(spark):
    src = spark.createDataFrame(
        [(None, json.dumps({"id": "d1"}), None), (None, json.dumps({"original_id": 7}), None),
         (None, json.dumps({"name": "x"}), None), ("r", json.dumps({"id": "ignored"}), None)],
        SOURCE,
    )
    got = sorted(r["original_id"] or "-" for r in fl.resolve_id(src).collect())
    assert got == ["-", "7", "d1", "r"]


def test_duplicate_keys_last_wins_and_escapes_decode(spark):
    row = one(spark, '{"name":"A","name":"B","headline":"caf\\u00e9"}')
    assert (row["full_name"], row["current_title"]) == ("B", "café")


def test_search_text_reads_keys_values_and_literals(spark):
    row = one(spark, {"headline": "Engineering", "n": 1.5, "flag": True, "skills": ["Node.js", "Medical/Surgical"]})
    lexemes = row["search_text"]
    assert lexemes == sorted(lexemes)
    for word in ["headlin", "engin", "1.5", "true", "node.js", "medical/surgical", "flag", "skill"]:
        assert word in lexemes
    assert "the" not in one(spark, {"headline": "the"})["search_text"]


def test_flatten_plan_has_no_exchange_and_no_python(spark):
    src = spark.createDataFrame([("p", "{}", None)], SOURCE)
    plan = fl.flat_projection(fl.flatten_rows(src))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_numbers_in_search_text_have_their_shortest_form(spark):
    row = one(spark, '{"a": 1e10, "b": 2.50, "c": 100.0, "d": -3e-7, "name": "costs 1.0E5, or \\"7.0\\" of 8.05"}')
    numbers = [x for x in row["search_text"] if x[0].isdigit()]
    assert numbers == sorted(["1e10", "2.5", "100", "3e", "7", "1.0e5", "7.0", "8.05"])


def test_work_history_lists_the_items_of_the_first_work_list(spark):
    rows = [
        ("a", '{"workexp": [{"company": "X"}, null, "text", {}], "work_experience": [{"company": "hidden"}]}', None),
        ("b", '{"work_experience": [{"title": "T", "n": 1}]}', None),
        ("c", '{"workexp": null, "work_experience": [1]}', None),
        ("d", '{"workexp": {"company": "no list"}}', None),
        ("e", "{}", None),
        (None, '{"workexp": [1]}', None),
    ]
    got = {(r.original_id, r.pos): json.loads(r.job) for r in fl.work_history(spark.createDataFrame(rows, SOURCE)).collect()}
    legacy = {("b", 0): {"title": "T", "n": 1}, ("c", 0): 1}
    assert {k: v for k, v in got.items() if k[0] != "c"} == {
        ("a", 0): {"company": "X"}, ("a", 1): None, ("a", 2): "text", ("a", 3): {}, ("b", 0): legacy["b", 0]
    }
    assert not [k for k in got if k[0] == "c"]  # a null list hides the other one


def test_one_profile_is_flattened_by_its_id_alone(spark):
    folder = work_dir(spark, "one")
    rows = [
        ("a", '{"name": "second"}', "y"), ("a", '{"name": "first"}', "x"), ("a", "{}", None), ("b", '{"name": "b"}', None),
        (None, '{"id": "c", "name": "by document"}', None),
    ]
    spark.createDataFrame(rows, SOURCE).write.parquet(f"{folder}/profile_source.parquet")
    for key, want in (("a", [("first", "x")]), ("c", [("by document", None)]), ("none", [])):
        assert [(r.full_name, r.label) for r in jobs.flatten_one_job(spark, folder, key).collect()] == want


def test_reports_on_search_text_and_the_whole_table(spark):
    rows = [
        ("a", '{"name": "A", "linkedin": "l", "skills": ["s"], "current_company": "C"}', None),
        ("b", '{"headline": "no name"}', None), ("c", "{}", None), ("d", "not json", None), ("e", None, None),
    ]
    source = spark.createDataFrame(rows, SOURCE)
    flat = fl.flatten_profiles(source).withColumn("search_text", F.expr("if(original_id = 'b', null, search_text)"))
    assert tuple(search_text_coverage(flat).first())[1:] == (2, 1, 1)
    got = validation_summary(source, flat).first().asDict()
    want = {
        "source_count": 4, "target_count": 2, "difference": 2, "missing_count": 1, "missing_name_count": 1,
        "with_current_company": 1, "duplicates": 0, "profiles_with_skills": 1, "percentage_with_skills": Decimal("50.00"),
        "profiles_without_search_text": 1, "pct_with_name": Decimal("50.00"), "pct_with_linkedin": Decimal("50.00"),
    }
    assert {k: got[k] for k in want} == want
