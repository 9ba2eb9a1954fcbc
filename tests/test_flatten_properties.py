"""Random documents of both shapes flatten exactly as the row-at-a-time model.

Documents are generated, not real: names, companies and dates are invented.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import model
from vitae import schema
from vitae.operators import flatten as fl
from vitae.schema import PROFILE_COLUMNS

text = st.sampled_from(["", " ", "Ann", " padded ", "Zoë Ünal", "a, b", "x\ny", "Current", "present day", "2020-01", "yes"])
scalar = st.one_of(st.none(), text, st.integers(-5, 2000), st.sampled_from([1.5, 0.25]), st.booleans())
flag = st.sampled_from([True, False, "on", "off", " Yes", "no", "0", "1", "t", "f", "maybe", "", None])


def maybe(strategy):
    return st.one_of(st.just("__absent__"), strategy)


@st.composite
def duration(draw):
    d = {}
    end = draw(maybe(st.one_of(st.none(), st.fixed_dictionaries({"$date": text}), text)))
    if end != "__absent__":
        d["end_date"] = end
    tp = draw(maybe(flag))
    if tp != "__absent__":
        d["to_present"] = tp
    return draw(st.one_of(st.just(d), st.none(), text))


@st.composite
def nested_job(draw):
    job = {"duration": draw(duration())}
    company = draw(maybe(st.one_of(st.fixed_dictionaries({"name": scalar}), text, st.none())))
    if company != "__absent__":
        job["company"] = company
    projects = draw(maybe(st.one_of(st.lists(st.fixed_dictionaries({"role_and_group": st.fixed_dictionaries({"title": scalar})}), max_size=2), text)))
    if projects != "__absent__":
        job["projects"] = projects
    return job


@st.composite
def legacy_job(draw):
    job = {}
    for key in ("company", "title", "start_date", "end_date"):
        value = draw(maybe(st.one_of(scalar, st.fixed_dictionaries({"name": text}))))
        if value != "__absent__":
            job[key] = value
    return job


job = st.one_of(nested_job(), legacy_job(), st.none(), st.integers(0, 3), text)


@st.composite
def document(draw):
    doc = {}
    if draw(st.booleans()):
        cand = {}
        for key in ("full_name", "title", "location_raw", "about_me", "linkedin", "gender"):
            value = draw(maybe(scalar))
            if value != "__absent__":
                cand[key] = value
        doc["candidate"] = draw(st.one_of(st.just(cand), text))
    for key in ("id", "original_id", "name", "headline", "location", "summary", "linkedin", "gender", "current_company"):
        value = draw(maybe(scalar))
        if value != "__absent__":
            doc[key] = value
    skills = draw(maybe(st.one_of(st.lists(st.one_of(scalar, st.fixed_dictionaries({"k": st.integers(0, 3)})), max_size=4), scalar)))
    if skills != "__absent__":
        doc["skills"] = skills
    for key in ("workexp", "work_experience"):
        jobs = draw(maybe(st.one_of(st.lists(job, max_size=4), st.none(), text)))
        if jobs != "__absent__":
            doc[key] = jobs
    rendering = draw(st.sampled_from([None, 2]))
    return json.dumps(doc, indent=rendering, ensure_ascii=draw(st.booleans()))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(document(), min_size=60, max_size=60))
def test_random_documents_flatten_like_the_model(spark, docs):
    rows = [(f"r{i}" if i % 3 else None, d, "L" if i % 2 else None) for i, d in enumerate(docs)]
    src = spark.createDataFrame(rows, schema.SOURCE)
    got = sorted((r.asDict() for r in fl.flatten_profiles(src).collect()), key=lambda r: (r["original_id"], r["full_jsonb"]))
    want = []
    for row_id, text_doc, label in rows:
        oid = model.resolve_exact(row_id, text_doc)
        if not model.eligible(oid, text_doc):
            continue
        flat = model.flatten(text_doc, oid, label)
        if flat is not None:
            flat["search_text"] = model.document_lexemes(text_doc)
            want.append(flat)
    want.sort(key=lambda r: (r["original_id"], r["full_jsonb"]))
    assert [{c: r[c] for c in PROFILE_COLUMNS} for r in got] == [{c: r[c] for c in PROFILE_COLUMNS} for r in want]
