import re
from collections import Counter

import pytest

from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm.host_rules import apply_host_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_dup = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), n_dup, len(repeated)


def test_measures_equal_a_plain_count(spark):
    texts = ODD_TEXTS + [prose(i, 60 * i, vocabulary=12) for i in range(6)]
    docs = documents(spark, texts)
    for row in apply_host_rules(docs.union(docs.limit(3))).collect():
        want = expected(texts[row.doc_id])
        assert tuple(row)[1:6] == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_a_bad_host_takes_its_good_documents_along(spark):
    good, bad = prose(1, 80), "too short"
    rows = [(i, bad if i % 10 else good, "bad.example") for i in range(60)]
    rows += [(100 + i, good, f"{i % 4}.example") for i in range(80)]
    rows += [(200, good, "small.example"), (201, bad, "small.example"), (202, bad, "small.example"), (203, good, None)]
    got = {r.doc_id: r for r in apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert not any(got[i].kept for i in range(60))
    assert all(got[100 + i].kept for i in range(80))
    assert got[203].kept
    assert got[0].host_failure_rate == pytest.approx(0.9, abs=0.05)
    assert got[200].host_failure_rate < 2 / 3  # drawn towards the other hosts


def test_no_documents(spark):
    assert apply_host_rules(documents(spark, ODD_TEXTS).limit(0)).count() == 0
