import random
import re

import pytest

from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm import portions, repeated_phrases
from vitae.llm.repeated_phrases import WIDTH, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    """Kept words of each (id, text), from a dictionary of all windows."""
    order = [float("inf") if i is None else i for i, _ in rows]
    words = [WORD.findall(text or "") for _, text in rows]
    least = {}
    for i, ws in zip(order, words, strict=True):
        for k in range(len(ws) - WIDTH + 1):
            window = tuple(ws[k : k + WIDTH])
            least[window] = min(least.get(window, i), i)
    for i, ws in zip(order, words, strict=True):
        gone = set()
        for k in range(len(ws) - WIDTH + 1):
            if least[tuple(ws[k : k + WIDTH])] < i:
                gone.update(range(k, k + WIDTH))
        yield " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)


@pytest.mark.parametrize("size", [portions.SIZE, 3_000])  # the second cuts the table into many portions
def test_equals_a_dictionary_of_all_windows(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_phrases, "write_portions", lambda docs, folder: portions.write_portions(docs, folder, size))
    pick = random.Random(8)
    shared = [prose(900 + i, n) for i, n in enumerate([12, 13, 14, 20, 40, 150])]
    texts = ODD_TEXTS + ["ha " * 40, "ho " + "ha " * 30, "a b " * 30]
    for i in range(120):
        parts = [prose(i, pick.randrange(1, 60))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(shared).split(" ")
            start = pick.randrange(len(passage) // 2)
            parts += ["\n".join(passage[start:]), prose(1000 + pick.randrange(50), pick.randrange(1, 20))]
        texts.append(" ".join(parts))
    texts += texts[20:50] + [t.upper() for t in texts[20:25] if t]
    pick.shuffle(texts)
    rows = [(i, text) for i, text in enumerate(texts)]
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeats(documents(spark, texts).repartition(6)).collect()}
    assert got == {i: want for (i, _), want in zip(rows, expected(rows), strict=True)}


def test_null_and_repeated_ids_and_no_rows(spark):
    text = prose(1, 30)
    rows = [(None, text), (None, text), (5, text), (5, text), (3, None), (9, f"{text} end"), (5, "new " + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in without_repeats(docs).collect())
    assert got == sorted((str(i), *want) for (i, _), want in zip(rows, expected(rows), strict=True))
    assert without_repeats(docs.limit(0)).count() == 0
