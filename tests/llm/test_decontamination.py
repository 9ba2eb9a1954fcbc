from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm.decontamination import find_items, without_items


def shingles(text):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_equals_a_search_of_all_pairs(spark):
    items = [prose(1000 + i, n) for i, n in enumerate([5, 6, 9, 14, 20, 33, 59, 59, 120, 700])] + ["one", "", None, prose(1001, 6)]
    texts = ODD_TEXTS + [prose(i, 40 * i) for i in range(40)]
    for i in range(40):  # an item inside a text, whole or with its last words lost
        words, item = texts[-1 - i].split(" "), (items[i % 10]).split(" ")
        cut = len(item) - len(item) // 9 * (i % 3)
        at = len(words) * (i % 5) // 5
        texts[-1 - i] = " ".join(words[:at] + item[:cut] + words[at:])
    table = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(items)], "item_id long, text string, containment double")
    docs = documents(spark, texts)
    want = {}
    for d, text in enumerate(texts):
        own = shingles(text)
        for i, item in enumerate(items):
            share = len(shingles(item) & own) / max(len(shingles(item)), 1)
            if share >= 0.75:
                want[d, i] = round(share, 6)
    assert len(want) > 40
    assert {(r.doc_id, r.item_id): round(r.containment, 6) for r in find_items(docs, table).collect()} == want
    kept = without_items(docs, table)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_no_items_and_no_documents(spark):
    docs = documents(spark, ODD_TEXTS)
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs.limit(0), items).count() == 0
    assert without_items(docs, items.limit(0)).count() == len(ODD_TEXTS)
