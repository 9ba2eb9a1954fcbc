import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm import ngram_join
from vitae.llm.ngram_join import link_documents, without_near_copies
from vitae.operators.graph import connected_components

SPACE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def shingles(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lowered.translate(SPACE).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def edited(text, n, seed):
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_components_of_long_paths_stars_and_cycles(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:], strict=False)) + [(1000, 1000 + i) for i in range(1, 50)] + [(5001, 5002), (5002, 5003), (5003, 5001), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 300)} | {1000 + i: 1000 for i in range(1, 50)} | {5002: 5001, 5003: 5001}


@pytest.mark.parametrize("bucket", [400_000, 3_000])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(ngram_join, "BUCKET", bucket)  # small portions split the large family
    texts = ODD_TEXTS + ["A b C d e", "a b c d e", "a b c d", "One", "x a b c d e"]
    passage = prose(77, 60)
    for group in range(25):
        base = prose(group, random.Random(group).choice([12, 40, 150, 400]))
        texts += [base, base.upper() if group % 3 == 0 else base]
        # Edits that leave the similarity just above, at and below the limit.
        texts += [edited(base, k * len(base.split(" ")) // 100, group * 10 + k) for k in (1, 2, 3, 4, 5)]
        texts += [f"{passage} {prose(500 + group, 90)}", f"{base} {prose(900 + group, len(base.split(' ')) // 3)}"]
    texts += [edited(prose(999, 200), 1, i) for i in range(120)]
    random.Random(5).shuffle(texts)
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    rows = link_documents(documents(spark, texts).repartition(6)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_null_and_repeated_ids_and_no_rows(spark):
    text = prose(1, 30)
    rows = [(None, text), (5, text), (5, text), (5, None), (9, text + " end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = link_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (0, 26, 5), (5, 0, 5), (5, 26, 5), (5, 26, 5), (9, 27, 5)
    ]
    assert link_documents(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = [None, "", *[edited(prose(i // 4, 80), 1, i) for i in range(40)], *[prose(100 + i, 50) for i in range(5)]]
    docs = documents(spark, texts).withColumn("found", F.lit(1)).withColumn("row", F.lit(2))
    kept = without_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, *range(2, 42, 4), *range(42, 47)]


def test_one_of_repeated_rows_stays(spark):
    text, other = prose(1, 30), prose(2, 30)
    rows = [(5, text), (5, text), (9, text), (9, text), *[(None, other)] * 20, (7, None), (7, None), (None, ""), (None, "")]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    expected = [(5, text), (None, other), (7, None), (7, None), (None, ""), (None, "")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))


def test_phrases_spread_thinly_over_many_texts_tie_nothing_together(spark):
    phrases = [prose(9000 + i, 5) for i in range(12)]
    texts = [" ".join(f"{prose(100 * i + k, 30)} {phrase}" for k, phrase in enumerate(phrases)) for i in range(40)]
    docs = documents(spark, texts).repartition(40, "doc_id")
    common = ngram_join.common_ngrams(docs)
    assert ngram_join.shared_first_ngrams(docs, common, 4).filter("shared = 0").count() > 0
    known = ngram_join.with_frequent_first(docs, common, 4)
    assert len(known) > len(common)
    assert ngram_join.shared_first_ngrams(docs, known, 4).filter("shared = 0").count() == 0


def test_texts_that_share_single_phrases_are_not_paired(spark):
    # Each phrase is in two texts, and each text shares one with every other text.
    texts = [" ".join(f"{prose(100 * i + k, 20)} {prose(9000 + 100 * min(i, k) + max(i, k), 5)}" for k in range(30) if k != i) for i in range(30)]
    texts += [edited(texts[0], 3, 1), edited(texts[7], 3, 2)]
    pairs = ngram_join.shared_first_ngrams(documents(spark, texts), np.empty(0, np.uint64), 4)
    assert pairs.select("a", "b").distinct().count() == 2


@pytest.mark.parametrize("crowd", [1_000, 0])
def test_texts_of_different_lengths_are_found_where_many_share_phrases(spark, monkeypatch, crowd):
    monkeypatch.setattr(ngram_join, "CROWD", crowd)
    lengths = [90, 100, 127, 128, 131, 390, 450, 511, 512, 520, 1600, 2047, 2048]
    texts = []
    for i, n in enumerate(lengths):
        text = prose(3000 + i, n + 4)
        texts += [text, f"{text} {prose(4000 + i, n // 3)}"]  # the second one has up to 4/3 of the n-grams
    texts += [edited(prose(5000, 300), 2, i) for i in range(60)]
    got = {r.doc_id: r.component_id for r in link_documents(documents(spark, texts)).collect()}
    first = 2 * len(lengths)
    assert got == {i: i - i % 2 if i < first else first for i in range(len(texts))}
