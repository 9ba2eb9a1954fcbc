"""Held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np
import pytest

from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm.labels import labelled_sample
from vitae.llm.quality_classifier import isotonic, score_quality
from vitae.llm.toxicity import score_toxicity, without_toxic


def labelled(spark, spoil, column):
    """Texts of which every fourth is spoilt, all but a few labelled."""
    texts = [spoil(i, prose(i, 60 + i % 90)) if i % 4 == 0 else prose(i, 60 + i % 90) for i in range(900)]
    bad = {i for i in range(900) if i % 4 == 0}
    labels = [(i, int((i in bad) == (column == "toxic"))) for i in range(880)] + [(5000, 1), (None, 1), (3, None)]
    return documents(spark, texts + ODD_TEXTS), spark.createDataFrame(labels, f"doc_id long, {column} int"), bad


def insult(i, text):
    words = text.split(" ")
    words[random.Random(i).randrange(len(words))] = ["numbskull,", "Blockhead", "grumbler.", "grumbling"][i // 4 % 4]
    return " ".join(words)


def shout(i, text):
    return text.upper().replace(" ", " ### ") if i % 8 else " ".join(text.split()[:3] * 40)


@pytest.mark.parametrize(("score", "spoil", "column"), [(score_toxicity, insult, "toxic"), (score_quality, shout, "quality")])
def test_held_out_rows_are_told_apart(spark, score, spoil, column):
    docs, labels, bad = labelled(spark, spoil, column)
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id < 900]
    assert 200 < len(held_out) < 400
    right = sum((r.predicted == 1) == ((r.doc_id in bad) == (column == "toxic")) for r in held_out)
    assert right / len(held_out) > 0.97


def test_toxic_texts_are_found_when_few_are_confirmed_and_none_is_called_harmless(spark):
    docs, labels, bad = labelled(spark, insult, "toxic")
    rows = score_toxicity(docs, labels.filter("toxic = 1 and doc_id % 32 < 16")).collect()
    held_out = [r for r in rows if r.held_out and r.doc_id < 900]
    right = sum((r.predicted == 1) == (r.doc_id in bad) for r in held_out)
    assert right / len(held_out) > 0.9


def test_toxic_rows_go_and_others_stay_as_they_are(spark):
    docs, labels, bad = labelled(spark, insult, "toxic")
    kept = without_toxic(docs, labels)
    assert kept.schema == docs.schema
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & bad) < 10 and len(ids) > 0.97 * (docs.count() - len(bad))


def test_a_repeated_id_is_learned_once(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (7, "c"), (8, None)] * 9, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (7, 0), (8, 0)], "doc_id long, toxic int")
    assert sorted(map(tuple, labelled_sample(docs, labels, "toxic").collect())) == [(1, "a", 1), (7, "c", 0), (8, None, 0)]


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_without_labels_or_documents(spark, score):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert score(documents(spark, ODD_TEXTS), none).count() == len(ODD_TEXTS)
    assert score(documents(spark, ODD_TEXTS).limit(0), none).count() == 0


def test_isotonic_pools_values_that_are_out_of_order():
    got = isotonic(np.array([0.0, 0.5, 0.2, 0.1, 0.9]), np.array([1, 1, 1, 2, 1]))
    assert got == pytest.approx([0, 0.225, 0.225, 0.225, 0.9])
