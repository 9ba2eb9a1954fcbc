import random
import re

from pyspark.sql import functions as F

from tests.llm.samples import ODD_TEXTS, prose
from vitae.llm import mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(spark):
    pick = random.Random(3)
    rows = [(i, f" {prose(i, pick.randrange(1, 200))} ", pick.choice(["a", "a", "a", "b", "c", "é", "z", None]), i) for i in range(600)]
    rows += [(1000 + i, t, "odd", i) for i, t in enumerate(ODD_TEXTS)] + [(7, "tiny", "single", 0), (None, "no id", "a", 0), (None, "no id", "a", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken int").repartition(5)


def expected_targets(sizes):
    """Fills sources up one after the other until none is above twice its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: left * weight[s] / open_weight for s in names if s not in full}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_sources_come_near_their_targets(spark):
    docs = corpus(spark)
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == docs.count()
    size, taken, target = {}, {}, {}
    for r in rows:
        size[r.source] = size.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size) and r.taken == sum(c.words for c in r.copies)
    want = expected_targets(size)
    for s, t in want.items():
        assert abs(target[s] - t) < 1e-6 * t + 1e-6
        longest = max(r.size for r in rows if r.source == s)
        assert abs(taken[s] - t) <= 2 * mixing.BLOCK + longest / 2
    sizes = sorted((r.doc_id or -1, len(WORD.findall(r.text or ""))) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.size) for r in rows) == sizes
    assert all(r.source_size == size[r.source] for r in rows)
    again = mixing.plan_mix(docs.repartition(3)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_quotas_equal_seats_given_one_by_one(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 31.0, "e": 900.0, None: 12.0}
    targets = spark.createDataFrame(list(votes.items()), "source string, target double")
    got = {(r.source, r.shard): r.blocks for r in mixing.shard_quotas(targets).collect()}
    seats, given = dict.fromkeys(votes, 0), 0
    total = sum(votes.values()) / mixing.BLOCK
    for shard in range(mixing.SHARDS):
        while given < round(total * (shard + 1) / mixing.SHARDS):
            seats[max(votes, key=lambda s: votes[s] / (2 * seats[s] + 1))] += 1
            given += 1
        assert {s: got.get((s, shard), 0) for s in votes} == seats


def test_the_mix_holds_what_the_plan_takes(spark):
    docs = corpus(spark)
    mixed = mixing.mix(docs)
    assert mixed.schema == docs.schema
    taken = {}
    for r in mixed.collect():
        taken[r.source] = taken.get(r.source, 0) + len(WORD.findall(r.text))
    want = {r.source: r.n for r in mixing.plan_mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert taken == {s: n for s, n in want.items() if n}


def test_repeated_rows_are_taken_as_planned(spark, monkeypatch):
    monkeypatch.setattr(mixing, "REPEATED", 7)
    rows = [(1, "two words", "b")] * 300 + [(100 + i, prose(i, 50), "a") for i in range(40)] + [(2, "one more", "c")] * 11
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    want = {r.doc_id: r.n for r in mixing.plan_mix(docs).groupBy("doc_id").agg(F.sum(F.size("copies")).alias("n")).collect()}
    got = {r.doc_id: r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in want.items() if n}
    assert 300 < got[1] < 600


def test_no_documents_and_no_words(spark):
    docs = corpus(spark)
    assert mixing.plan_mix(docs.limit(0)).count() == mixing.mix(docs.limit(0)).count() == 0
    blank = docs.withColumn("text", F.lit(None).cast("string"))
    assert {r.taken for r in mixing.plan_mix(blank).collect()} == {0}
    assert mixing.mix(blank).count() == 0
