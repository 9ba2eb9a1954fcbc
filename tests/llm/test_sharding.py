import zlib

from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm.running_totals import with_running_totals
from vitae.llm.sharding import assign_shards


def test_running_totals_with_ties(spark):
    rows = spark.createDataFrame([(i % 5, i % 7) for i in range(400)] + [(9, 1)] * 300, "k int, v long").repartition(6)
    got = sorted(with_running_totals(rows, ["k"], {"before": "v"}).collect(), key=lambda r: (r.k, r.before))
    total = 0
    for r in got:
        assert r.before == total
        total += r.v


def test_shards_are_contiguous_equal_and_gapless(spark):
    texts = ODD_TEXTS + [prose(i, i % 90) for i in range(500)]
    rows = sorted(assign_shards(documents(spark, texts).repartition(7)).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, share = {}, sum(r.size for r in rows) / 16
    for r in rows:
        assert r.slot == sum(q.shard == r.shard for q in rows if q.doc_id < r.doc_id)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(abs(size - share) <= max(r.size for r in rows) for size in sizes.values())
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "b"), (None, None), (4, "a"), (4, "a"), (4, "c")], "doc_id long, text string")
    got = assign_shards(rows, shards=1).collect()
    assert sorted(r.slot for r in got) == [0, 1, 2, 3, 4]
    assert {r.slot for r in got if r.doc_id is None} == {0, 1}
    assert assign_shards(rows.limit(0)).count() == 0
