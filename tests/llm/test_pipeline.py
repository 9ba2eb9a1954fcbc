"""The stages one after the other over a small corpus that is made up for the test."""

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.session import work_dir


def test_each_stage_drops_what_it_should(spark):
    folder = work_dir(spark, "corpus")
    item = prose(7000, 30)
    texts = [prose(i, 80) for i in range(300)]
    texts += [prose(1000 + i, 70) + " numbskull" for i in range(100)]  # toxic: 300 to 399
    texts += [texts[i] for i in range(20)]  # copies: 400 to 419
    texts += [f"{prose(2000 + i, 60)} {item}" for i in range(10)]  # leaks: 420 to 429
    texts += ODD_TEXTS
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(300 <= i < 400)) for i in range(0, 430, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = set(range(len(texts)))
    assert kept[0] == everything - set(range(300, 400))
    assert kept[1] == kept[0] - set(range(400, 420))
    assert kept[2] == kept[1] - set(range(420, 430))
    assert kept[3] <= kept[2]
    n = docs.count()
    assert corpus_pipeline.run(spark, folder).count() == n


def test_an_empty_corpus_gives_no_rows(spark):
    folder = work_dir(spark, "empty-corpus")
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
