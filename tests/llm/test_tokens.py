import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import ODD_TEXTS, documents, prose
from vitae.llm import token_files
from vitae.llm.token_counts import count_tokens
from vitae.session import work_dir

TEXTS = ODD_TEXTS + [prose(i, 150 * i) for i in range(8)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name, texts):
    return [e.ids for e in Tokenizer.from_file(path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_those_of_the_tokenizer(spark):
    want = encoded("byte_bpe_50k.json", TEXTS)
    docs = documents(spark, TEXTS)
    rows = count_tokens(docs.union(docs.limit(2)), path("byte_bpe_50k.json"), limit=300).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.n_tokens == len(want[row.doc_id])
        assert row.n_bytes == len((TEXTS[row.doc_id] or "").encode())
        assert row.over_limit == (row.n_tokens > 300)


@pytest.mark.parametrize("length", [7, 2048])
def test_files_hold_every_document_in_order(spark, length):
    want = [ids + [1] for ids in encoded("word_bpe_49k.json", TEXTS)]
    starts = np.concatenate(([0], np.cumsum([len(ids) for ids in want])))
    docs = documents(spark, TEXTS).repartition(5)
    files = token_files.write_token_files(docs, path("word_bpe_49k.json"), work_dir(spark), length, words_alone=True)
    rows = sorted(token_files.read_token_digests(files).collect())
    assert [tuple(r) for r in rows] == [
        (i, starts[i], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(want)
    ]


def test_sequences_are_equal_in_length_and_masked_at_the_end(spark):
    docs = documents(spark, TEXTS)
    files = token_files.write_token_files(docs, path("word_bpe_49k.json"), work_dir(spark), 64, words_alone=True)
    for row in files.collect():
        store, name = token_files.open_folder(row.path)
        file = pa.ipc.open_file(store.open_input_file(name))
        batches = [file.get_batch(i) for i in range(file.num_record_batches)]
        assert all(b.schema.field("ids").type.list_size == 64 for b in batches)
        mask = np.concatenate([b["mask"].flatten().to_numpy(zero_copy_only=False) for b in batches])
        assert mask.sum() == row.n_tokens and mask[: row.n_tokens].all() and len(mask) - row.n_tokens < 64


def test_null_ids_repeated_rows_and_whole_text_encoding(spark):
    rows = [(None, "b a"), (None, "a b"), (3, "c"), (3, "c"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = token_files.write_token_files(docs, path("byte_bpe_50k.json"), work_dir(spark), end_id=50256)
    got = token_files.read_token_digests(files).collect()
    assert sorted((r.doc_id is None, r.n_tokens) for r in got) == [(False, 1), (False, 2), (False, 2), (True, 3), (True, 3)]
    assert sorted(r.start for r in got if r.doc_id is None) == [0, 3]


def test_no_documents(spark):
    docs = documents(spark, TEXTS).limit(0)
    assert count_tokens(docs, path("byte_bpe_50k.json")).count() == 0
    files = token_files.write_token_files(docs, path("word_bpe_49k.json"), work_dir(spark))
    assert token_files.read_token_digests(files).count() == 0
