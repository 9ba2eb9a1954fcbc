"""Documents as token ids in Arrow files of equal-length sequences.

Tokens of consecutive documents run on without gaps and are cut into sequences of one
length.  A file holds record batches with a fixed-size list of ids and one of mask bits
for each sequence, so a reader maps the file and gets any sequence by its number without
copying or decoding.  Two more lists name the documents that begin in a sequence and
where.  Only the last sequence of a file is padded; its mask is false there.

Each task writes its range of documents to a file of its own name in the shared folder.
A list of the files that succeeded is kept as a table, so files of lost or repeated tasks
are never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitae.llm.hashing import small_batches
from vitae.session import work_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SMALL_LETTERS = [chr(c) for c in (*range(97, 123), *range(0xDF, 0xF7), *range(0xF8, 0x100))]
PLAIN = re.compile("[a-zß-öø-ÿ]+")
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
LETTERS_AND_STOP = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]")
REMEMBERED = 1_000_000
ROWS = 256  #: sequences in a record batch


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


class WordIds(dict):
    """The ids of each word as bytes; words that it doesn't hold are encoded and then remembered.

    For vocabularies that fold case, drop white space and split words at punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str):
        super().__init__()
        self.tokenizer, self.model, self.kind = tokenizer, tokenizer.model, np.dtype(kind).char
        self.spelled = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in SMALL_LETTERS})

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):  # nothing to normalise or split: straight to the merges
            ids = array(self.kind, [t.id for t in self.model.tokenize(word.translate(self.spelled))]).tobytes()
        elif LETTERS.fullmatch(word):
            return self[word.lower()]
        elif LETTERS_AND_STOP.fullmatch(word):
            return self[word[:-1]] + self[word[-1]]
        else:
            ids = array(self.kind, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts to bytes of ids, which take two bytes each where the vocabulary allows."""

    def __init__(self, vocabulary: str, words_alone: bool):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = id_type(self.tokenizer)
        self.words = WordIds(self.tokenizer, self.kind) if words_alone else None

    def __call__(self, text: str | None) -> bytes:
        if self.words is not None:
            return b"".join(map(self.words.__getitem__, WORDS.findall(text or "")))
        return np.array(self.tokenizer.encode(text or "", add_special_tokens=False).ids, self.kind).tobytes()


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def encoder(key: int, shared: Broadcast, words_alone: bool) -> Encoder:
    """The encoder of this process, kept from one task to the next."""
    return Encoder(shared.value, words_alone)


def sequence_batch(ids: np.ndarray, length: int, doc_ids: list, starts: list[int]) -> pa.RecordBatch:
    """A record batch of sequences from ids in a row; the last one is padded with zeros."""
    n = -(-len(ids) // length)
    padded = np.zeros(n * length, ids.dtype)
    padded[: len(ids)] = ids
    first = pa.array(np.searchsorted(starts, np.arange(n + 1) * length), "int32")
    return pa.RecordBatch.from_pydict(
        {
            "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(np.arange(n * length) < len(ids)), length),
            "doc_ids": pa.ListArray.from_arrays(first, pa.array(doc_ids, "int64")),
            "doc_starts": pa.ListArray.from_arrays(first, pa.array(np.array(starts, np.int64) % length, "int32")),
        }
    )


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]], kind: str, length: int) -> int:
    """Writes documents (their id and ids as bytes) to one file; returns the number of their ids."""
    store, name = open_folder(path)
    full = ROWS * length * np.dtype(kind).itemsize
    total, parts, held, doc_ids, starts, writer = 0, [], 0, [], [], None
    with store.open_output_stream(name) as out:

        def flush(everything: bool) -> None:
            nonlocal parts, held, doc_ids, starts, writer
            data = b"".join(parts)
            whole = len(data) if everything else len(data) // full * full
            for at in range(0, whole, full):
                ids = np.frombuffer(data[at : min(at + full, whole)], kind)
                cut = int(np.searchsorted(starts, len(ids)))
                batch = sequence_batch(ids, length, doc_ids[:cut], starts[:cut])
                writer = writer or pa.ipc.new_file(out, batch.schema)
                writer.write_batch(batch)
                doc_ids, starts = doc_ids[cut:], [s - len(ids) for s in starts[cut:]]
            parts, held = [data[whole:]], len(data) - whole

        size = np.dtype(kind).itemsize
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            starts.append(held // size)
            parts.append(ids)
            held += len(ids)
            total += len(ids) // size
            if held >= full:
                flush(False)
        flush(True)
        if writer:
            writer.close()
    return total


def documents_in(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, the number of ids before it in the file, and its ids."""
    store, name = open_folder(path)
    with store.open_input_file(name) as source:
        file = pa.ipc.open_file(source)
        doc_id, start, parts, before, begun = None, 0, [], 0, False
        for i in range(file.num_record_batches):
            batch = file.get_batch(i)
            length = batch["ids"].type.list_size
            n = int(pa.compute.sum(batch["mask"].flatten()).as_py())
            ids = batch["ids"].flatten().to_numpy()[:n]
            row = np.repeat(np.arange(batch.num_rows), batch["doc_starts"].value_lengths().to_numpy())
            cuts = (row * length + batch["doc_starts"].flatten().to_numpy()).tolist()
            at = 0
            for cut, next_id in zip(cuts, batch["doc_ids"].flatten().to_pylist(), strict=True):
                parts.append(ids[at:cut])
                if begun:
                    yield doc_id, start, np.concatenate(parts)
                doc_id, start, parts, at, begun = next_id, before + cut, [], cut, True
            parts.append(ids[at:])
            before += n
        if begun:
            yield doc_id, start, np.concatenate(parts)


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str, length: int = 2048, end_id: int = 1, words_alone: bool = False
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text; other columns are ignored) to files in ``folder``.

    ``vocabulary`` is the path of a tokenizer file on this machine; ``end_id`` closes each
    document.  ``words_alone`` says that the vocabulary folds case, drops white space and
    splits words at punctuation; then each distinct word is encoded only once.  Documents
    stand in ascending doc_id order, null first, those with equal ids by their text.
    Null and empty texts have only the closing id.

    Returns the list of files: ``path``, ``part`` (their order), ``n_tokens`` and
    ``before``, the number of ids in the files before it.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    run_id = uuid.uuid4().int

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(run_id, shared, words_alone)
        end = np.array([end_id], encode.kind).tobytes()
        documents = (
            (doc_id, encode(text) + end)
            for batch in small_batches(batches, "text")
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
        )
        first = next(documents, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        n = write_file(path, chain([first], documents), encode.kind, length)
        yield pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([part], "int32"), "n_tokens": [n]})

    store, name = open_folder(folder)
    store.create_dir(name, recursive=True)
    order = ["doc_id", F.xxhash64("text")]
    ranges = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.mapInArrow(run, "path string, part int, n_tokens long").write.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_digests(files: DataFrame) -> DataFrame:
    """What the listed files hold of each document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist(), strict=True):
                rows = [
                    (doc_id, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, start, ids in documents_in(path)
                ]
                columns = [pa.array(c, "int64") for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    one_each = files.select("path", "before").repartition(max(1, files.count()))
    return one_each.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` as token files for the 49k word vocabulary in TOKENIZER_DIR, read back document by document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_dir(docs.sparkSession, "token-files")
    return read_token_digests(write_token_files(docs, vocabulary, folder, words_alone=True))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table written as token files and read back."""
    return encode_corpus(spark.read.parquet(f"{folder}/documents.parquet"))
