"""Token counts of texts for a byte-level BPE vocabulary, without encoding every word.

Such a vocabulary first splits text into pieces by a pattern.  Many pieces are one token
as a whole.  Which vocabulary strings encode alone as one token is established once, by
encoding the vocabulary itself; these pieces then count one each, and only the others
are merged by the tokenizer, each distinct piece once for as long as it is remembered.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from vitae.llm.hashing import small_batches

#: How byte-level BPE splits text into pieces before any merge.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside the ranges where all libraries agree on what is a letter, a number or white space.
UNSETTLED = re.compile("[^\t\n\r\x20-\x7e\xa0-ɏΑ-ΡΣ-ωА-я‐-‧€]")
REMEMBERED = 300_000
LONG_TEXT = 1 << 20


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as exactly their own token."""
    ids = list(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = tokenizer.decode_batch([[i] for i in ids])
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, e in zip(ids, texts, encoded, strict=True) if e.ids == [i]]


class PieceCounts(dict):
    """Tokens by piece; pieces that it doesn't hold are merged and then remembered."""

    def __init__(self, vocabulary: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")
        self.whole = whole

    def __missing__(self, piece: str) -> int:
        n = self.encoded(piece)
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = n
        return n

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text.

        Texts with characters that libraries class differently, or with the string of an
        added token, are left to the tokenizer.
        """
        if not text:
            return 0
        if UNSETTLED.search(text) or self.added.search(text):
            return self.encoded(text)
        if len(text) > LONG_TEXT:  # a list of all its pieces could be too large
            return sum(self[piece.group()] for piece in PIECES.finditer(text))
        return sum(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=1)
def piece_counts(key: int, shared: Broadcast) -> PieceCounts:
    """The counts of this process, kept from one task to the next."""
    return PieceCounts(*shared.value)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """The token count of every text of ``docs`` (doc_id, text; other columns are ignored).

    ``vocabulary`` is the path of a byte-level BPE tokenizer file on this machine; its
    content travels with the job.  Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  Null texts count as empty, with no
    tokens; repeated rows are counted one by one; no documents give no rows.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(Tokenizer.from_str(content))))
    key = uuid.uuid4().int

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = piece_counts(key, shared)
        for batch in small_batches(batches, "text"):
            tokens = [counts.count(text) for text in batch["text"].to_pylist()]
            n_bytes = pa.compute.binary_length(batch["text"]).fill_null(0).cast("int64")
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": pa.array(tokens, "int64"),
                    "over_limit": pa.array([n > limit for n in tokens], "bool"),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table for the 50k byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
