"""Finds benchmark items inside documents, however long the documents are.

An item is a few dozen words, a document may have thousands, so the two sets of word
shingles are never similar as a whole.  Items are therefore grouped by size, and documents
are cut into overlapping windows a few times as large as the items of a group: a window
that holds an item resembles it enough for MinHash to notice.  Each candidate is then
checked exactly: the share of the item's shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.hashing import STEP, distinct, mix, shingle_hashes, shingle_sets, small_batches

HASHES = 48  #: the chance to overlook an item that is three quarters contained is below one in 10,000
ITEMS = 20_000  #: items that travel to the documents at once
SMALLEST = 2  #: shingles in the windows of the smallest group
MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * STEP) | np.uint64(1)


def minhashes(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each stretch between cuts the least value of every hash function; a row for each function."""
    out = np.empty((HASHES, len(cuts)), np.uint32)
    for i, multiplier in enumerate(MULTIPLIERS):
        out[i] = np.minimum.reduceat(((shingles * multiplier) >> np.uint64(32)).astype(np.uint32), cuts)
    return out


@dataclass
class Group:
    """Items of up to ``size`` shingles."""

    size: int
    values: np.ndarray  #: for each hash function the items' values in ascending order
    order: np.ndarray  #: for each hash function the items in that order


class Index:
    """Items by their shingles, ready to be searched for in documents."""

    def __init__(self, texts: pa.Array):
        self.sets = list(shingle_sets(texts))
        sizes = np.array([len(s) for s in self.sets])
        self.groups, size = [], SMALLEST
        while (sizes > 0).any() and size // 2 < sizes.max():
            least = 0 if size == SMALLEST else size // 2
            items = np.flatnonzero((sizes > least) & (sizes <= size))
            if len(items):
                flat = np.concatenate([self.sets[i] for i in items])
                values = minhashes(flat, np.concatenate(([0], np.cumsum(sizes[items])[:-1])))
                order = np.argsort(values, axis=1, kind="stable")
                self.groups.append(Group(size, np.take_along_axis(values, order, 1), items[order]))
            size *= 2

    def candidates(self, shingles: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Pairs of a document's position and an item that one of its windows resembles."""
        lengths = np.array([len(s) for s in shingles])
        flat = np.concatenate(shingles) if lengths.any() else np.empty(0, np.uint64)
        if not len(flat) or not self.groups:
            return
        ends = np.cumsum(lengths)
        smallest = self.groups[0].size
        # Blocks of the smallest size, counted anew in each document; larger ones are made of them.
        n_blocks = -(-lengths // smallest)
        owners = np.repeat(np.arange(len(lengths)), n_blocks)
        number = np.arange(len(owners)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
        low = minhashes(flat, (ends - lengths)[owners] + number * smallest)
        for group in self.groups:
            cuts = np.flatnonzero(number % (group.size // smallest) == 0)
            blocks, of = np.minimum.reduceat(low, cuts, axis=1), owners[cuts]
            pairs = set()
            follows = np.append(of[1:] == of[:-1], False)
            for values, known, items in zip(blocks, group.values, group.order, strict=True):
                # A window is a block and the next one: its least value is that of either block.
                joined = np.where(follows, np.minimum(values, np.append(values[1:], 0)), values)
                at = np.searchsorted(known, joined)
                hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == joined)
                for block, first in zip(hit.tolist(), at[hit].tolist(), strict=True):
                    last = int(np.searchsorted(known, joined[block], side="right"))
                    pairs.update((int(of[block]), int(item)) for item in items[first:last])
            yield from pairs

    def search(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, float]]:
        """Positions of texts and of the items that they contain, with the share contained."""
        shingles = list(shingle_hashes(texts))
        sets: dict[int, np.ndarray] = {}
        for text, item in sorted(set(self.candidates(shingles))):
            if text not in sets:
                sets = {text: distinct(shingles[text])}
            share = float(np.isin(self.sets[item], sets[text]).mean())
            if share >= least:
                yield text, item, share


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.75) -> DataFrame:
    """The benchmark items that documents contain.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct
    five-word shingles found in the document, for all pairs with at least ``least``.  Null
    and empty texts contain nothing and are in nothing.  An item of fewer than five words
    is only found in a document of the same words.  Repeated rows are reported each.

    Items travel to the documents ``ITEMS`` at a time, whatever their number.
    """
    numbered = items.select("item_id", "text").filter("text is not null")
    blocks = max(1, -(-numbered.count() // ITEMS))
    found = None
    for block in range(blocks):
        # Blocks by hash are nearly equal in size.
        own = numbered.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = _search(docs, own["item_id"].to_pylist(), Index(own["text"].combine_chunks()), least)
        found = part if found is None else found.unionByName(part)
    return found


def _search(docs: DataFrame, item_ids: list, index: Index, least: float) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", limit=1 << 20):
            doc_ids = batch["doc_id"].to_pylist()
            rows = [(doc_ids[text], item_ids[item], share) for text, item, share in index.search(batch["text"], least)]
            if rows:
                doc, item, share = zip(*rows, strict=True)
                columns = [pa.array(doc, "int64"), pa.array(item, "int64"), pa.array(share, "float64")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, containment double")


def without_items(docs: DataFrame, items: DataFrame, least: float = 0.75) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, all columns unchanged."""
    texts = items.select("text").filter("text is not null")
    blocks = max(1, -(-texts.count() // ITEMS))
    for block in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        docs = _drop(docs, Index(own["text"].combine_chunks()), least)
    return docs


def _drop(docs: DataFrame, index: Index, least: float) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", limit=1 << 20):
            clean = np.ones(batch.num_rows, bool)
            clean[[text for text, _, _ in index.search(batch["text"], least)]] = False
            yield batch.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in every row of the documents table."""
    read = spark.read.parquet
    return find_items(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
