"""Removes passages that an earlier document has too, wherever they stand.

A passage counts from 13 words on.  The corpus is cut into portions.  Each reports the
fingerprints of its distinct 13-word windows, with the smallest doc_id that has them, and
learns which of them recur: in another of its own documents or in another portion.  These
windows make up the recurring passages of the portion.  They are compiled into an
Aho-Corasick automaton, and all documents of the portion run through it, so every
occurrence is found however often a passage is repeated.

A portion reports a window once, so a passage that a third of all documents share is no
larger group than others, and every automaton is as small as its portion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.hashing import STEP, Words, mix, split_words
from vitae.llm.portions import answer, one_task_each, packed_by, read_portion, unpacked, write_portions
from vitae.session import work_dir

WIDTH = 13  #: words in a window
SEED = WIDTH // 2 + 1  #: words in a pattern; every window of a passage holds a whole one of each row of patterns
BUCKET = 1_000_000  #: windows in a bucket, about
OTHER_STEP = np.uint64(0xD6E8FEB86659FD93)
NO_ID = np.iinfo(np.int64).max
#: What a portion reports of each window; ``recurs`` tells that one of its own later documents has it too.
COLUMNS = {"prints": np.uint64, "recurs": np.bool_, "place_steps": np.uint32, "id_steps": np.int64}
DIGITS = 32  #: letters that spell the number of a word at each of its places


def read_sorted(path: str) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a portion in ascending order of ids; rows without one come last."""
    rows = read_portion(path)
    ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], rows["text"].combine_chunks().take(pa.array(order))


def window_starts(words: Words) -> np.ndarray:
    """The first word of each window."""
    left = np.repeat(words.at[1:], np.diff(words.at)) - np.arange(len(words.starts))  # words up to the end of the text
    return np.flatnonzero(left >= WIDTH)


def window_prints(hashes: np.ndarray, starts: np.ndarray, step: np.uint64 = STEP) -> np.ndarray:
    """The fingerprint of each window; different steps give independent ones."""
    n = max(len(hashes) - WIDTH + 1, 0)
    prints = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        prints *= step
        prints += hashes[i : i + n]
    return mix(prints[starts])


def report_windows(portions: DataFrame, buckets: int) -> DataFrame:
    """The distinct windows of each portion, by bucket, each where the smallest id has it.

    The bucket follows from the second fingerprint: the more windows there are, the more
    buckets, and the less likely are two different windows with equal fingerprints.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion, path in zip(batch["portion"].to_pylist(), batch["path"].to_pylist(), strict=True):
                ids, texts = read_sorted(path)
                words = split_words(texts, fold=False)
                hashes, starts = words.hashes(), window_starts(words)
                prints = window_prints(hashes, starts)
                order = np.argsort(prints, kind="stable")
                new = np.ones(len(order), bool)
                new[1:] = prints[order][1:] != prints[order][:-1]
                firsts, lasts = order[new], order[np.roll(new, -1)]
                owner = ids[words.owners()[starts]]
                recurs = owner[lasts] > owner[firsts]
                place = np.argsort(firsts)
                firsts, recurs = firsts[place], recurs[place]
                others = window_prints(hashes, starts[firsts], OTHER_STEP)
                bucket = (((others >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
                columns = prints[firsts], recurs, starts[firsts].astype(np.uint32), owner[firsts]
                rows = packed_by("bucket", bucket, **dict(zip(COLUMNS, columns, strict=True)))
                rows = rows.append_column("portion", pa.array(np.full(len(rows), portion), "int64"))
                yield from rows.to_batches()

    schema = ", ".join(["bucket long", *(f"{name} binary" for name in COLUMNS), "portion long"])
    return one_task_each(portions).mapInArrow(run, schema)


def recurring(table: pa.Table) -> pa.Table:
    """Which windows of a bucket recur, by portion; ``earlier`` where a smaller id has them in another portion."""
    columns = unpacked(table, COLUMNS)
    prints, ids = columns["prints"], columns["id_steps"]
    order = np.lexsort((ids, prints))
    new = np.ones(len(order), bool)
    new[1:] = prints[order][1:] != prints[order][:-1]
    least = np.empty(len(order), np.int64)
    least[order] = np.repeat(ids[order][new], np.diff(np.append(np.flatnonzero(new), len(order))))
    earlier = least < ids
    wanted = np.flatnonzero(earlier | columns["recurs"])
    return packed_by("portion", columns["portion"][wanted], places=columns["place_steps"][wanted], earlier=earlier[wanted])


def spell(numbers: np.ndarray, places: int) -> str:
    """Each number as ``places`` letters; no letter stands at two different places."""
    letters = np.empty((len(numbers), places), np.uint8)
    for i in range(places):
        letters[:, i] = numbers // DIGITS**i % DIGITS + i * DIGITS
    return letters.tobytes().decode("latin-1")


def find_passages(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The last word of each piece of a passage, wherever it occurs.

    The passages are made up of the windows that begin at ``places``.  They are cut into
    consecutive pieces of so many words that every window holds a whole one, and an
    automaton finds all pieces in one run over the words.  Words are spelled in few
    letters, since the automaton looks through all letters that can follow.
    """
    begins = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    ends = places[np.append(begins[1:], len(places)) - 1] + WIDTH
    inside = np.zeros(len(hashes) + 1, np.int64)
    inside[places[begins]] += 1
    np.add.at(inside, ends, -1)
    known = np.unique(hashes[inside.cumsum()[:-1] > 0])
    numbers = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    numbers = np.where(known[numbers] == hashes, numbers + 1, 0)
    letters = 1
    while DIGITS**letters <= len(known):
        letters += 1
    text = spell(numbers, letters)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, end in zip(places[begins].tolist(), ends.tolist(), strict=True):
        for at in range(start, end - SEED + 1, SEED):
            automaton.add_word(text[at * letters : (at + SEED) * letters])
    automaton.make_automaton()
    return np.fromiter((end for end, _ in automaton.iter(text)), np.int64) // letters


def repeated_words(words: Words, ids: np.ndarray, places: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a window that a document with a smaller id has.

    ``places`` are the first words of those windows that recur, each where the portion has
    it first, and ``earlier`` tells which of them another portion has with a smaller id.
    """
    repeated = np.zeros(len(words.starts) + 1, np.int64)
    if not len(places):
        return repeated[:-1] > 0
    hashes, starts = words.hashes(), window_starts(words)
    order = np.argsort(places)
    places, earlier = places[order].astype(np.int64), earlier[order]
    ends = find_passages(hashes, places)
    # The windows around each piece that was found, then those of them that do recur.
    near = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(near, np.maximum(ends - WIDTH + 1, 0), 1)
    np.add.at(near, ends - SEED + 2, -1)
    starts = starts[near.cumsum()[starts] > 0]
    prints, known = window_prints(hashes, starts), window_prints(hashes, places)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, prints, sorter=order), len(known) - 1)]
    starts, at = starts[known[at] == prints], at[known[at] == prints]
    owner = ids[words.owners()]
    later = earlier[at] | (owner[starts] > owner[places[at]])
    repeated[starts[later]] += 1
    repeated[starts[later] + WIDTH] -= 1
    return repeated.cumsum()[:-1] > 0


def kept_texts(words: Words, kept: np.ndarray) -> Iterator[str]:
    """The kept words of each text, joined by one space."""
    data = words.data.copy()
    ends = words.starts + words.lengths
    last = np.zeros(len(ends), bool)
    last[words.at[1:][np.diff(words.at) > 0] - 1] = True
    data[ends[~last]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    np.add.at(edges, ends[kept] + ~last[kept], -1)
    chosen = edges.cumsum(dtype=np.int8)[:-1] > 0
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        yield data[a:b][chosen[a:b]].tobytes().decode().rstrip(" ")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (doc_id, text; other columns are ignored) without repeated passages.

    Each word goes that lies in a window of 13 words which a document with a smaller doc_id
    has as well, by the texts as they were.  Returns ``doc_id``, ``text`` (the kept words
    joined by one space), ``n_words`` and ``n_removed`` for every row.  Null and empty texts
    have no words.  A null id counts as larger than all others; rows with equal ids take
    nothing from each other.  No documents give no rows.
    """
    portions = write_portions(docs.select("doc_id", "text"), work_dir(docs.sparkSession, "passages"))
    n_words = F.coalesce(F.sum(F.length("text")), F.lit(0)) / 6
    buckets = max(64, int(docs.agg(n_words).first()[0]) // BUCKET)
    found = report_windows(portions, buckets).groupBy("bucket").applyInArrow(
        recurring, "portion long, places binary, earlier binary"
    )

    def remove(portion: int, path: str, windows: pa.Table) -> pa.Table:
        ids, texts = read_sorted(path)
        words = split_words(texts, fold=False)
        places = np.frombuffer(b"".join(windows["places"].to_pylist()), np.uint32)
        earlier = np.frombuffer(b"".join(windows["earlier"].to_pylist()), bool)
        gone = repeated_words(words, ids, places, earlier)
        removed = np.add.reduceat(np.append(gone, False), words.at[:-1], dtype=np.int64) * (np.diff(words.at) > 0)
        return pa.table(
            {
                "doc_id": pa.array(ids, mask=ids == NO_ID),
                "text": pa.array(kept_texts(words, ~gone), "string"),
                "n_words": pa.array(np.diff(words.at), "int64"),
                "n_removed": pa.array(removed, "int64"),
            }
        )

    return answer(portions, found, remove, "doc_id long, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of the documents table, as checksums."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
