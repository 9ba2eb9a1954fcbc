"""Finds phrases whose words keep company far more often than chance would have it.

Every text is cut at punctuation.  A prefix polynomial over the hashes of its words gives
the fingerprint of any phrase by one subtraction.  Each portion of the corpus counts its
distinct fingerprints and keeps a pointer to one occurrence.  The shuffle adds the counts
up, and only phrases that turn out frequent are read from their text.

Within a portion, phrases with equal fingerprints are compared by their words.  Between
portions, a second fingerprint tells different phrases apart.  It also chooses the bucket,
so it counts for more the larger the corpus is.  A phrase that a third of all texts hold
arrives once from each portion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitae.llm.hashing import STEP, Words, mix, split_words, text_bytes
from vitae.llm.portions import answer, one_task_each, packed_by, read_portion, unpacked, write_portions
from vitae.session import work_dir

STOPS = b".,;:!?"  #: end a phrase, as the line ends U+000A to U+000D do
LONGEST = 3  #: words in a phrase
LEAST = 10  #: occurrences of a phrase that is reported
WHOLE = 50  #: percent of a phrase's occurrences inside a longer one, from which on only that one counts
REPORTED = 2000  #: phrases of each language
BUCKET = 1_000_000  #: fingerprints in a bucket, about
SALTS = 64
NO_LANGUAGE = "und"
#: Odd numbers, so they have an inverse among the 64-bit numbers.
BASES = (STEP, np.uint64(0xD6E8FEB86659FD93))
#: What a portion reports of each phrase; the check is a part of a second fingerprint.
COLUMNS = {"prints": np.uint64, "checks": np.uint16, "counts": np.uint32, "place_steps": np.uint32}


PLACES = {"place_steps": np.uint32, "counts": np.int64}


@dataclass
class Phrases:
    """The words of a portion and what is needed to fingerprint any phrase in them."""

    words: Words
    piece: np.ndarray  #: for each word, a number that changes where a phrase can't go on
    language: np.ndarray  #: for each word, the position of its language in ``languages``
    languages: list[str]
    hashes: np.ndarray  #: of each word
    prefixes: dict[np.uint64, tuple[np.ndarray, np.ndarray]]  #: by base, the polynomial up to each word and what shifts it back

    def prints(self, size: int, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each phrase of ``size`` words, its language included.

        The fingerprint of no words is that of the language.
        """
        sums, inverse = self.prefixes[base]
        more = max(size - 1, 0)
        starts = np.arange(max(len(self.piece) - more, 0))
        starts = starts[self.piece[starts] == self.piece[starts + more]]
        polynomial = (sums[starts + size] - sums[starts]) * inverse[starts]
        digests = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in self.languages]
        seeds = np.frombuffer(b"".join(digests), np.uint64) + np.uint64(size)
        return starts, mix(polynomial * base + seeds[self.language[starts]])

    def spelled(self, starts: np.ndarray, size: int) -> list[np.ndarray]:
        """Language and words of each phrase, as columns."""
        return [self.language[starts], *(self.hashes[starts + i] for i in range(size))]


def changes(columns: Iterable[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Whether each row of the columns differs from the one before in ``order``."""
    new = np.ones(len(order), bool)
    new[1:] = False
    for column in columns:
        column = column[order]
        new[1:] |= column[1:] != column[:-1]
    return new


def prefix_polynomial(hashes: np.ndarray, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The sum of all hashes before each word, each times its power of ``base``, and the powers' inverses."""
    powers, inverse = np.ones(len(hashes) + 1, np.uint64), np.ones(len(hashes) + 1, np.uint64)
    np.cumprod(np.full(len(hashes), base), out=powers[1:])
    np.cumprod(np.full(len(hashes), np.uint64(pow(int(base), -1, 1 << 64))), out=inverse[1:])
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return sums, inverse


def read_phrases(path: str, fingerprints: bool = True) -> Phrases:
    rows = read_portion(path)
    texts = rows["text"].combine_chunks()
    words = split_words(texts, stops=STOPS)
    data, _ = text_bytes(texts)
    ends = (data - np.uint8(10)) < 4
    for stop in STOPS:
        ends |= data == stop
    # Both grow from word to word, and their sum stays the same only within a phrase.
    piece = np.append(ends, False).cumsum()[words.starts] + words.owners()
    languages = rows["lang"].combine_chunks().dictionary_encode()
    language = languages.indices.to_numpy()[words.owners()]
    hashes = words.hashes() if fingerprints else None
    prefixes = {base: prefix_polynomial(hashes, base) for base in BASES} if fingerprints else {}
    return Phrases(words, piece, language, languages.dictionary.to_pylist(), hashes, prefixes)


def count_phrases(phrases: Phrases, size: int, portion: int, buckets: int, frequent: np.ndarray | None = None) -> pa.Table:
    """The distinct phrases of one size in a portion with their number and first place, by bucket.

    ``frequent`` are the places of those phrases with one word less that may be part of a
    frequent one, each where the portion has it first.
    """
    starts, prints = phrases.prints(size, BASES[0])
    others = phrases.prints(size, BASES[1])[1]
    if frequent is not None:
        parts, part_prints = phrases.prints(size - 1, BASES[0])
        known = np.isin(part_prints, part_prints[np.searchsorted(parts, frequent)])
        often = np.zeros(len(phrases.piece) + 1, bool)
        often[parts[known]] = True
        kept = often[starts] & often[starts + 1]
        starts, prints, others = starts[kept], prints[kept], others[kept]
    order = np.argsort(prints, kind="stable")
    new, spelled = changes([prints], order), phrases.spelled(starts, size)
    if (changes(spelled, order) & ~new).any():  # different phrases collide
        order = np.lexsort((*spelled, prints))
        new = changes([prints, *spelled], order)
    counts = np.diff(np.append(np.flatnonzero(new), len(order)))
    place = np.argsort(order[new])
    firsts, counts = order[new][place], counts[place]
    bucket = (((others[firsts] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    columns = prints[firsts], others[firsts], counts, starts[firsts]
    columns = {name: v.astype(COLUMNS[name]) for name, v in zip(COLUMNS, columns, strict=True)}
    rows = packed_by("bucket", bucket, **columns)
    for name, value in (("size", size), ("portion", portion)):
        rows = rows.append_column(name, pa.array(np.full(len(rows), value), "int64"))
    return rows


def select_frequent(table: pa.Table) -> pa.Table:
    """The places of the frequent phrases of one size in a bucket, by portion.

    ``counts`` has the number of a phrase at one of its places and 0 at all others.
    """
    columns = unpacked(table, COLUMNS)
    # Any portion may have to look the phrase up, not always the first.
    turn = mix(columns["prints"] ^ mix(columns["portion"].astype(np.uint64)))
    order = np.lexsort((turn, columns["checks"], columns["prints"]))
    starts = np.flatnonzero(changes([columns["prints"], columns["checks"]], order))
    totals = np.add.reduceat(columns["counts"][order].astype(np.int64), starts)
    size = table["size"][0].as_py()
    often = (totals >= LEAST) | (size == 0)
    counts = np.zeros(len(order), np.int64)
    counts[order[starts]] = totals
    found = np.sort(order[np.repeat(often, np.diff(np.append(starts, len(order))))])
    rows = packed_by("portion", columns["portion"][found], place_steps=columns["place_steps"][found], counts=counts[found])
    return rows.append_column("size", pa.array(np.full(len(rows), size), "int64"))


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases that are frequent in their language.

    The empty phrase has the number of all words of the language.
    """
    language = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    folder = work_dir(docs.sparkSession, "phrases")
    portions = write_portions(docs.select(language, "text"), folder)
    n_words = int((docs.agg(F.sum(F.length("text"))).first()[0] or 0) / 6)
    buckets = max(64, 2 * n_words // BUCKET)
    counted = ", ".join(["bucket long", *(f"{name} binary" for name in COLUMNS), "size long", "portion long"])

    def count_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion, path in zip(batch["portion"].to_pylist(), batch["path"].to_pylist(), strict=True):
                phrases = read_phrases(path)
                for size in range(3):
                    yield from count_phrases(phrases, size, portion, buckets).to_batches()

    def keep_frequent(rows: DataFrame, name: str) -> DataFrame:
        found = rows.groupBy("bucket", "size").applyInArrow(
            select_frequent, "portion long, place_steps binary, counts binary, size long"
        )
        found.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    # A phrase can only be frequent if both phrases with one word less in it are.
    levels = [keep_frequent(one_task_each(portions).mapInArrow(count_short, counted), "short")]
    for size in range(3, LONGEST + 1):

        def count_long(portion: int, path: str, rows: pa.Table, size: int = size) -> pa.Table:
            frequent = unpacked(rows, PLACES)["place_steps"]
            return count_phrases(read_phrases(path), size, portion, buckets, frequent)

        shorter = levels[-1].filter(F.col("size") == size - 1)
        levels.append(keep_frequent(answer(portions, shorter, count_long, counted), f"size-{size}"))

    def spell(portion: int, path: str, rows: pa.Table) -> pa.Table:
        phrases = read_phrases(path, fingerprints=False)
        starts, ends = phrases.words.starts, phrases.words.starts + phrases.words.lengths
        found = unpacked(rows, PLACES)
        size = np.repeat(rows["size"].to_numpy(), [len(v) // 8 for v in rows["counts"].to_pylist()])
        chosen = found["counts"] > 0
        data, place, size, counts = phrases.words.data.tobytes(), found["place_steps"][chosen], size[chosen], found["counts"][chosen]
        texts = [
            b" ".join(data[starts[i] : ends[i]] for i in range(at, at + n)).decode()
            for at, n in zip(place.tolist(), size.tolist(), strict=True)
        ]
        languages = pa.array(phrases.languages, "string").take(pa.array(phrases.language[place]))
        return pa.table({"lang": languages, "phrase": pa.array(texts, "string"), "size": size, "n": counts})

    found = reduce(DataFrame.union, levels)
    answer(portions, found, spell, "lang string, phrase string, size long, n long").write.parquet(f"{folder}/frequent")
    return docs.sparkSession.read.parquet(f"{folder}/frequent")


def collocations(docs: DataFrame) -> DataFrame:
    """The phrases of two or three words in ``docs`` (lang, text) that hang together most, by language.

    Words are parted by spaces and tabs; A to Z count as lower case.  A phrase with ``a``
    occurrences that is cut into parts with ``l`` and ``r`` occurrences scores
    1,000,000 a² / (l r), rounded down; its weakest cut counts.  A phrase that stands mostly
    inside a frequent longer one is left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score`` of the first ``REPORTED``
    phrases of each language, by score, then ``a``, then spelling.

    A null language is ``und``; null and empty texts have no phrases, and repeated rows
    count as often as they occur.  No documents give no rows.
    """
    return rank_phrases(frequent_phrases(docs))


def rank_phrases(known: DataFrame) -> DataFrame:
    """The report from ``known``, the frequent phrases of every size."""
    words = F.split("phrase", " ")

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    candidates = known.filter("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)))
    sides = part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    cuts = cuts.select("lang", "phrase", "size", "a", "k", *sides)
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("cast(1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) as decimal(38)) div (cast(l as decimal(19)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "cut.*")

    # The most frequent longer phrase around each shorter one.
    sizes = F.sequence(F.lit(2).cast("long"), F.col("size") - 1)
    inner = candidates.filter("size > 2").withColumn("inner_size", F.explode(sizes))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - F.col("inner_size") + 1)))
    around = inner.groupBy("lang", part(F.col("first"), F.col("inner_size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {WHOLE} * a")

    # First the best of each part of a language, then of all of it: no task sees a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    best = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order)))
    best = best.filter(F.col("rank") <= REPORTED)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = known.filter("size = 0").select("lang", F.col("n").alias("n"))
    ranked = best.filter(F.col("rank") <= REPORTED).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the documents table that hang together most."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
