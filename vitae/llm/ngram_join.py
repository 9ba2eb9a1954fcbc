"""Joins documents whose sets of word n-grams have a Jaccard similarity of at least 3/4.

Sets are cut into parts by the hashes of their n-grams.  Where two sets are similar, at least
one part of the one is as similar to the same part of the other: if all parts differed by
more, so would the sets.  All n-grams have one global order, rare ones first, those that many
texts share last, and two similar parts must share one of their first n-grams.  In a large
corpus most texts that share an n-gram have little else in common, so each part also has a
sketch, which tells how much two parts differ at least.  Sets are put into a family when
two of their parts share a first n-gram and may be similar by their sketches.

The sets of a family are joined exactly with a prefix tree: sets that begin alike share a
path, what a path has in common with the others is counted once for all sets below, and a
branch is left when the n-grams that remain can't make up for those that are missing.

Equal sets are one set from the start, and a family reports who is connected, not all
pairs.  Families too large for one task are split into portions, and each portion meets
each other one, so their cost grows with the square of their size, spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.hashing import STEP, distinct, mix, shingle_sets, small_batches
from vitae.operators.graph import connected_components
from vitae.session import work_dir

COMMON = 1_000_000  #: n-grams that are known to be common; they order the others' places, not the result
CHUNK = 2_000_000  #: n-grams that a task holds at once
BUCKET = 400_000  #: n-grams in a bucket or a portion, about
MANY = 32  #: sets with the same n-gram that are still paired with each other
CROWD = 1_000  #: comparisons for each set, on average, among more sets than that
#: Sets of fewer n-grams than the first number are one part, then 4, then 16, and so on: 32 to 128 n-grams each.
LEVELS = 128 * 4 ** np.arange(16)
#: What is known of a part: its set, a sketch of 128 bits, its n-grams, and the level at which the set was cut.
PART = np.dtype([("set", "<i8"), ("low", "<u8"), ("high", "<u8"), ("size", "<u2"), ("level", "u1")])
MATRIX = 1 << 26  #: bytes of the table that tells which probe has which n-gram


def set_hash(ngrams: np.ndarray) -> int:
    """A hash of a whole set."""
    total = np.array([len(ngrams)], np.uint64) * STEP ^ mix(ngrams).sum(dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def first_ngrams(n):
    """How many n-grams of a set of ``n`` can hold the first one that it shares with a similar set."""
    return n - (3 * n + 3) // 4 + 1


def needed_overlap(a, b):
    """The n-grams that sets of ``a`` and ``b`` members must share to be similar."""
    return (3 * (a + b) + 6) // 7


def chunks(batches: Iterable[pa.RecordBatch], size: int = CHUNK) -> Iterator[list[np.ndarray]]:
    """The n-gram sets of the texts in portions of about ``size`` n-grams."""
    held, n = [], 0
    for batch in small_batches(batches, "text"):
        for ngrams in shingle_sets(batch["text"]):
            held.append(ngrams)
            n += len(ngrams)
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def common_ngrams(docs: DataFrame) -> np.ndarray:
    """The n-grams that most documents share, the most common last, at most ``COMMON``.

    Each task reports the n-grams that it meets in three or more different sets.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in chunks(batches):
            different = {set_hash(s): s for s in sets}.values()
            ngrams, counts = np.unique_counts(np.concatenate([*different, np.empty(0, np.uint64)]))
            often = counts >= 3
            yield pa.RecordBatch.from_pydict({"ngram": ngrams[often].astype(np.int64), "n": counts[often]})

    counts = docs.select("text").mapInArrow(run, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "ngram").limit(COMMON).select("ngram").toArrow()["ngram"]
    return top.to_numpy().astype(np.uint64)[::-1].copy()


def in_order(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The common n-grams in ascending order, and the place of each in the global one."""
    places = np.argsort(common)
    return common[places], places


def first_of_parts(sets: dict[int, np.ndarray], known: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first n-grams of each part of the sets, and the ``PART`` that each belongs to.

    Rare n-grams come by their value, then those of ``in_order``.  Similar sets can be cut at
    different levels; a set that may have larger ones at the next level is cut at both.
    Each n-gram of a part flips one bit of its sketch, so two sketches differ in at most as
    many bits as the parts in n-grams.
    """
    names, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
    level, next_level = (np.searchsorted(LEVELS, n, side="right") for n in (sizes, 4 * sizes // 3))
    twice = np.flatnonzero(next_level > level)
    level = np.concatenate((level, next_level[twice]))
    names, sizes = (np.concatenate((x, x[twice])) for x in (names, sizes))
    ngrams = list(sets.values())
    ngrams = np.concatenate([*ngrams, *(ngrams[i] for i in twice.tolist())])

    parts = 4**level
    part = (ngrams & np.repeat(parts - 1, sizes).astype(np.uint64)).astype(np.int64)
    part += np.repeat(np.cumsum(parts) - parts, sizes)
    place = np.zeros(len(ngrams), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
        place = np.where(known[at] == ngrams, places[at] + 1, 0)
    order = np.argsort(part * (len(known) + 1) + place, kind="stable")
    owner = np.repeat(np.arange(len(sizes)), sizes)[order]
    ngrams, part = ngrams[order], part[order]

    starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    members = np.diff(np.append(starts, len(part)))
    found = np.empty(len(starts), PART)
    found["set"], found["level"], found["size"] = names[owner[starts]], level[owner[starts]], members
    bit = np.uint64(1) << (ngrams >> np.uint64(26) & np.uint64(63))
    is_high = (ngrams >> np.uint64(25) & np.uint64(1)).astype(bool)
    found["low"] = np.bitwise_xor.reduceat(np.where(is_high, np.uint64(0), bit), starts)
    found["high"] = np.bitwise_xor.reduceat(np.where(is_high, bit, np.uint64(0)), starts)
    first = first_ngrams(members)
    taken = np.arange(len(part)) - np.repeat(starts, members) < np.repeat(first, members)
    return ngrams[taken], np.repeat(found, first)


def by_bucket(ngrams: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Parallel arrays as one row for each bucket of n-grams, as bytes."""
    bucket = ((ngrams >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    filled, starts = np.unique(bucket[order], return_index=True)
    packed = {"bucket": pa.array(filled.astype(np.int64), "int64")}
    for name, values in {"ngrams": ngrams, **columns}.items():
        packed[name] = pa.array([part.tobytes() for part in np.split(values[order], starts[1:])], "binary")
    return pa.RecordBatch.from_pydict(packed)


def with_frequent_first(docs: DataFrame, common: np.ndarray, buckets: int) -> np.ndarray:
    """``common`` after the other n-grams that are among the first ones of more than ``MANY`` parts.

    An n-gram can be too rare for any task to meet it often and still be in many texts of a
    large corpus.  Among the first ones it would tie texts together that have nothing else in
    common, more of them the larger the corpus is.
    """
    order = docs.sparkSession.sparkContext.broadcast(in_order(common))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in chunks(batches, CHUNK // 4):
            different = {set_hash(s): s for s in sets if len(s)}
            if different:
                yield by_bucket(first_of_parts(different, *order.value)[0], buckets)

    def count(table: pa.Table) -> pa.Table:
        ngrams, n = np.unique_counts(np.frombuffer(b"".join(table["ngrams"].to_pylist()), np.int64))
        return pa.table({"ngram": ngrams[n > MANY], "n": n[n > MANY]})

    dealt = docs.select("text").mapInArrow(deal, "bucket long, ngrams binary")
    counts = dealt.groupBy("bucket").applyInArrow(count, "ngram long, n long")
    top = counts.orderBy(F.desc("n"), "ngram").limit(COMMON).select("ngram").toArrow()["ngram"]
    found = top.to_numpy().astype(np.uint64)[::-1]
    return np.concatenate([found[~np.isin(found, common)], common])


def may_be_similar(low: np.ndarray, high: np.ndarray, size: np.ndarray, a, b) -> np.ndarray:
    """Whether the sketches of the parts at ``a`` and ``b`` leave it open that these are similar."""
    differ = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(high[a] ^ high[b])
    return differ <= size[a] + size[b] - 2 * needed_overlap(size[a], size[b])


def tie(low: np.ndarray, high: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each part the position of the first one that a chain of possibly similar ones leads to.

    Once there were ``CROWD`` comparisons for each part, all that are left are tied together.
    """
    root, spent = np.arange(len(size)), 0
    left = root.copy()
    while len(left):
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            part = waiting.pop()
            spent += len(left)
            if spent > CROWD * len(size):
                root[left] = start
                return root
            close = may_be_similar(low, high, size, part, left)
            found, left = left[close], left[~close]
            root[found] = start
            # What looks the same as this part would find the same ones again.
            differs = (low[found] != low[part]) | (high[found] != high[part]) | (size[found] != size[part])
            waiting.extend(found[differs].tolist())
    return root


def shared_first_ngrams(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """Which sets have parts that may be similar.

    Returns pairs ``a`` and ``b`` with ``shared``, 1 where two parts share one of their first
    n-grams and may be similar by their sketches; a pair may have several rows.  Where more than
    ``MANY`` sets share an n-gram, each is only paired with the first one that ``tie`` connects it
    with, itself if there is no other, and ``shared`` is 0.
    """
    order = docs.sparkSession.sparkContext.broadcast(in_order(common))  # 16 bytes for each, at most 2 * COMMON

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in chunks(batches, CHUNK // 4):
            different = {set_hash(s): s for s in sets if len(s)}
            if different:
                ngrams, parts = first_of_parts(different, *order.value)
                yield by_bucket(ngrams, buckets, parts=parts)

    def meet(table: pa.Table) -> pa.Table:
        ngrams = np.frombuffer(b"".join(table["ngrams"].to_pylist()), np.int64)
        parts = np.frombuffer(b"".join(table["parts"].to_pylist()), PART)
        order = np.lexsort((parts["set"], parts["level"], ngrams))
        ngrams, parts = ngrams[order], parts[order]
        sets, low, high, size, level = (np.ascontiguousarray(parts[name]) for name in PART.names)
        first, once = np.ones(len(ngrams), bool), np.ones(len(ngrams), bool)
        first[1:] = (ngrams[1:] != ngrams[:-1]) | (level[1:] != level[:-1])
        once[1:] = first[1:] | (sets[1:] != sets[:-1])
        sets, low, high, size, first = (x[once] for x in (sets, low, high, size.astype(np.int64), first))
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(sets)))
        place = np.arange(len(sets)) - np.repeat(starts, sizes)
        many = np.repeat(sizes > MANY, sizes)
        pairs = [(sets[:0], sets[:0], 0)]
        for start, n in zip(starts[sizes > MANY].tolist(), sizes[sizes > MANY].tolist(), strict=True):
            group = slice(start, start + n)
            pairs.append((sets[group][tie(low[group], high[group], size[group])], sets[group], 0))
        for step in range(1, min(MANY, int(sizes.max(initial=1)))):
            later = np.flatnonzero(~many & (place >= step))
            later = later[may_be_similar(low, high, size, later - step, later)]
            pairs.append((sets[later - step], sets[later], 1))
        a, b = (np.concatenate([p[side] for p in pairs]) for side in (0, 1))
        shared = np.repeat([p[2] for p in pairs], [len(p[0]) for p in pairs])
        return pa.table({"a": a, "b": b, "shared": pa.array(shared, "int64")})

    dealt = docs.select("text").mapInArrow(deal, "bucket long, ngrams binary, parts binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "a long, b long, shared long")


def families(pairs: DataFrame) -> DataFrame:
    """``set`` and ``family`` of all sets that have to be compared with another one."""
    roots = connected_components(pairs.select("a", "b"))
    roots = roots.select(F.col("node").alias("set"), F.col("root").alias("family"))
    return roots.union(roots.select(F.col("family").alias("set"), "family").distinct())


def tree_join(probes: list[np.ndarray], leaves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of similar sets, one of ``probes`` and one of ``leaves``.

    The leaves in lexicographic order are those of their prefix tree from left to right,
    and neighbours part where their common path ends.  For each depth where paths part,
    the overlap of the path with all probes at once is kept.
    """
    known = distinct(np.concatenate(probes))
    width = max(1, MATRIX // (len(known) + 1))
    order = sorted(range(len(leaves)), key=lambda i: leaves[i].astype(">u8").tobytes())
    parts = [0]  # where each leaf parts from the one before
    for i, j in zip(order, order[1:], strict=False):
        n = min(len(leaves[i]), len(leaves[j]))
        differ = leaves[i][:n] != leaves[j][:n]
        parts.append(int(differ.argmax()) if differ.any() else n)
    found = []
    for at in range(0, len(probes), width):
        some = probes[at : at + width]
        member = np.zeros((len(known) + 1, len(some)), np.uint8)
        for column, probe in enumerate(some):
            member[np.searchsorted(known, probe), column] = 1
        sizes = np.array([len(p) for p in some])
        path = [(0, np.zeros(len(some), np.int64))]
        for place, i in enumerate(order):
            leaf = leaves[i]
            rows = np.minimum(np.searchsorted(known, leaf), len(known) - 1)
            rows = np.where(known[rows] == leaf, rows, len(known))
            needed = needed_overlap(sizes, len(leaf))
            # Go up to where this leaf parts from the last one, then down to where the next one parts from it.
            while path[-1][0] > parts[place]:
                path.pop()
            stops = [parts[place], *parts[place + 1 : place + 2]]
            for stop in stops:
                depth, overlap = path[-1]
                if stop > depth:
                    path.append((stop, overlap + member[rows[depth:stop]].sum(axis=0, dtype=np.int64)))
            depth, overlap = path[-1]
            if (overlap + len(leaf) - depth >= needed).any():
                overlap = overlap + member[rows[depth:]].sum(axis=0, dtype=np.int64)
                hits = np.flatnonzero(overlap >= needed)
                found.append((hits + at, np.full(len(hits), i)))
    return tuple(np.concatenate([f[side] for f in found] or [np.empty(0, np.int64)]) for side in (0, 1))


def connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the pairs connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def family_links(members: DataFrame, docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs of sets, ``a`` and ``b``, that connect the similar ones of each family."""
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "families")
    members = members.join(sizes, "set")
    portions = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BUCKET).alias("portions"))
    members = members.join(portions, "family").select("set", "family", "portions", F.col("first_row").alias("row"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    tasks = max(64, (members.join(sizes, "set").agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["set", "family", "portions"]
        for batch in small_batches(batches, "text"):
            ngrams = [s.tobytes() for s in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(ngrams, "binary")], [*names, "ngrams"])

    # The same join at every size: the number of members grows with the corpus.
    texts = docs.select(row_key(), "text").join(members.hint("merge"), "row").select("set", "family", "portions", "text")
    sets = texts.mapInArrow(run, "set long, family long, portions long, ngrams binary")

    # Small families share tasks.  In a large one, a portion meets itself and each other one in a task of their own.
    own = F.pmod(F.xxhash64("set"), F.col("portions"))
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("portions") - 1),
        lambda other: F.struct(
            F.when(F.col("portions") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
            .otherwise(F.xxhash64("family", F.least(own, other), F.greatest(own, other)))
            .alias("task"),
            (own <= other).alias("probes"),
            (own >= other).alias("is_leaf"),
        ),
    )
    dealt = sets.withColumn("meeting", F.explode(meetings)).select("set", "family", "ngrams", "meeting.*")

    def join(table: pa.Table) -> pa.Table:
        names, of = table["set"].to_numpy(), table["family"].to_numpy()
        # Equal rows of the documents table bring the same set more than once.
        _, once = np.unique(np.stack((of, names)), axis=1, return_index=True)
        probes, is_leaf = (table[c].to_numpy() for c in ("probes", "is_leaf"))
        ngrams, links = table["ngrams"], [(np.empty(0, np.int64),) * 2]
        for family in np.split(once, np.flatnonzero(np.diff(of[once])) + 1):
            sets = {i: np.frombuffer(ngrams[i].as_py(), np.uint64) for i in family.tolist()}
            p, q = family[probes[family]], family[is_leaf[family]]
            if len(p) and len(q):
                a, b = tree_join([sets[i] for i in p.tolist()], [sets[i] for i in q.tolist()])
                place = {i: k for k, i in enumerate(family.tolist())}
                at = np.array([place[i] for i in p.tolist()])[a], np.array([place[i] for i in q.tolist()])[b]
                root = connect(len(family), *at)
                links.append((names[family], names[family[root]]))
        a, b = (np.concatenate([link[side] for link in links]) for side in (0, 1))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    dealt.groupBy("task").applyInArrow(join, "a long, b long").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def row_key() -> Column:
    """What finds a row again, its id and the checksum of its text; rows without an id come last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")).alias("row")


def grouped_documents(docs: DataFrame) -> DataFrame:
    """``row``, ``n_shingles`` and ``first_row``, the first row of its component, of every document.

    Documents without shingles have no ``first_row``.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "ngram-join")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = list(shingle_sets(batch["text"]))
            hashes = pa.array([set_hash(s) if len(s) else None for s in sets], "int64")
            sizes = pa.array([len(s) for s in sets], "int64")
            yield pa.RecordBatch.from_arrays([batch["row"], sizes, hashes], ["row", "n_shingles", "set"])

    schema = "row struct<unnamed: boolean, doc_id: long, text: long>, n_shingles long, set long"
    docs.select(row_key(), "text").mapInArrow(describe, schema).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    sizes = described.filter("set is not null").groupBy("set").agg(
        F.min("row").alias("first_row"), F.first("n_shingles").alias("n_shingles")
    )
    sizes.write.parquet(f"{folder}/sets")
    sizes = spark.read.parquet(f"{folder}/sets")

    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(256, total // 4 // BUCKET)
    common = with_frequent_first(docs, common_ngrams(docs), buckets)
    pairs = shared_first_ngrams(docs, common, buckets)
    roots = connected_components(family_links(families(pairs), docs, sizes))

    grouped = sizes.join(roots.withColumnRenamed("node", "set"), "set", "left")
    grouped = grouped.select("set", "first_row", F.coalesce("root", "set").alias("root"))
    first = grouped.groupBy("root").agg(F.min("first_row").alias("first_row"))
    components = grouped.select("set", "root").join(first, "root").select("set", "first_row")
    return described.join(components, "set", "left").select("row", "n_shingles", "first_row")


def link_documents(docs: DataFrame) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents link when the Jaccard similarity of their sets of five-word shingles is
    at least 3/4; A to Z count as lower case.  Returns ``doc_id``, ``n_shingles`` (the
    size of the set) and ``component_id``, the smallest doc_id that links lead to, the
    document's own included.  Null and empty texts have no shingles and link with nothing.
    Repeated rows are linked with each other.  No documents give no rows.
    """
    doc_id = F.col("row.doc_id")
    return grouped_documents(docs).select(
        doc_id.alias("doc_id"), "n_shingles", F.coalesce("first_row.doc_id", doc_id).alias("component_id")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component of ``docs``, the first by id, all columns unchanged.

    Of rows that are equal in id and text, any one stands for all.  Documents without words
    are in no component and stay.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-copies")
    rows = grouped_documents(docs).filter("first_row is not null")
    rows = rows.groupBy(F.col("row").alias("found"), F.expr("row = first_row").alias("is_first")).count()
    rows.filter("not is_first or count > 1").write.parquet(folder)
    # The same join at every size: the number of copies grows with the corpus.
    rows = spark.read.parquet(folder).hint("merge")
    kept = docs.join(rows, row_key() == rows["found"], "left_anti")
    repeated = rows.filter("is_first")
    if repeated.isEmpty():  # as a rule; it saves a second pass over the texts
        return kept
    again = docs.join(repeated, row_key() == repeated["found"], "left_semi")
    return kept.unionByName(again.dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every row of the documents table."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"))
