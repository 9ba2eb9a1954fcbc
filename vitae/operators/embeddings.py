"""Embeddings of profiles, and the profiles nearest to a query.

An embedding is a vector of ``DIMENSIONS`` numbers, nearly all of them zero.  Every lexeme
adds its weight at a place that its hash picks, with a sign that the hash picks as well, so
that lexemes which share a place don't look alike.  The weight grows with the logarithm of
the lexeme's count.  Rows of a stored table have their lexemes and counts, so nothing is
analysed again, and words outside English get embeddings like all others.

Weights are whole numbers and sums of them exact: the similarity of two vectors is the same
however the work is dealt.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.functions.text import with_lexemes
from vitae.operators.sync import KEY
from vitae.schema import LEXEME_COUNTS
from vitae.session import work_dir

DIMENSIONS = 1 << 18
SCALE = 100  #: weight of a lexeme that occurs once
DEFAULT_ROWS = 10
DECIMALS = 6
MIN_PARTS = 64
PART_PROFILES = 1 << 15  #: profiles that a task compares with queries at once, about
BLOCK_ANSWERS = 1 << 21  #: answers of a block of queries that such a task may hold, about
QUERY_COST = 100  #: answers that take as much room as a query without any

ENTRIES = T.ArrayType(T.StructType([T.StructField("dim", T.IntegerType()), T.StructField("weight", T.IntegerType())]))


def _entry(lexeme: Column, count: Column) -> Column:
    hashed = F.xxhash64(lexeme)
    weight = F.round(SCALE * (1 + F.log(count))).cast("int")
    dim = F.pmod(hashed, F.lit(DIMENSIONS)).cast("int")
    return F.struct(dim.alias("dim"), F.when(hashed < 0, -weight).otherwise(weight).alias("weight"))


def _merged(entries: str) -> Column:
    """Sorted entries with those of one place added up; few rows have any."""

    def shares(entry: Column, i: Column) -> Column:
        beside = [F.coalesce(F.get(entries, at)["dim"] == entry["dim"], F.lit(False)) for at in (i - 1, i + 1)]
        return beside[0] | beside[1]

    shared = F.filter(entries, shares)

    def total(dim: Column) -> Column:
        weights = F.filter(shared, lambda e: e["dim"] == dim)
        weight = F.aggregate(weights, F.lit(0), lambda done, e: done + e["weight"])
        return F.struct(dim.alias("dim"), weight.alias("weight"))

    sums = F.transform(F.array_distinct(F.transform(shared, lambda e: e["dim"])), total)
    alone = F.filter(entries, lambda e, i: ~shares(e, i))
    return F.when(F.size(shared) == 0, F.col(entries)).otherwise(F.array_sort(F.concat(alone, sums)))


def with_embedding(df: DataFrame, lexemes: str, counts: str) -> DataFrame:
    """Adds ``entries``, the places of the vector that aren't zero in order, and ``norm``, its length.

    No lexemes give no entries and norm 0.
    """
    pairs = F.coalesce(F.array_sort(F.zip_with(lexemes, counts, _entry)), F.array().cast(ENTRIES))
    staged = df.withColumn("_pairs", pairs).withColumn("entries", _merged("_pairs")).drop("_pairs")
    squares = F.aggregate("entries", F.lit(0).cast("long"), lambda total, e: total + e["weight"].cast("long") * e["weight"])
    return staged.withColumn("norm", F.sqrt(squares))


def profile_embeddings(stored: DataFrame) -> DataFrame:
    """``original_id``, ``entries`` and ``norm`` of live rows of a stored table."""
    return with_embedding(stored, "search_text", LEXEME_COUNTS).select(KEY, "entries", "norm")


def _positions(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The members of all lists of a column, and the row that each is from."""
    lists = column.combine_chunks()
    return pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()


def _best_of_part(profiles: pa.Table, queries: pa.Table) -> pa.Table:
    """The first ``rows`` of some profiles for each query, by rounded similarity and then by id.

    Profiles are listed by place, so a query reads only those that hold one of its places.
    """
    profiles = profiles.take(pc.sort_indices(profiles, [(KEY, "ascending")]))
    dims, owners = _positions(profiles["dims"])
    weights, _ = _positions(profiles["weights"])
    wanted, askers = _positions(queries["dims"])
    wanted_weights, _ = _positions(queries["weights"])
    order = np.flatnonzero(np.isin(dims, wanted))
    order = order[np.argsort(dims[order], kind="stable")]
    dims, owners, weights = dims[order], owners[order], weights[order].astype(np.float64)
    first, last = np.searchsorted(dims, wanted, "left"), np.searchsorted(dims, wanted, "right")
    ends = np.searchsorted(askers, np.arange(queries.num_rows + 1))
    norms = profiles["norm"].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for i, (norm, rows) in enumerate(zip(queries["norm"].to_numpy(), queries["rows"].to_numpy(), strict=True)):
        product = np.zeros(len(norms))
        for place in range(ends[i], ends[i + 1]):
            held = slice(first[place], last[place])
            product[owners[held]] += weights[held] * wanted_weights[place]
        near = np.flatnonzero(product > 0)
        similarity = np.floor(product[near] / (norms[near] * norm) * 10**DECIMALS + 0.5)
        near, similarity = near[similarity > 0], similarity[similarity > 0]
        if len(near) > rows:
            least = np.partition(similarity, len(near) - rows)[len(near) - rows]
            above, ties = np.flatnonzero(similarity > least), np.flatnonzero(similarity == least)
            best = np.concatenate((above, ties[: rows - len(above)]))
            near, similarity = near[best], similarity[best]
        found.append((np.full(len(near), i), near, similarity / 10**DECIMALS))
    asked, near, similarity = (np.concatenate([f[side] for f in found]) for side in range(3))
    return pa.table(
        {
            "query_key": queries["query_key"].take(pa.array(asked)),
            "rows": queries["rows"].take(pa.array(asked)),
            KEY: profiles[KEY].take(pa.array(near)),
            "similarity": similarity,
        }
    )


def nearest_profiles(embeddings: DataFrame, requests: DataFrame) -> DataFrame:
    """The profiles nearest to each of ``requests`` (request_id, query, max_rows).

    Similarity is the cosine between the embeddings, rounded; only positive ones count.
    ``max_rows`` limits a request's profiles, a null one to ``DEFAULT_ROWS``.  Equal queries
    are answered once.  Returns ``request_id``, ``rank``, ``original_id`` and ``similarity``.

    Profiles are dealt into parts, and every part meets all queries at once and keeps no
    more of its profiles for a query than that may need.  So vectors are shuffled once, not
    for each query that comes near to them.
    """
    spark, folder = embeddings.sparkSession, work_dir(embeddings.sparkSession, "nearest")
    limits = F.coalesce("max_rows", F.lit(DEFAULT_ROWS))
    asked = requests.filter(F.col("query").isNotNull() & (limits > 0)).select("request_id", "query", limits.alias("rows"))
    asked = with_embedding(with_lexemes(asked, F.col("query"), "lexemes", "counts"), "lexemes", "counts")
    asked = asked.withColumn("query_key", F.xxhash64("lexemes", "counts"))
    asked.select("request_id", "query_key", "rows", "entries", "norm").write.parquet(f"{folder}/requests")
    asked = spark.read.parquet(f"{folder}/requests").filter("norm > 0")
    queries = asked.groupBy("query_key").agg(
        F.max("rows").alias("rows"), F.first("entries").alias("entries"), F.first("norm").alias("norm")
    )

    parts = max(MIN_PARTS, embeddings.count() // PART_PROFILES)
    answers = queries.agg(F.sum(F.least("rows", F.lit(PART_PROFILES)) + QUERY_COST)).first()[0] or 0
    blocks = 1 + answers // BLOCK_ANSWERS

    # Profiles without lexemes stay: they are near nothing, and a condition on the norm would make
    # Spark work out the vector again for each of its places.
    def dealt(vectors: DataFrame, part: Column, block: Column, *columns: str) -> DataFrame:
        places = [F.col("entries.dim").alias("dims"), F.col("entries.weight").alias("weights")]
        return vectors.select(*columns, *places, "norm", part.alias("part"), block.alias("block"))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    profiles = dealt(embeddings, one_of(parts, KEY), every(blocks), KEY).groupBy("part", "block")
    wanted = dealt(queries, every(parts), one_of(blocks, "query_key"), "query_key", "rows").groupBy("part", "block")
    schema = f"query_key long, rows int, {KEY} string, similarity double"
    found = profiles.cogroup(wanted).applyInArrow(_best_of_part, schema)
    best = Window.partitionBy("query_key").orderBy(F.desc("similarity"), KEY)
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= F.col("rows")).drop("rows")
    answers = asked.select("request_id", "query_key", "rows").join(found, "query_key")
    return answers.filter(F.col("rank") <= F.col("rows")).select(
        F.col("request_id").cast("bigint"), F.col("rank").cast("int"), KEY, "similarity"
    )
