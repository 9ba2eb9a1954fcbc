"""Mixing the sources of a corpus to target weights.

The mix is counted in blocks of equally many words.  Blocks are given to sources one by
one, always to the source with the highest quotient of its target and twice the blocks it
has plus one (Sainte-Laguë).  Consecutive blocks make up the shards of the mix, so every
shard has a whole number of blocks of each source, in the proportions of the targets.

A source's documents are put in a random order that a seed fixes.  Its blocks are taken
from the start of that order, and from the start again when all are used up.

Everything here is DataFrame operations.  Only tables with one row for each source, or
for each source and shard, pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitae.llm.running_totals import with_running_totals
from vitae.session import work_dir

WEIGHTS = (5, 2, 1)  #: of the first source, the second, the third, the fourth again as the first
BUDGET = 1.5  #: words of the mix for each word of the corpus
REPEATS = 2  #: how often the mix may take a document
BLOCK = 16  #: words
SHARDS = 16
REPEATED = 10_000  #: copies of one row that are made at once
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target``, the words wanted of each source, to ``sources`` (source, source_size).

    Sources share the budget by weight.  None gets more than ``REPEATS`` times its size;
    what it can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", REPEATS * F.col("source_size"))
    everything = Window.partitionBy()
    # In the order in which sources fill up: what is left for each unit of weight once the earlier ones are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (BUDGET * F.sum("source_size").over(everything) - full) / left)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(open_level * F.col("weight"), F.col("most"))).cast("double")
    return sources.select("source", "source_size", target.alias("target"))


def shard_quotas(targets: DataFrame) -> DataFrame:
    """For each source and shard the blocks it has given up to the end of that shard, ``blocks``.

    The seats of a house of any size stay given when the house grows, so the quota of a
    shard is the difference to the shard before.  By the bounds below nearly all seats are
    sure; only about two for each source have to be ranked by quotient.
    """
    everything = Window.partitionBy()
    houses = targets.filter("target > 0").withColumns(
        {"total": F.sum("target").over(everything), "n_sources": F.count("*").over(everything)}
    )
    houses = houses.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))))
    seats = F.round(F.col("total") / BLOCK * (F.col("shard") + 1) / SHARDS)
    houses = houses.withColumn("seats", seats).filter("seats > 0").withColumn(
        "fair", F.col("target") / F.col("total") * F.col("seats")
    )
    # Rounding moves the number of all seats by at most half a seat for each source.
    slack = F.col("n_sources") / (2 * F.col("seats"))
    sure = F.greatest(F.ceil(F.col("fair") * (1 - slack) - 0.5 - 1e-6), F.lit(0))
    most = F.floor(F.col("fair") * (1 + slack) + 0.5 + 1e-6) + 1
    houses = houses.withColumn("sure", sure).withColumn("seat", F.explode(F.sequence(sure + 1, F.greatest(most, sure + 1))))
    best = Window.partitionBy("shard").orderBy(
        F.desc(F.col("target") / (2 * F.col("seat") - 1)), F.col("source").isNull(), "source"
    )
    first = F.col("seat") == F.col("sure") + 1
    open_seats = F.col("seats") - F.sum(F.when(first, F.col("sure")).otherwise(0)).over(Window.partitionBy("shard"))
    ranked = houses.withColumn("won", (F.row_number().over(best) <= open_seats).cast("long"))
    return ranked.groupBy("source", "shard").agg((F.first("sure") + F.sum("won")).alias("blocks"))


def draw_order(seed: int) -> Column:
    """The random number that orders the documents of a source."""
    return F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))


def plan_mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, source, text; other columns are ignored).

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` and
    ``taken`` (words, repeats counted) of each row, ``copies`` with the shard and words of
    each time it is taken, and ``draw``, its random number.  Documents are taken whole: the
    last one of a source if at least half of it is wanted.  Rows without a source count as
    one source, the last.  Null and empty texts have no words and are never taken.  Repeated
    rows are documents like others.  No documents give no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), draw_order(seed).alias("draw"))
    with_running_totals(rows, ["source", "draw"], {"before": "size"}).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("begins"))
    targets = source_targets(sources.select("source", "source_size"))
    quotas = shard_quotas(targets).groupBy(F.col("source").alias("quota_source"))
    quotas = quotas.agg(F.array_sort(F.collect_list(F.struct("blocks", "shard"))).alias("quotas"))
    wanted = sources.join(targets.select(F.col("source").alias("name"), "target"), F.col("source").eqNullSafe(F.col("name")))
    wanted = wanted.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")), "left")
    wanted.select("name", "source_size", "begins", "target", "quotas").write.parquet(f"{folder}/sources")
    wanted = spark.read.parquet(f"{folder}/sources")

    blocks = F.coalesce(F.try_element_at("quotas", F.lit(-1))["blocks"], F.lit(0))
    wanted = wanted.withColumn("words", F.least(blocks * BLOCK, REPEATS * F.col("source_size")))
    placed = rows.join(wanted, rows["source"].eqNullSafe(wanted["name"]))

    def copy(time: Column) -> Column:
        start = F.col("before") - F.col("begins") + time * F.col("source_size")
        words = F.when(2 * (F.col("words") - start) >= F.col("size"), F.col("size")).otherwise(0)
        shard = F.get(F.filter("quotas", lambda q: q["blocks"] * BLOCK > start), 0)["shard"]
        return F.struct(shard.alias("shard"), words.alias("words"))

    times = F.sequence(F.lit(0), F.lit(REPEATS - 1))
    copies = F.filter(F.transform(times, copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return placed.withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", taken.alias("taken"), "copies", "draw"
    )


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: some twice, some once, some never.

    All columns stay as they are.  Of rows that are equal in id, source and text, as many are
    taken as ``plan_mix`` says, but any of them may stand for the others.  Null and empty
    texts are never taken, and no documents give no rows.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "mix-cuts")
    taken = plan_mix(docs, seed).filter("size > 0").groupBy("source", "draw").agg(
        F.count("*").alias("rows"), F.sum(F.size("copies")).alias("copies")
    )
    # In the order of draws, a source takes all documents equally often up to one, and the others once less.
    # Only equal rows around that place may have to share their copies.
    each = F.floor(F.col("copies") / F.col("rows"))
    shared = each * F.col("rows") != F.col("copies")
    cuts = taken.groupBy("source").agg(
        F.max(F.when(~shared, each)).alias("most"),
        F.min(F.when(~shared, each)).alias("least"),
        F.max(F.when(~shared, F.struct(each.alias("n"), "draw")))["draw"].alias("last"),
        F.max(F.when(shared, F.struct("draw", "copies"))).alias("shared"),
    )
    cuts.write.parquet(folder)
    cuts = spark.read.parquet(folder)

    draw = F.xxhash64(F.lit(seed), docs["doc_id"], F.xxhash64(docs["text"]))
    is_shared = F.coalesce(draw == cuts["shared"]["draw"], F.lit(False))
    has_words = F.coalesce(docs["text"].rlike(WORD), F.lit(False))
    joined = docs.join(cuts, docs["source"].eqNullSafe(cuts["source"])).filter(has_words)
    copies = F.when(draw <= cuts["last"], cuts["most"]).otherwise(cuts["least"])
    texts = F.explode(F.array_repeat(docs["text"], copies.cast("int"))).alias("text")
    mixed = joined.filter(~is_shared).select(*[texts if name == "text" else docs[name] for name in docs.columns])
    if cuts.filter("shared is not null").isEmpty():  # as a rule; it saves a second pass over the texts
        return mixed
    # One of the equal rows is repeated for all of them, in blocks since it may be very often.
    rows = joined.filter(is_shared).select(F.struct(*[docs[name] for name in docs.columns]).alias("row"), cuts["shared"].alias("shared"))
    one = rows.groupBy("shared").agg(F.first("row").alias("row")).withColumn("left", F.col("shared.copies"))
    blocks = one.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("left") - 1) / REPEATED))))
    size = F.least(F.col("left") - F.col("block") * REPEATED, F.lit(REPEATED))
    again = blocks.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return mixed.unionByName(again.select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every row of the documents table."""
    plan = plan_mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
