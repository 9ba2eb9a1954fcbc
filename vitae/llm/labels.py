"""Which documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept for testing: a third of all, by a checksum of the id.

    A null id is not held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, name: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents that aren't held out.

    ``name`` is the column of ``labels`` to learn.  The sample is a fixed random one: those
    ids whose hash is smallest.  Documents with conflicting labels take the larger one.
    Of rows with the same id, the first in the order of texts stands for all.
    """
    known = labels.select("doc_id", F.col(name).cast("int").alias("label"))
    known = known.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~is_held_out("doc_id"))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` pairs of numbers, so they can travel to the documents.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("doc_id", "text", "label")


def document_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``text`` of at most ``rows`` documents that aren't held out, whatever their label.

    The sample is a fixed random one: the documents whose hash is below a limit.  Rows that
    are equal in id and text count as one document.
    """
    drawn = docs.select("doc_id", "text").filter(~is_held_out("doc_id"))
    drawn = drawn.withColumn("draw", F.xxhash64("doc_id", "text"))
    n = drawn.agg(F.approx_count_distinct("draw", 0.01)).first()[0]
    if n > 0.9 * rows:  # a tenth below the bound, so that neither chance nor the estimate passes it
        drawn = drawn.filter(F.col("draw") < int((0.9 * rows / n - 0.5) * 2**64))
    return drawn.dropDuplicates(["draw"]).drop("draw")
