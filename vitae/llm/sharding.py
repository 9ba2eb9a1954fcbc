"""Contiguous shards of nearly equal bytes.

Documents keep the order of their ids.  Each one's place in the corpus, counted in bytes,
is the running total of all sizes before it; the corpus is then cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae.llm.running_totals import with_running_totals
from vitae.session import work_dir


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Puts every row of ``docs`` (doc_id, text; other columns are ignored) into a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law``, ``shard`` from 0 to ``shards`` - 1, ``slot`` (the row's place in its shard,
    from 0 without gaps) and ``grown_shard``.  The law is ``bytes``: a shard's size
    differs from an equal share by no more than one document.  It doesn't fix where
    documents go when a shard is added, so ``grown_shard`` is null.  Null texts count as
    empty.  Null ids come first; rows with equal ids are ordered by their text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit(1).alias("one"),
    )
    folder = work_dir(docs.sparkSession, "shards")
    placed = with_running_totals(rows, ["doc_id", "text_crc32"], {"bytes_before": "size", "rows_before": "one"})
    placed.write.parquet(folder)
    placed = docs.sparkSession.read.parquet(folder)

    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("bytes_before") * 2 + F.col("size")
    shard = F.least(F.floor(middle.cast("decimal(38,0)") * shards / (2 * total)), F.lit(shards - 1)).cast("int")
    placed = placed.withColumn("shard", shard)
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of the documents table."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
