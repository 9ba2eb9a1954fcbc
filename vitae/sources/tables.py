"""Reading the engine's input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae import schema
from vitae.functions.json import document_kind, parse_document
from vitae.session import READ_PARTITIONS, configure

SCHEMAS = {
    "profile_source": schema.SOURCE,
    "profile_changes": schema.CHANGES,
    "bulk_changes": schema.CHANGES,
    "profile_files": schema.PROFILE_FILES,
    "relabel_requests": schema.RELABEL_REQUESTS,
    "search_requests": schema.SEARCH_REQUESTS,
    "backup_catalog": schema.SNAPSHOT_CATALOG,
}


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` read with its fixed schema, never an inferred one.

    ``partitions`` (by default the session's ``vitae.read.partitions``, if set)
    redistributes the rows.  Parsing documents costs far more than moving their
    text, so this helps where a table is one small file that Spark can't split.
    """
    configure(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    partitions = partitions or int(spark.conf.get(READ_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def scan_profiles(src: DataFrame) -> DataFrame:
    """Source rows with ``doc_type``: the JSON kind of the document, NULL when
    it is NULL or not exactly one JSON value."""
    doc = parse_document(F.col("profile"))
    return src.select("id", "profile", "label", document_kind(F.col("profile"), doc).alias("doc_type"))
