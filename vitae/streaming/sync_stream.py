"""Structured Streaming sync: the change log in, a new table version per batch.

Starting this query replaces installing a per-row trigger.  Each micro-batch
is applied with the batch semantics of ``run_change_batch``: changes at or
below the position already applied to their key are ignored, deletes leave
hidden tombstones, and side outputs are written under the batch id, so a
restarted query neither loses nor doubles any effect.  A batch is named by its
stream and its number: batch numbers start again with every new checkpoint, so
a log replayed from a new one, or a second log, is applied like any other.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitae import schema
from vitae.plans.follow import Follower
from vitae.plans.sync import ProfileStore, run_change_batch
from vitae.session import configure


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log under ``path`` (Parquet files) as a stream, fixed schema."""
    configure(spark)
    reader = spark.readStream.schema(schema.CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint, the same after every restart."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def sync_change_stream(
    spark: SparkSession,
    changes_path: str,
    store: ProfileStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    followers: Sequence[Follower] = (),
) -> StreamingQuery:
    """Starts the sync of ``store`` from the change files under ``changes_path``.

    ``followers`` are tables derived from the flat table, refreshed after every batch.
    """
    stream = read_change_stream(spark, changes_path, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        run_change_batch(store, batch, batch_id=f"{stream_id(spark, checkpoint)}-{batch_id}")
        for follower in followers:
            follower.refresh()

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
