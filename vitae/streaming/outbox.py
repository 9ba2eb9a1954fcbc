"""Embedding requests as a stream for outside consumers.

The stream follows the records of committed batches, not the folders that hold the
requests: what a failed attempt left behind never reaches a consumer, and a retried batch
reaches it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitae.plans.sync import ProfileStore
from vitae.streaming.sync_stream import stream_id

BATCHES = 1000  #: committed batches handed over at once


def deliver_requests(
    spark: SparkSession,
    store: ProfileStore,
    checkpoint: str,
    deliver: Callable[[DataFrame, str], None],
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts handing the store's embedding requests to ``deliver``, batch by batch.

    ``deliver`` takes the requests and a name for them.  After a failure it gets the same
    requests under the same name again, so it can tell whether it has them already.
    Without a ``processing_time`` the stream ends when all requests are delivered.
    """
    store.outbox.prepare_commits()
    commits = spark.readStream.option("maxFilesPerTrigger", BATCHES).text(store.outbox.commits)

    def hand_over(batch: DataFrame, number: int) -> None:
        folders = [row["value"] for row in batch.collect()]  # at most ``BATCHES`` names
        deliver(store.outbox.read(folders), f"{stream_id(spark, checkpoint)}-{number}")

    writer = commits.writeStream.foreachBatch(hand_over).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
