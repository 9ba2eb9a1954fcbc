"""The embedding work queue fed by row writes.

Every written row queues one ``pending`` job; each job gets one log line
and one request message for outside workers.  Job ids hash the profile id, the
kind of write and its number or run, so a retry produces the same ids and appends
nothing new, and writes of different kinds never share an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANNEL = "vectorization_request"


# What wrote a row, where it wasn't a change of the change log.
RELABEL, FILE, BACKFILL, RESTORE, IMPORT = "relabel", "file", "backfill", "restore", "import"
CHANGE = "change"


def job_id(profile_id, seq, kind: str | None = None, run: str | None = None):
    """A stable job id for one write: a change by its position, others by their kind and number or run."""
    number = seq.cast("string") if run is None else F.lit(run)
    return F.sha2(F.concat_ws("|", profile_id, F.lit(kind), number), 256)


def enqueue_vectorization(written: DataFrame, kind: str | None = None, run: str | None = None) -> DataFrame:
    """One pending job per written row (``original_id``, ``seq``, ``ts``).

    ``kind`` names writes that aren't changes of the change log; ``run`` names
    one run of a bulk write, whose rows have no number of their own.
    """
    return written.select(
        job_id(F.col("original_id"), F.col("seq"), kind, run).alias("id"),
        F.lit(kind or CHANGE).alias("writer"),
        F.col("original_id").alias("profile_id"),
        F.col("seq").cast("bigint").alias("seq"),
        F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )


def vectorization_log(queue: DataFrame) -> DataFrame:
    """One log line per queued job."""
    return queue.select(
        F.col("id").alias("job_id"),
        "profile_id",
        "seq",
        F.concat(F.lit("Vectorization job queued for profile: "), F.col("profile_id")).alias("message"),
        "created_at",
    )


def vectorization_requests(queue: DataFrame) -> DataFrame:
    """One request message per queued job on the vectorization channel."""
    payload = F.to_json(
        F.struct(F.col("profile_id").alias("profile_id"), F.col("id").alias("job_id"), F.lit("vectorize").alias("action"))
    )
    return queue.select(F.lit(CHANNEL).alias("channel"), payload.alias("payload"), "profile_id", "seq")


def new_jobs(queue: DataFrame, existing: DataFrame) -> DataFrame:
    """Jobs not yet in ``existing``, so appending them twice changes nothing."""
    return queue.join(existing.select("id"), "id", "left_anti")
