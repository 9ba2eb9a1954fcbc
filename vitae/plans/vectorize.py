"""The worker's side of the embedding queue: pending jobs become stored embeddings.

The queue itself is only appended to.  Finished jobs are listed in a table of their own, and
``job_status`` shows both together.  All pending jobs of a profile are served by one
embedding of its current row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae.operators import sync as sy
from vitae.operators.embeddings import ENTRIES, profile_embeddings
from vitae.plans.sync import ProfileStore, run_name
from vitae.session import checkpoint_dir
from vitae.sources.store import BatchTable, BucketedTable

PENDING, DONE, GONE = "pending", "done", "gone"

EMBEDDINGS = T.StructType(
    [
        T.StructField(sy.KEY, T.StringType()),
        T.StructField("entries", ENTRIES),
        T.StructField("norm", T.DoubleType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)
FINISHED = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def embedding_table(store: ProfileStore) -> BucketedTable:
    return BucketedTable(store.spark, f"{store.root}/embeddings", EMBEDDINGS, sy.KEY, store.flat.buckets)


def finished_jobs(store: ProfileStore) -> BatchTable:
    return BatchTable(store.spark, f"{store.root}/finished_jobs", FINISHED)


def job_status(store: ProfileStore) -> DataFrame:
    """The queue with each job's current status: pending, done, or gone with its profile."""
    finished = finished_jobs(store).read().withColumnRenamed("job_id", "id")
    jobs = store.queue.read().join(finished, "id", "left")
    return jobs.withColumns(
        {"status": F.coalesce("outcome", "status"), "updated_at": F.coalesce("finished_at", "updated_at")}
    ).drop("outcome", "finished_at")


def run_vectorization(store: ProfileStore, now: dt.datetime, run: str | None = None) -> int:
    """Computes the embeddings that pending jobs ask for, and marks the jobs done.

    A job whose profile has been deleted is marked gone, and the profile's embedding goes
    too.  Only the parts of the tables that hold such profiles are read and rewritten.
    Returns the number of jobs finished; with no job pending nothing is written.  A retry
    after a failure repeats at most the embeddings, which come out the same.
    """
    checkpoint_dir(store.spark)
    pending = job_status(store).filter(F.col("status") == PENDING).select("id", F.col("profile_id").alias(sy.KEY))
    pending = pending.checkpoint(eager=True)
    table, stored = embedding_table(store), store.flat
    touched = sorted(r[0] for r in pending.select(table.bucket_of(F.col(sy.KEY))).distinct().collect())
    if not touched:
        return 0
    wanted = pending.select(sy.KEY).distinct()
    live = stored.read(buckets=touched).filter(~F.col("_deleted")).join(wanted, sy.KEY, "left_semi")
    fresh = profile_embeddings(live).withColumn("computed_at", F.lit(now).cast("timestamp")).checkpoint(eager=True)
    kept = table.read(buckets=touched).join(wanted, sy.KEY, "left_anti")
    table.write(kept.unionByName(fresh), buckets=touched)
    outcome = F.when(F.col("found"), DONE).otherwise(GONE)
    finished = pending.join(fresh.select(sy.KEY, F.lit(True).alias("found")), sy.KEY, "left").select(
        F.col("id").alias("job_id"), outcome.alias("outcome"), F.lit(now).cast("timestamp").alias("finished_at")
    )
    finished_jobs(store).write(finished, run_name(run))
    return pending.count()
