"""Landing files through the source rows into the flat table.

Files that were taken before are left out, and a file counts as taken only
after its profiles are in the flat table, so a retry repeats the work with the
same result and a second load of the same files changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae import schema
from vitae.operators import queue as qu
from vitae.operators import sync as sy
from vitae.operators.flatten import with_search_text
from vitae.plans.sync import ProfileStore
from vitae.session import checkpoint_dir
from vitae.sources.profile_files import as_changes, load_profile_files
from vitae.streaming.file_stream import FileLoadTables


def ingest_files(store: ProfileStore, tables: FileLoadTables, files: DataFrame, batch_id: str, now: dt.datetime) -> None:
    """Writes the profiles of new files to the store's flat table.

    The newest file decides where several hold one profile (then the greater
    path, then the later element).  Its row replaces the whole flat row; the
    row keeps its change position and creation time.  Documents that fail go to
    the quarantine, and every written row queues one embedding job.
    """
    checkpoint_dir(store.spark)
    taken = tables.rows.read().select("path").unionByName(tables.rejected.read().select("path")).distinct()
    fresh = files.join(taken, "path", "left_anti").checkpoint(eager=True)
    # A name may come again with other files, so the files are part of the batch's name.
    names = fresh.agg(F.hex(F.bit_xor(F.xxhash64("path")))).first()[0]
    batch_id = f"{batch_id}-{names}"
    classified = sy.classify_changes(as_changes(load_profile_files(fresh))).checkpoint(eager=True)
    latest = with_search_text(sy.latest_synced(classified)).checkpoint(eager=True)
    touched = sorted(r[0] for r in latest.select(store.flat.bucket_of(F.col(sy.KEY))).distinct().collect())
    if touched:
        base = store.flat.latest()
        stored = store.flat.read(base, buckets=touched)
        old = stored.select(sy.KEY, F.col("created_at").alias("_created"), "_seq")
        new = (
            latest.join(old, sy.KEY, "left")
            .withColumn("created_at", F.coalesce("_created", F.lit(now).cast("timestamp")))
            .withColumn("last_updated", F.lit(now).cast("timestamp"))
            .withColumn("_seq", F.coalesce("_seq", F.lit(-1).cast("bigint")))
            .withColumn("_deleted", F.lit(False))
        )
        kept = stored.join(latest.select(sy.KEY), sy.KEY, "left_anti")
        rows = kept.select(schema.STORED_COLUMNS).unionByName(new.select(schema.STORED_COLUMNS))
        store.flat.write(rows, buckets=touched, base=base)
    synced = classified.filter(F.col("outcome") == sy.SYNCED).groupBy(sy.KEY).agg(F.max("ts").alias("ts"))
    # The time of the file numbers the write, so a retry gives the same job ids.
    jobs = synced.withColumn("seq", F.unix_micros("ts"))
    store.publish_jobs(qu.enqueue_vectorization(jobs, qu.FILE), f"files-{batch_id}")
    store.quarantine.write(classified.filter(F.col("outcome") == sy.FAILED), f"files-{batch_id}")
    tables.write(fresh, batch_id)
