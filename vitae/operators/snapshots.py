"""Snapshots of the flat table: take, list, expire, restore and verify.

Snapshot rows live in one Parquet table partitioned by ``snapshot_name``, so
a restore reads only its own partition.  A versioned catalog records each
snapshot's time, row count and the change-log position it reflects.  Expiring
a snapshot writes a catalog version without it; readers reach snapshot data
only through the catalog, and no file is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitae import schema
from vitae.operators.flatten import with_search_text
from vitae.operators.sync import KEY
from vitae.sources.store import VersionedTable

TABLE_NAME = "profile_flat"
NAME_PATTERN = f"{TABLE_NAME}_backup_%"

CATALOG = T.StructType(
    schema.SNAPSHOT_CATALOG.fields
    + [T.StructField("log_position", T.LongType()), T.StructField("location", T.StringType())]
)


CLEANUPS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("dropped", T.LongType()), T.StructField("message", T.StringType())]
)


class SnapshotError(RuntimeError):
    """A snapshot name is unknown or already taken."""


def snapshot_name(now: dt.datetime, table: str = TABLE_NAME) -> str:
    """``<table>_backup_YYYY_MM_DD_HH_MI_SS`` on a 24-hour UTC clock."""
    utc = now.astimezone(dt.timezone.utc) if now.tzinfo else now
    return f"{table}_backup_{utc:%Y_%m_%d_%H_%M_%S}"


class SnapshotStore:
    """Snapshot data partitioned by name plus its versioned catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.catalog = VersionedTable(spark, f"{self.root}/catalog", CATALOG)
        self.cleanups = VersionedTable(spark, f"{self.root}/cleanups", CLEANUPS)

    def entries(self) -> DataFrame:
        return self.catalog.read()

    def names(self) -> list[str]:
        """Catalogued names; the catalog holds one row per snapshot."""
        return [r[0] for r in self.entries().select("snapshot_name").distinct().collect()]

    def location(self, name: str) -> str:
        """Folder of a catalogued snapshot's rows."""
        entry = self.entries().filter(F.col("snapshot_name") == name).select("location").first()
        if entry is None:
            raise SnapshotError(f"snapshot {name} does not exist")
        return entry["location"] or f"{self.data}/snapshot_name={name}"

    def read(self, name: str) -> DataFrame:
        """Rows of one snapshot, read from its own folder only."""
        return self.spark.read.parquet(self.location(name))

    def create(self, flat: DataFrame, now: dt.datetime, log_position: int = -1, table: str = TABLE_NAME) -> DataFrame:
        """Copies ``flat`` as a new snapshot and records it; one result row.

        Hidden tombstones are kept but not counted.

        Each attempt writes a fresh folder under the snapshot's name, and only
        the catalog entry, appended last, makes it a snapshot; an attempt that
        failed before that is never read.
        """
        import uuid

        name = snapshot_name(now, table)
        if self.catalog.exists() and self.entries().filter(F.col("snapshot_name") == name).limit(1).count():
            raise SnapshotError(f"snapshot {name} already exists")
        location = f"{self.data}/snapshot_name={name}/attempt={uuid.uuid4().hex}"
        flat.write.mode("errorifexists").parquet(location)
        saved = self.spark.read.parquet(location)
        count = (saved.filter("not _deleted") if "_deleted" in saved.columns else saved).count()
        entry = self.spark.createDataFrame([(name, now, count, log_position, location)], CATALOG)
        self.catalog.append(entry)
        return entry.select(
            "snapshot_name",
            "created_at",
            "record_count",
            F.concat(
                F.lit("Backup completed: "), F.col("snapshot_name"), F.lit(" ("), F.col("record_count").cast("string"), F.lit(" records)")
            ).alias("message"),
        )


def list_snapshots(catalog: DataFrame, pattern: str = NAME_PATTERN) -> DataFrame:
    """Snapshots by name descending, each with its latest catalog entry."""
    rows = catalog.filter(F.col("snapshot_name").like(pattern))
    order = F.struct(F.col("created_at"), F.col("record_count").isNotNull(), F.col("record_count"))
    latest = rows.groupBy("snapshot_name").agg(F.max_by(F.struct("created_at", "record_count"), order).alias("e"))
    # The catalog holds one row per snapshot, so a global ordering is small.
    ranked = latest.withColumn("position", F.row_number().over(Window.orderBy(F.col("snapshot_name").desc())))
    return ranked.select("snapshot_name", "e.created_at", "e.record_count", F.col("position").cast("int"))


def name_date(name):
    """The date in the first ``backup_DDDD_DD_DD`` of a name; NULL if none or invalid."""
    pattern = "backup_([0-9]{4})_([0-9]{2})_([0-9]{2})"
    found = F.regexp_extract(name, pattern, 0) != ""
    text = F.concat_ws(
        "-", F.regexp_extract(name, pattern, 1), F.regexp_extract(name, pattern, 2), F.regexp_extract(name, pattern, 3)
    )
    return F.when(found, F.try_to_date(text, "yyyy-MM-dd"))


def expiry_plan(catalog: DataFrame, today: dt.date, days_to_keep: int = 30) -> DataFrame:
    """Per listed snapshot name: its name date and 'dropped' or 'kept'."""
    names = list_snapshots(catalog).select("snapshot_name")
    cutoff = F.date_sub(F.lit(today), days_to_keep)
    dated = names.withColumn("name_date", name_date(F.col("snapshot_name")))
    action = F.when(F.col("name_date") < cutoff, "dropped").otherwise("kept")
    return dated.select("snapshot_name", "name_date", action.alias("action"))


def expire_snapshots(store: SnapshotStore, today: dt.date, days_to_keep: int = 30) -> tuple[DataFrame, str]:
    """Drops expired snapshots from the catalog; returns the plan and a message.

    The message is also kept in the table of cleanups.
    """
    plan = expiry_plan(store.entries(), today, days_to_keep).checkpoint(eager=True)
    dropped = plan.filter(F.col("action") == "dropped")
    n = dropped.count()
    if n:
        kept = store.entries().join(dropped.select("snapshot_name"), "snapshot_name", "left_anti")
        store.catalog.write(kept)
    message = f"Cleanup completed: {n} old backup tables dropped"
    store.cleanups.append(store.spark.createDataFrame([(today, n, message)], CLEANUPS))
    return plan, message


def with_label_column(df: DataFrame) -> DataFrame:
    """Adds a NULL ``label`` to rows written before labels existed."""
    if "label" in df.columns:
        return df
    return df.withColumn("label", F.lit(None).cast("string"))


def restorable(rows: DataFrame) -> DataFrame:
    """Snapshot rows in flat columns by name, search text recomputed."""
    rows = with_label_column(rows)
    for c in ("created_at", "last_updated"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("timestamp"))
    texts = [c for c in schema.FLAT_TEXT_COLUMNS]
    flat = rows.select(*[F.col(c).cast("string") for c in texts], "label", "created_at", "last_updated")
    return with_search_text(flat).select(schema.FLAT_COLUMNS)


def verify_integrity(flat: DataFrame) -> DataFrame:
    """Five checks: record count, essential fields, search vectors, original
    data and recent activity; one aggregation, then five rows."""
    s = flat.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(KEY).isNull() | F.col("full_name").isNull() | (F.col("full_name") == "")).alias("ess"),
        F.count_if(F.col("search_text").isNull()).alias("vec"),
        F.count_if(F.col("full_jsonb").isNull()).alias("raw"),
        F.max("last_updated").alias("latest"),
    )

    def row(name, status, details):
        return F.struct(F.lit(name).alias("check_name"), status.alias("status"), details.alias("details"))

    def pass_or(n, other):
        return F.when(n == 0, "PASS").otherwise(other)

    checks = s.select(
        F.array(
            row("Record Count", F.when(F.col("n") > 0, "PASS").otherwise("FAIL"), F.format_string("%d records found", "n")),
            row("Essential Fields", pass_or(F.col("ess"), "FAIL"), F.format_string("%d profiles missing essential data", "ess")),
            row("Search Vectors", pass_or(F.col("vec"), "WARN"), F.format_string("%d profiles missing search vectors", "vec")),
            row("Original Data", pass_or(F.col("raw"), "WARN"), F.format_string("%d profiles missing original data", "raw")),
            row(
                "Recent Activity",
                F.when(F.col("n") > 0, "PASS").otherwise("WARN"),
                F.when(
                    F.col("latest").isNotNull(),
                    F.concat(F.lit("Latest update: "), F.date_format("latest", "yyyy-MM-dd HH:mm:ss")),
                ).otherwise("No records"),
            ),
        ).alias("c")
    )
    return checks.select(F.explode("c").alias("c")).select("c.*")


# DuckDB SQL over backup_catalog stating the listing and the expiry plan
# (today 2025-01-10, 30 days kept).
LIST_SNAPSHOTS_SQL = """SELECT snapshot_name, created_at, record_count,
       CAST(row_number() OVER (ORDER BY snapshot_name DESC) AS INTEGER) AS position
FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_name
                                 ORDER BY created_at DESC, record_count DESC NULLS LAST) AS rn
    FROM backup_catalog WHERE snapshot_name LIKE 'profile_flat_backup_%'
) WHERE rn = 1"""
EXPIRE_SNAPSHOTS_SQL = """SELECT snapshot_name, name_date,
       CASE WHEN name_date < DATE '2025-01-10' - 30 THEN 'dropped' ELSE 'kept' END AS action
FROM (
    SELECT snapshot_name,
           CAST(try_strptime(substr(regexp_extract(snapshot_name, 'backup_[0-9]{4}_[0-9]{2}_[0-9]{2}'), 8),
                             '%Y_%m_%d') AS DATE) AS name_date
    FROM (SELECT DISTINCT snapshot_name FROM backup_catalog WHERE snapshot_name LIKE 'profile_flat_backup_%')
)"""
