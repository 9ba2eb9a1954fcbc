"""Backfill: flatten the whole source table into the flat table in one job.

Scan, keep eligible rows, flatten, set failing documents aside, keep one row
per original_id, then upsert every column but the label into the target
(the label too when ``with_labels``).  Nothing is deleted unless the target
is replaced.  Plan: Scan -> Project -> partial Aggregate -> Exchange(key) ->
final Aggregate -> Project(search text) -> Join(target) -> Write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.operators.flatten import flatten_rows, rows_where, with_search_text
from vitae.operators.sync import FIELD_COLUMNS, KEY, as_stored, dedupe_rows, upsert_columns
from vitae.schema import FLAT_COLUMNS, LEXEME_COUNTS

WRITTEN_COLUMNS = FLAT_COLUMNS + [LEXEME_COUNTS]


def quarantined(rows: DataFrame) -> DataFrame:
    """Eligible rows that fail to flatten, with the reason."""
    unparsed = F.json_array_length(F.concat(F.lit("["), F.col("profile"), F.lit("]"))).isNull()
    reason = F.when(unparsed, "document is not one valid JSON value").otherwise(
        "work item has an unreadable to_present value"
    )
    bad = rows.withColumn("_bad", F.col("_eligible") & F.col("_failed"))
    return rows_where(bad, "_bad").select("id", KEY, "profile", "label", reason.alias("reason"))


def incoming_rows(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """One flat row per original_id from flat, non-failing source rows."""
    keep = F.col("_eligible") & ~F.col("_failed")
    winners = dedupe_rows(rows, payload=["id", "profile", "label", *FIELD_COLUMNS], keep=keep)
    flat = winners.select(
        KEY,
        *FIELD_COLUMNS,
        F.col("profile").alias("full_jsonb"),
        "label",
        F.lit(now).cast("timestamp").alias("created_at"),
        F.lit(now).cast("timestamp").alias("last_updated"),
    )
    return with_search_text(flat).select(WRITTEN_COLUMNS)


def backfill(
    src: DataFrame,
    now: dt.datetime,
    target: DataFrame | None = None,
    with_labels: bool = False,
    rows: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The flat table after a backfill of ``src``, with lexeme counts, and the quarantined rows.

    ``target`` holds the current live rows with their lexeme counts; ``None`` means empty.
    Incoming ids overwrite every column but ``label`` (and ``created_at``,
    which keeps the time the row was first written); new ids get a NULL label
    unless ``with_labels`` copies the source row's label.  ``rows`` may pass
    ``flatten_rows(src)`` already computed, so that both results share it.
    """
    rows = flatten_rows(src) if rows is None else rows
    incoming = incoming_rows(rows, now)
    if not with_labels:
        incoming = incoming.withColumn("label", F.lit(None).cast("string"))
    if target is None:
        return incoming, quarantined(rows)
    listed = [c for c in WRITTEN_COLUMNS if c not in (KEY, "created_at") and (with_labels or c != "label")]
    merged = upsert_columns(target.select(WRITTEN_COLUMNS), incoming, listed + ["created_at"])
    kept_created = target.select(KEY, F.col("created_at").alias("_old_created"))
    merged = merged.join(kept_created, KEY, "left").withColumn(
        "created_at", F.coalesce("_old_created", "created_at")
    ).drop("_old_created")
    return merged.select(WRITTEN_COLUMNS), quarantined(rows)


def backfill_stored(
    src: DataFrame,
    now: dt.datetime,
    stored: DataFrame | None = None,
    with_labels: bool = False,
    seq: int = -1,
    rows: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``backfill`` over a stored table; rows it brings are stamped with ``seq``."""
    target = None if stored is None else stored.filter(~F.col("_deleted"))
    flat, rejects = backfill(src, now, target, with_labels, rows)
    return as_stored(flat, seq), rejects


def backfill_counts(src: DataFrame, flat: DataFrame) -> DataFrame:
    """Source rows with a document other than ``{}``, flat rows, and the difference.

    Both counts come from one aggregation over the union of the two inputs.
    """
    from vitae.functions.json import is_empty_object

    counted = src.select(
        (F.col("profile").isNotNull() & ~is_empty_object(F.col("profile"))).cast("int").alias("s"),
        F.lit(0).alias("t"),
    ).unionByName(flat.select(F.lit(0).alias("s"), F.lit(1).alias("t")))
    sums = counted.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_count"),
    )
    failed = F.col("source_count") - F.col("target_count")
    return sums.select("source_count", "target_count", failed.alias("failed_count"), (failed > 0).alias("warning"))
