"""Every version a profile has had, with the span of log positions it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitae.operators.keyed import RANGE_WIDTH, after_state
from vitae.operators.sync import _CHANGE_OUTCOMES, DELETED, FIELD_COLUMNS, KEY, SYNCED

VERSION_COLUMNS = [KEY, "from_seq", "to_seq", "changed_at", *FIELD_COLUMNS, "full_jsonb", "label"]


def profile_history(stored: DataFrame, classified: DataFrame, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Versions of each profile: its stored row, then one per applied upsert.

    A version is valid from its own change (``from_seq``, NULL for the stored row) until
    the next change applied to its key, a delete included.  The table as of position S is
    the versions that started at or before S and had not ended by then.
    ``classified`` holds distinct changes.  Spans are worked out from keys and positions
    alone; documents are joined to them last.
    """
    effective = classified.filter(F.col("outcome").isin(SYNCED, DELETED)).select(KEY, "seq", "ts", "outcome")
    positions = stored.select(KEY, F.col("_seq").alias("_position"))
    applied = after_state(effective, positions, KEY, "seq", "seq", "_before", range_width).drop("_position")
    first = applied.filter(F.col("_before").isNull()).select(KEY, F.col("seq").alias("to_seq"))
    ends = applied.filter(F.col("_before").isNotNull()).select(F.col("_before").alias("seq"), F.col("seq").alias("to_seq"))
    spans = applied.filter(F.col("outcome") == SYNCED).select("seq").join(ends, "seq", "left")
    documents = classified.select("seq", "ts", KEY, *FIELD_COLUMNS, "profile", "label")
    changed = documents.join(spans, "seq").select(
        KEY,
        F.col("seq").alias("from_seq"),
        "to_seq",
        F.col("ts").alias("changed_at"),
        *FIELD_COLUMNS,
        F.col("profile").alias("full_jsonb"),
        "label",
    )
    base = stored.filter(~F.col("_deleted")).join(first, KEY, "left")
    base = base.withColumn("from_seq", F.lit(None).cast("bigint")).withColumn("changed_at", F.col("last_updated"))
    return base.select(VERSION_COLUMNS).unionByName(changed.select(VERSION_COLUMNS))


# DuckDB SQL over both chains of ``flatten.flat_sql(..., changes=True)`` stating the same
# result for a table backfilled at the start of 2023.
_FIELDS = ", ".join([*FIELD_COLUMNS, "full_jsonb", "label"])
PROFILE_HISTORY_SQL = (
    _CHANGE_OUTCOMES
    + f""", c_spans AS (
    SELECT original_id, seq, outcome, lead(seq) OVER (PARTITION BY original_id ORDER BY seq) AS to_seq FROM c_effects
)
SELECT original_id, CAST(NULL AS BIGINT) AS from_seq,
       (SELECT min(seq) FROM c_spans s WHERE s.original_id = f.original_id) AS to_seq,
       TIMESTAMPTZ '2023-01-01 00:00:00+00' AS changed_at, {_FIELDS}
FROM f_flat f
UNION ALL
SELECT r.original_id, s.seq AS from_seq, s.to_seq, r.extra.ts AS changed_at, {_FIELDS}
FROM c_flat_rows r JOIN c_spans s ON s.seq = r.extra.seq WHERE s.outcome = 'synced'"""
)
