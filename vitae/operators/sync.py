"""Keeping the flat table in step with its source.

A change log row is an INSERT, UPDATE or DELETE of one source row (a delete
carries the old row).  Changes are applied per key in ``seq`` order with the
semantics of a per-row trigger: deletes remove the key's row; inserts and
updates replace it wholly with the flat document, unless the key or the
document is missing, the document is ``{}``, or flattening fails — then the
old row stays.  Every step is a set-at-a-time DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitae.functions.json import is_empty_object
from vitae.operators.flatten import (
    DOC,
    IDENTITY_FIELDS,
    flatten_columns,
    resolved_id,
    with_document,
    with_search_text,
)
from vitae.operators.keyed import RANGE_WIDTH, after_state
from vitae.schema import FLAT_COLUMNS, LEXEME_COUNTS, PROFILE_COLUMNS, STORED_COLUMNS

KEY = "original_id"
FIELD_COLUMNS = [name for name, _, _ in IDENTITY_FIELDS] + [
    "skills",
    "current_company",
    "current_title_from_workexp",
    "past_experience",
]

SYNCED, DELETED, NO_ID, EMPTY, FAILED = "synced", "deleted", "no_id", "empty", "failed"


# ----------------------------------------------------------------------------
# Classification of changes


def classify_changes(changes: DataFrame) -> DataFrame:
    """Each change with its key, outcome, reason and flat fields.

    Output: seq, ts, op, id, profile, label, original_id, outcome, reason and
    the eleven extracted fields (meaningful when the outcome is synced).
    """
    base = changes.select("seq", "ts", "op", "id", "profile", "label")
    parsed = with_document(base)
    keyed = parsed.withColumn(KEY, resolved_id(F.col("id"), F.col(DOC)))
    flat = flatten_columns(keyed, keep=["seq", "ts", "op", "id", "profile", "label", KEY])
    empty = F.col("profile").isNull() | is_empty_object(F.col("profile"))
    outcome = (
        F.when(F.col(KEY).isNull(), NO_ID)
        .when(F.upper(F.trim("op")) == "DELETE", DELETED)
        .when(empty, EMPTY)
        .when(F.col("_failed"), FAILED)
        .otherwise(SYNCED)
    )
    return flat.withColumn("outcome", outcome).withColumn("reason", _reason()).drop("_failed")


def _reason() -> Column:
    unparsed = F.json_array_length(F.concat(F.lit("["), F.col("profile"), F.lit("]"))).isNull()
    return (
        F.when(F.col("outcome") == NO_ID, F.lit("no id in the row or its document"))
        .when(F.col("outcome") == EMPTY, F.lit("document is NULL or an empty object"))
        .when((F.col("outcome") == FAILED) & unparsed, F.lit("document is not one valid JSON value"))
        .when(F.col("outcome") == FAILED, F.lit("work item has an unreadable to_present value"))
    )


def distinct_changes(classified: DataFrame) -> DataFrame:
    """One row per change position; rows equal in ``seq`` are replays."""
    return classified.dropDuplicates(["seq"])


def sync_outcomes(classified: DataFrame) -> DataFrame:
    """What the sync did with each of distinct changes, never stopping on bad rows."""
    return classified.select("seq", "op", KEY, "outcome", "reason")


# ----------------------------------------------------------------------------
# Deduplication


def dedupe_rows(rows: DataFrame, payload: list[str], keep: Column | None = None) -> DataFrame:
    """One row per original_id by a fixed preference, skew-proof.

    The winner has its own id set before one without; then the smallest
    profile text in code point order; then the smallest label, NULL first.
    A ``min`` over a struct is partially aggregated on the map side, so a key
    with many rows never reaches one task whole.  Rows where ``keep`` is not
    true take no part; the condition is folded into the aggregate rather than
    filtered first, so the optimizer cannot copy the document parse below a
    filter.
    """
    extra = [c for c in payload if c not in ("id", "profile", "label")]
    order = F.struct(
        F.col("id").isNull().alias("k1"),
        F.col("profile").alias("profile"),
        F.col("label").isNotNull().alias("k3"),
        F.col("label").alias("label"),
        F.col("id").alias("id"),
        *[F.col(c) for c in extra],
    )
    candidate = order if keep is None else F.when(keep, order)
    best = rows.groupBy(KEY).agg(F.min(candidate).alias("w")).filter(F.col("w").isNotNull())
    return best.select(KEY, "w.id", "w.profile", "w.label", *[F.col(f"w.{c}") for c in extra])


# ----------------------------------------------------------------------------
# Upserts and deletes


def upsert_rows(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Inserts or wholly replaces rows by original_id; NULL values overwrite too."""
    columns = target.columns
    kept = target.join(incoming.select(KEY), KEY, "left_anti")
    return kept.unionByName(incoming.select(columns))


def upsert_columns(target: DataFrame, incoming: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert setting only ``columns`` on conflict; other columns of new keys are NULL."""
    t = target.alias("t")
    i = incoming.select(KEY, *columns).withColumn("_in", F.lit(True)).alias("i")
    joined = t.join(i, F.col(f"t.{KEY}") == F.col(f"i.{KEY}"), "full_outer")
    out = []
    for c in target.columns:
        if c == KEY:
            out.append(F.coalesce(F.col(f"i.{KEY}"), F.col(f"t.{KEY}")).alias(KEY))
        elif c in columns:
            out.append(F.when(F.col("i._in"), F.col(f"i.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(out)


def delete_keys(classified: DataFrame) -> DataFrame:
    """Distinct keys named by DELETE changes."""
    deletes = (F.upper(F.trim("op")) == "DELETE") & F.col(KEY).isNotNull()
    return classified.filter(deletes).select(KEY).distinct()


def delete_profiles(target: DataFrame, classified: DataFrame) -> DataFrame:
    """Removes every row whose key some DELETE names; unknown keys do nothing."""
    return target.join(delete_keys(classified), KEY, "left_anti")


def latest_synced(classified: DataFrame) -> DataFrame:
    """Per key, the flat fields of its highest-seq synced change (no search text)."""
    synced = distinct_changes(classified).filter(F.col("outcome") == SYNCED)
    best = synced.groupBy(KEY).agg(
        F.max_by(F.struct("label", "profile", *FIELD_COLUMNS), F.col("seq")).alias("w")
    )
    return best.select(KEY, *[F.col(f"w.{c}") for c in FIELD_COLUMNS], F.col("w.profile").alias("full_jsonb"), "w.label")


# ----------------------------------------------------------------------------
# Applying a change log


def applied_changes(
    stored: DataFrame,
    classified: DataFrame,
    range_width: int = RANGE_WIDTH,
) -> DataFrame:
    """The changes that take effect on ``stored``, each with its effect.

    Only key, position, time and outcome take part, never the documents.
    ``classified`` holds distinct changes.

    ``stored`` holds live rows and delete tombstones with the ``_seq`` of the
    last change applied to them.  A change at or below that position is
    ignored, so replayed and late rows cannot undo newer ones.  Effects:
    ``insert`` (upsert on a key with no live row), ``update``, ``delete``
    (removed a live row) and ``noop`` (delete of a missing row).
    """
    effective = classified.filter(F.col("outcome").isin(SYNCED, DELETED)).select(KEY, "seq", "ts", "outcome")
    base = stored.select(
        F.col(KEY),
        F.col("_seq").alias("_position"),
        (~F.col("_deleted")).alias("_base_live"),
        F.col("created_at").alias("_base_created"),
    )
    applied = after_state(effective, base, KEY, "seq", "outcome", "_prev", range_width)
    live_before = F.when(F.col("_prev").isNull(), F.coalesce(F.col("_base_live"), F.lit(False))).otherwise(
        F.col("_prev") == SYNCED
    )
    effect = (
        F.when(F.col("outcome") == SYNCED, F.when(live_before, "update").otherwise("insert"))
        .when(live_before, "delete")
        .otherwise("noop")
    )
    return applied.withColumn("effect", effect).drop("_prev", "_position", "_base_live")


def changed_rows(applied: DataFrame, classified: DataFrame) -> DataFrame:
    """The new stored row of every key that ``applied`` changes (see ``applied_changes``).

    Per key the last applied change decides: a delete leaves a tombstone, an
    upsert the flat row with ``last_updated`` = its time.  ``created_at``
    is the time of the last upsert that found no live row, else the old one.
    Only the winning change of a key is joined to its document in ``classified``, which
    may hold replays.
    """
    last = F.struct("outcome", "seq", "ts")
    per_key = applied.groupBy(KEY).agg(
        F.max_by(last, F.col("seq")).alias("w"),
        F.max_by(F.col("ts"), F.when(F.col("effect") == "insert", F.col("seq"))).alias("_inserted_at"),
        F.max("_base_created").alias("_base_created"),
    )
    winners = per_key.filter(F.col("w.outcome") == SYNCED).withColumn("seq", F.col("w.seq"))
    documents = classified.select("seq", "label", "profile", *FIELD_COLUMNS)
    live = distinct_changes(winners.join(documents, "seq")).select(
        KEY,
        *FIELD_COLUMNS,
        F.col("profile").alias("full_jsonb"),
        "label",
        F.coalesce("_inserted_at", "_base_created").alias("created_at"),
        F.col("w.ts").alias("last_updated"),
        F.col("w.seq").alias("_seq"),
        F.lit(False).alias("_deleted"),
    )
    live = with_search_text(live)
    tombstones = per_key.filter(F.col("w.outcome") == DELETED).select(
        KEY,
        *[F.lit(None).cast("string").alias(c) for c in FIELD_COLUMNS + ["full_jsonb"]],
        F.lit(None).cast("array<string>").alias("search_text"),
        F.lit(None).cast("array<int>").alias(LEXEME_COUNTS),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("last_updated"),
        F.col("w.seq").alias("_seq"),
        F.lit(True).alias("_deleted"),
    )
    return live.select(STORED_COLUMNS).unionByName(tombstones.select(STORED_COLUMNS))


def visible(stored: DataFrame) -> DataFrame:
    """Live rows of a stored table, in the flat table's columns."""
    return stored.filter(~F.col("_deleted")).select(FLAT_COLUMNS)


def as_stored(flat: DataFrame, seq: int = -1) -> DataFrame:
    """A flat table as stored rows at log position ``seq``; lexemes without counts are built anew."""
    counted = flat if LEXEME_COUNTS in flat.columns else with_search_text(flat)
    return counted.select(
        *FLAT_COLUMNS, LEXEME_COUNTS, F.lit(seq).cast("bigint").alias("_seq"), F.lit(False).alias("_deleted")
    )


def change_counts(applied: DataFrame) -> DataFrame:
    """Inserts, updates and deletes that the applied changes made."""
    return applied.agg(
        F.count_if(F.col("effect") == "insert").cast("bigint").alias("inserts"),
        F.count_if(F.col("effect") == "update").cast("bigint").alias("updates"),
        F.count_if(F.col("effect") == "delete").cast("bigint").alias("deletes"),
    )


def change_activity(applied: DataFrame) -> DataFrame:
    """Per profile: inserts, updates and deletes the change log applied, with
    the times of its first and last applied change.  Deletes of a missing row
    count nowhere.  Partially aggregated, so a busy profile never meets its
    changes in one task."""
    effective = applied.filter(F.col("effect").isin("insert", "update", "delete"))
    return effective.groupBy(KEY).agg(
        F.count_if(F.col("effect") == "insert").cast("bigint").alias("inserts"),
        F.count_if(F.col("effect") == "update").cast("bigint").alias("updates"),
        F.count_if(F.col("effect") == "delete").cast("bigint").alias("deletes"),
        F.min("ts").alias("first_change"),
        F.max("ts").alias("last_change"),
    )


# ----------------------------------------------------------------------------
# Labels


def latest_relabels(requests: DataFrame) -> DataFrame:
    """Per profile id, the newest request (latest time, then larger id)."""
    distinct = requests.dropDuplicates(["request_id"]).filter(F.col("profile_id").isNotNull())
    return distinct.groupBy(F.col("profile_id").alias(KEY)).agg(
        F.max_by(F.col("new_label"), F.struct("requested_at", "request_id")).alias("new_label"),
        F.max_by(F.col("request_id"), F.struct("requested_at", "request_id")).alias("request_id"),
        F.max("requested_at").alias("requested_at"),
    )


def relabel_profiles(flat: DataFrame, requests: DataFrame) -> DataFrame:
    """Flat rows with requested labels applied; unknown ids change nothing.

    Adds ``_relabeled`` (true for rows a request reached).
    """
    wanted = latest_relabels(requests).select(KEY, "new_label", F.lit(True).alias("_relabeled"))
    joined = flat.join(wanted, KEY, "left")
    return joined.withColumn(
        "label", F.when(F.col("_relabeled"), F.col("new_label")).otherwise(F.col("label"))
    ).withColumn("_relabeled", F.coalesce("_relabeled", F.lit(False))).drop("new_label")


# ----------------------------------------------------------------------------
# DuckDB SQL stating per-change results over both chains of
# ``flatten.flat_sql(..., changes=True)``: ``f_flat`` is the start table and
# ``c_*`` the chain over distinct changes (``extra`` holds seq, ts and op).

_CHANGE_OUTCOMES = """, c_outcomes AS (
    SELECT r.extra.seq AS seq, r.extra.ts AS ts, r.extra.op AS op, r.original_id, r.label,
           CASE WHEN r.original_id IS NULL THEN 'no_id'
                WHEN upper(trim(r.extra.op)) = 'DELETE' THEN 'deleted'
                WHEN r.profile IS NULL OR regexp_matches(r.profile, '^[ \\t\\n\\r]*\\{[ \\t\\n\\r]*\\}[ \\t\\n\\r]*$') THEN 'empty'
                WHEN COALESCE(f.failed, FALSE) THEN 'failed'
                ELSE 'synced' END AS outcome
    FROM c_resolved r LEFT JOIN c_profiles f ON f.extra.seq = r.extra.seq
), c_effects AS (
    SELECT *,
           COALESCE(lag(outcome) OVER (PARTITION BY original_id ORDER BY seq) = 'synced',
                    original_id IN (SELECT original_id FROM f_flat)) AS live_before
    FROM c_outcomes WHERE outcome IN ('synced', 'deleted')
)
"""
SYNC_OUTCOMES_SQL = _CHANGE_OUTCOMES + """SELECT seq, op, original_id, outcome FROM c_outcomes"""
DELETE_PROFILES_SQL = """SELECT original_id FROM f_flat
WHERE original_id NOT IN (SELECT original_id FROM c_resolved
                          WHERE upper(trim(extra.op)) = 'DELETE' AND original_id IS NOT NULL)"""
CHANGE_COUNTS_SQL = _CHANGE_OUTCOMES + """SELECT
    CAST(count(*) FILTER (WHERE outcome = 'synced' AND NOT live_before) AS BIGINT) AS inserts,
    CAST(count(*) FILTER (WHERE outcome = 'synced' AND live_before) AS BIGINT) AS updates,
    CAST(count(*) FILTER (WHERE outcome = 'deleted' AND live_before) AS BIGINT) AS deletes
FROM c_effects"""
_QUEUE = _CHANGE_OUTCOMES + """, c_queue AS (
    SELECT sha256(original_id || '|' || CAST(seq AS VARCHAR)) AS id, original_id AS profile_id, seq,
           'pending' AS status, ts AS created_at, ts AS updated_at
    FROM c_outcomes WHERE outcome = 'synced'
)
"""
ENQUEUE_VECTORIZATION_SQL = _QUEUE + "SELECT id, profile_id, seq, status, created_at, updated_at FROM c_queue"
VECTORIZATION_LOG_SQL = _QUEUE + """SELECT id AS job_id, profile_id, seq,
       'Vectorization job queued for profile: ' || profile_id AS message, created_at FROM c_queue"""
VECTORIZATION_REQUESTS_SQL = _QUEUE + """SELECT 'vectorization_request' AS channel,
       CAST(json_object('profile_id', profile_id, 'job_id', id, 'action', 'vectorize') AS VARCHAR) AS payload,
       profile_id, seq FROM c_queue"""
RELABEL_PROFILES_SQL = """, f_requests AS (
    SELECT profile_id, new_label FROM (
        SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM (SELECT DISTINCT ON (request_id) * FROM relabel_requests) WHERE profile_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT f.original_id, CASE WHEN r.profile_id IS NOT NULL THEN r.new_label ELSE f.label END AS label
FROM f_flat f LEFT JOIN f_requests r ON r.profile_id = f.original_id"""
PROFILE_CHANGE_ACTIVITY_SQL = _CHANGE_OUTCOMES + """, c_applied AS (
    SELECT original_id, ts,
           CASE WHEN outcome = 'synced' AND NOT live_before THEN 'insert'
                WHEN outcome = 'synced' THEN 'update'
                WHEN live_before THEN 'delete' END AS effect
    FROM c_effects
)
SELECT original_id,
       CAST(count(*) FILTER (WHERE effect = 'insert') AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE effect = 'update') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE effect = 'delete') AS BIGINT) AS deletes,
       min(ts) AS first_change, max(ts) AS last_change
FROM c_applied WHERE effect IS NOT NULL GROUP BY original_id"""
RECENT_UPDATE_STATS_SQL = _CHANGE_OUTCOMES + """, c_last AS (
    SELECT original_id, arg_max(outcome, seq) AS last_outcome, arg_max(ts, seq) AS last_ts,
           max(CASE WHEN outcome = 'synced' AND NOT live_before THEN seq END) AS insert_seq
    FROM c_effects GROUP BY original_id
), c_table AS (
    SELECT l.original_id, COALESCE(i.ts, TIMESTAMPTZ '2023-01-01 00:00:00+00') AS created_at, l.last_ts AS last_updated
    FROM c_last l LEFT JOIN c_effects i ON i.original_id = l.original_id AND i.seq = l.insert_seq
    WHERE l.last_outcome = 'synced'
    UNION ALL
    SELECT original_id, TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2023-01-01 00:00:00+00'
    FROM f_flat WHERE original_id NOT IN (SELECT original_id FROM c_last)
)
SELECT 'Trigger Performance Check' AS metric,
       CAST(count(*) AS BIGINT) AS profiles_updated_last_hour,
       avg(epoch_us(last_updated) - epoch_us(created_at)) / 1000000.0 AS avg_processing_time_seconds
FROM c_table
WHERE last_updated > TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 1 HOUR AND created_at <> last_updated"""
