"""Fixed schemas of every table the engine reads or writes.

Tables are always read with these declared schemas, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

PROFILE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

RELABEL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("new_label", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("max_rows", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SNAPSHOT_CATALOG = T.StructType(
    [
        T.StructField("snapshot_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
    ]
)

# The flat profile: one row per original_id.
FLAT_TEXT_COLUMNS = [
    "original_id",
    "full_name",
    "current_title",
    "location",
    "about_me",
    "linkedin",
    "gender",
    "skills",
    "current_company",
    "current_title_from_workexp",
    "past_experience",
    "full_jsonb",
]
PROFILE_COLUMNS = FLAT_TEXT_COLUMNS + ["search_text", "label"]
FLAT_COLUMNS = PROFILE_COLUMNS + ["created_at", "last_updated"]
# Kept in stored versions and hidden from readers: how often each lexeme of search_text
# occurs in the document, the last applied change position, and delete tombstones.
LEXEME_COUNTS = "_lexeme_counts"
STORED_COLUMNS = FLAT_COLUMNS + [LEXEME_COUNTS, "_seq", "_deleted"]

FLAT = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLAT_TEXT_COLUMNS]
    + [
        T.StructField("search_text", T.ArrayType(T.StringType())),
        T.StructField("label", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)

STORED = T.StructType(
    FLAT.fields
    + [
        T.StructField(LEXEME_COUNTS, T.ArrayType(T.IntegerType())),
        T.StructField("_seq", T.LongType()),
        T.StructField("_deleted", T.BooleanType()),
    ]
)

QUEUE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
