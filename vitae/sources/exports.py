"""CSV and JSON Lines export and import of the flat table.

CSV keeps NULL apart from '': NULL is an unquoted empty field and '' a quoted
one (``""``).  Values that need it are quoted, leading and trailing spaces
and multi-line text are kept, and timestamps keep microseconds.  The search vector is left out of CSV
and rebuilt on import; JSON Lines keep every column, NULLs as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitae import schema
from vitae.operators.flatten import with_search_text

CSV_COLUMNS = [c for c in schema.FLAT_COLUMNS if c != "search_text"]
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


class DuplicateKeyError(ValueError):
    """An import would give two rows one original_id."""


# On write, NULL is an unquoted empty field and '' a quoted empty one.  On
# read, an unquoted empty field becomes the null marker, U+0000, which no
# quoted field turns into; so only a value made of that one character would
# read back as NULL.
WRITE_OPTIONS = {"nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "inferSchema": "false"}


def export_csv(flat: DataFrame, path: str) -> None:
    """Writes the flat table (without search text) as CSV files with a header."""
    flat.select(CSV_COLUMNS).write.options(**CSV_OPTIONS, **WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a CSV export, columns matched by header name, typed."""
    raw = spark.read.options(**CSV_OPTIONS, **READ_OPTIONS).csv(path)
    missing = [c for c in CSV_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV export lacks columns {missing}")
    typed = []
    for c in CSV_COLUMNS:
        if c in ("created_at", "last_updated"):
            typed.append(F.to_timestamp(F.col(c), TIMESTAMP_FORMAT).alias(c))
        else:
            typed.append(F.col(c).cast("string").alias(c))
    return raw.select(typed)


def import_csv(spark: SparkSession, path: str, target: DataFrame) -> DataFrame:
    """The target with a CSV export appended, search text recomputed.

    Fails like ``imported_rows``.
    """
    imported = imported_rows(spark, path, target)
    return target.select(schema.FLAT_COLUMNS).unionByName(imported.select(schema.FLAT_COLUMNS))


def imported_rows(spark: SparkSession, path: str, target: DataFrame) -> DataFrame:
    """The rows of a CSV export to be appended to the target, search text recomputed.

    The whole load fails, before anything is written, when the files hold an
    original_id twice or one the target already has.
    """
    rows = read_csv(spark, path)
    keys = rows.select("original_id").withColumn("_new", F.lit(1)).unionByName(
        target.select("original_id").withColumn("_new", F.lit(0))
    )
    clashes = keys.groupBy("original_id").agg(F.count(F.lit(1)).alias("n"), F.sum("_new").alias("m")).filter(
        (F.col("n") > 1) & (F.col("m") > 0)
    )
    if clashes.limit(1).count():
        raise DuplicateKeyError("import holds an original_id twice or one the table already has")
    return with_search_text(rows)


def export_json(flat: DataFrame, path: str) -> int:
    """Writes gzip-compressed JSON Lines, every column a key; returns the count."""
    flat.select(schema.FLAT_COLUMNS).write.option("compression", "gzip").option("ignoreNullFields", "false").option(
        "timestampFormat", TIMESTAMP_FORMAT
    ).mode("errorifexists").json(path)
    return read_json(flat.sparkSession, path).count()


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a JSON Lines export with the flat table's schema."""
    return spark.read.schema(schema.FLAT).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
