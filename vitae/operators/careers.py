"""Histories inside the stored documents: education entries and moves between employers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitae.functions.json import as_array, parse_document, sub, txt
from vitae.operators.flatten import DOC, classify_item, joined_text, work_items
from vitae.operators.sync import KEY

# Education fields: (output column, nested path, legacy path).
EDUCATION_FIELDS = [
    ("school", "$.school_info.name", "$.school"),
    ("degree", "$.education_details.degree", "$.degree"),
    ("field", "$.education_details.major", "$.field"),
    ("start_date", "$.duration.start_date['$date']", "$.start_date"),
    ("end_date", "$.duration.end_date['$date']", "$.end_date"),
]

# The month at the start of a date text.
MONTH = "^[0-9]{4}-(0[1-9]|1[0-2])"


def _documents(flat: DataFrame) -> DataFrame:
    return flat.select(KEY, parse_document(F.col("full_jsonb")).alias(DOC))


def education_history(flat: DataFrame) -> DataFrame:
    """One row per education entry of each flat row's document, with its list position.

    Each field takes the nested value and falls back to the legacy one only when
    that is NULL.  Entries that aren't objects, and an ``education`` value that isn't a
    list, give no rows.
    """
    entries = _documents(flat).select(KEY, F.posexplode(as_array(sub(F.col(DOC), "$.education"))).alias("pos", "entry"))
    entry = F.col("entry")
    is_object = F.try_variant_get(entry, "$", "map<string,variant>").isNotNull()
    return entries.filter(is_object).select(
        KEY,
        F.col("pos").cast("int").alias("pos"),
        *[
            F.coalesce(joined_text(sub(entry, nested)), joined_text(sub(entry, legacy))).alias(name)
            for name, nested, legacy in EDUCATION_FIELDS
        ],
    )


def _dated_job(item: Column, pos: Column) -> Column:
    """Month, reversed list position and company: sorts a newest-first list by time."""
    job = classify_item(item, pos)
    start = F.when(job["nested"], txt(item, "$.duration.start_date['$date']")).otherwise(txt(item, "$.start_date"))
    month = F.when(start.rlike(MONTH), F.substring(start, 1, 7))
    return F.struct(month.alias("month"), (-pos).alias("age"), job["company"].alias("company"))


def company_moves(flat: DataFrame) -> DataFrame:
    """How often people went from one employer to the next, and how many did.

    Work items without a company or a start month are left out.  The others are
    ordered by month; neighbours with different companies are a move.  Moves are
    counted per profile first, where the rows already are, so that only counts
    are shuffled by company.
    """
    dated = F.transform(work_items(F.col(DOC)), _dated_job)
    known = F.filter(dated, lambda j: j["month"].isNotNull() & (F.trim(j["company"]) != ""))
    jobs = _documents(flat).select(KEY, F.array_sort(known).alias("jobs")).filter(F.size("jobs") > 1)
    steps = F.arrays_zip(
        F.slice("jobs", F.lit(1), F.size("jobs") - 1).alias("a"), F.slice("jobs", F.lit(2), F.size("jobs") - 1).alias("b")
    )
    moves = jobs.select(KEY, F.explode(steps).alias("step")).select(
        KEY, F.col("step.a.company").alias("from_company"), F.col("step.b.company").alias("to_company")
    )
    changed = moves.filter(F.col("from_company") != F.col("to_company"))
    per_profile = changed.groupBy(KEY, "from_company", "to_company").agg(F.count(F.lit(1)).alias("n"))
    return per_profile.groupBy("from_company", "to_company").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("profiles")
    )


def experience_months(flat: DataFrame, as_of: str) -> DataFrame:
    """``months_worked`` and ``first_month`` of each flat row: calendar months that any of its jobs covers.

    Current jobs last until the month ``as_of``, and no job counts beyond it.  Jobs without a
    start or end month, or that end before they start, are left out.  Overlapping jobs are
    merged inside the row.
    """

    def number(month: Column) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1

    last = int(as_of[:4]) * 12 + int(as_of[5:7]) - 1

    def span(item: Column, pos: Column) -> Column:
        job = classify_item(item, pos)
        start = F.when(job["nested"], txt(item, "$.duration.start_date['$date']")).otherwise(txt(item, "$.start_date"))
        end = F.when(job["nested"], txt(item, "$.duration.end_date['$date']")).otherwise(txt(item, "$.end_date"))
        end = F.when(job["is_current"], F.lit(last)).when(end.rlike(MONTH), number(end))
        return F.struct(F.when(start.rlike(MONTH), number(start)).alias("start"), end.alias("end"))

    spans = F.filter(F.transform(work_items(F.col(DOC)), span), lambda s: (s["start"] <= s["end"]) & (s["start"] <= last))
    sorted_spans = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.least(s["end"], F.lit(last)).alias("end"))))
    rows = _documents(flat).select(KEY, sorted_spans.alias("spans"))

    def cover(done: Column, job: Column) -> Column:
        new = F.greatest(job["end"] - F.greatest(job["start"] - 1, done["until"]), F.lit(0))
        return F.struct((done["months"] + new).alias("months"), F.greatest(done["until"], job["end"]).alias("until"))

    nothing = F.struct(F.lit(0).alias("months"), F.lit(-1).alias("until"))
    months = F.aggregate("spans", nothing, cover, lambda done: done["months"])
    first = F.get("spans", 0)["start"]
    text = F.format_string("%04d-%02d", F.floor(first / 12).cast("int"), first % 12 + 1)
    return rows.select(KEY, F.coalesce(months, F.lit(0)).cast("bigint").alias("months_worked"), F.when(first.isNotNull(), text).alias("first_month"))


# DuckDB SQL over the flat-table chain of ``flatten.flat_sql`` stating the same results.

_AS_TEXT = """CASE WHEN json_type(entry, '{0}') = 'ARRAY' THEN
        CASE WHEN len(list_filter(json_extract(entry, '{0}[*]'), lambda e: json_type(e) <> 'NULL')) > 0
             THEN array_to_string(list_transform(list_filter(json_extract(entry, '{0}[*]'), lambda e: json_type(e) <> 'NULL'),
                                                 lambda e: json_extract_string(e, '$')), ', ') END
        ELSE json_extract_string(entry, '{0}') END"""


def _sql_path(path: str) -> str:
    return path.replace("['$date']", '."$date"')


EDUCATION_HISTORY_SQL = (
    """, f_lists AS (
    SELECT original_id, json_extract(full_jsonb, '$.education[*]') AS entries
    FROM f_flat WHERE json_type(full_jsonb, '$.education') = 'ARRAY'
), f_entries AS (
    SELECT original_id, generate_subscripts(entries, 1) - 1 AS pos, unnest(entries) AS entry FROM f_lists
)
SELECT original_id, CAST(pos AS INTEGER) AS pos, """
    + ",\n".join(
        f"COALESCE({_AS_TEXT.format(_sql_path(nested))}, {_AS_TEXT.format(_sql_path(legacy))}) AS {name}"
        for name, nested, legacy in EDUCATION_FIELDS
    )
    + "\nFROM f_entries WHERE json_type(entry) = 'OBJECT'"
)
COMPANY_MOVES_SQL = """, f_work AS (
    SELECT original_id,
           CASE WHEN json_type(full_jsonb, '$.workexp') IS NOT NULL THEN json_extract(full_jsonb, '$.workexp')
                ELSE json_extract(full_jsonb, '$.work_experience') END AS work
    FROM f_flat
), f_work_items AS (
    SELECT original_id, generate_subscripts(items, 1) AS pos, unnest(items) AS item
    FROM (SELECT original_id, json_extract(work, '$[*]') AS items FROM f_work WHERE json_type(work) = 'ARRAY')
), f_dated AS (
    SELECT original_id, pos,
           CASE WHEN json_type(item, '$.duration') IS NOT NULL THEN json_extract_string(item, '$.company.name')
                ELSE json_extract_string(item, '$.company') END AS company,
           CASE WHEN json_type(item, '$.duration') IS NOT NULL THEN json_extract_string(item, '$.duration.start_date."$date"')
                ELSE json_extract_string(item, '$.start_date') END AS start
    FROM f_work_items
), f_steps AS (
    SELECT original_id, company AS to_company,
           lag(company) OVER (PARTITION BY original_id ORDER BY start[1:7], pos DESC) AS from_company
    FROM f_dated WHERE trim(company) <> '' AND regexp_matches(start, '^[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT from_company, to_company, count(*) AS moves, count(DISTINCT original_id) AS profiles
FROM f_steps WHERE from_company <> to_company GROUP BY ALL"""
EXPERIENCE_MONTHS_SQL = COMPANY_MOVES_SQL[: COMPANY_MOVES_SQL.index(", f_dated")] + """, f_spans AS (
    SELECT original_id,
           CASE WHEN json_type(item, '$.duration') IS NOT NULL THEN json_extract_string(item, '$.duration.start_date."$date"')
                ELSE json_extract_string(item, '$.start_date') END AS start,
           CASE WHEN j.is_current THEN '2024-12'
                WHEN json_type(item, '$.duration') IS NOT NULL THEN json_extract_string(item, '$.duration.end_date."$date"')
                ELSE json_extract_string(item, '$.end_date') END AS stop
    FROM (SELECT w.original_id, w.item, r.jobs[w.pos] AS j
          FROM f_work_items w JOIN (SELECT original_id, profile, any_value(jobs) AS jobs FROM f_rated GROUP BY ALL) r
          ON r.original_id = w.original_id JOIN f_flat f ON f.original_id = w.original_id AND f.full_jsonb = r.profile)
), f_months AS (
    SELECT DISTINCT original_id, unnest(range(12 * start[1:4]::INT + start[6:7]::INT,
                                              least(12 * stop[1:4]::INT + stop[6:7]::INT, 12 * 2024 + 12) + 1)) AS month
    FROM f_spans
    WHERE regexp_matches(start, '^[0-9]{4}-(0[1-9]|1[0-2])') AND regexp_matches(stop, '^[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT f.original_id, count(m.month) AS months_worked,
       CASE WHEN count(m.month) > 0 THEN printf('%04d-%02d', (min(m.month) - 1) // 12, (min(m.month) - 1) % 12 + 1) END AS first_month
FROM f_flat f LEFT JOIN f_months m ON m.original_id = f.original_id GROUP BY f.original_id"""
