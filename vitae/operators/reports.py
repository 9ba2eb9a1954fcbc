"""Data-quality reports over the source and flat tables.

Counts are one aggregation each (partial then final); two-table counts
aggregate a union of both inputs instead of joining one-row results.  Top-k
reports plan as a partial aggregate, one exchange and TakeOrderedAndProject.
Percentages round half up to two decimals and are NULL on an empty table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitae.functions.json import is_empty_object, txt
from vitae.operators.flatten import DOC, resolved_id, rows_where, with_document
from vitae.operators.sync import KEY

PROFILED_COLUMNS = ["full_name", "current_title", "location", "gender", "current_company", "label"]


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _pct(part: Column, total: Column) -> Column:
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.round(ratio, 2).cast("decimal(5,2)")


def _has_text(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def count_reconciliation(src: DataFrame, flat: DataFrame) -> DataFrame:
    """Source documents that are not NULL ({} included) against flat rows."""
    both = src.select(F.col("profile").isNotNull().cast("int").alias("s"), F.lit(0).alias("t")).unionByName(
        flat.select(F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    sums = both.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_count"),
    )
    return sums.select(
        F.lit("Source vs Target Count").alias("check_name"),
        "source_count",
        "target_count",
        (F.col("source_count") - F.col("target_count")).alias("difference"),
    )


def _missing_rows(src: DataFrame, flat: DataFrame) -> DataFrame:
    present = with_document(src.filter(F.col("profile").isNotNull() & ~is_empty_object(F.col("profile"))))
    doc = F.col(DOC)
    keyed = present.select(
        resolved_id(F.col("id"), doc).alias("missing_original_id"), txt(doc, "$.name").alias("profile_name")
    )
    keyed = rows_where(keyed.withColumn("_keyed", F.col("missing_original_id").isNotNull()), "_keyed")
    targets = flat.select(F.col(KEY).alias("missing_original_id"))
    targets = rows_where(targets.withColumn("_keyed", F.col("missing_original_id").isNotNull()), "_keyed")
    return keyed.join(targets, "missing_original_id", "left_anti")


def missing_count(src: DataFrame, flat: DataFrame) -> DataFrame:
    """Non-empty source documents whose resolved id has no flat row."""
    return _missing_rows(src, flat).agg(
        F.lit("Documents missing from the flat table").alias("check_name"), F.count(F.lit(1)).cast("bigint").alias("missing_count")
    )


def missing_profiles(src: DataFrame, flat: DataFrame, n: int = 10) -> DataFrame:
    """A sample of those documents: id and top-level ``name``."""
    return _missing_rows(src, flat).orderBy(
        F.col("missing_original_id").asc(), F.col("profile_name").asc_nulls_first()
    ).limit(n)


def _missing_name() -> Column:
    return F.col("full_name").isNull() | (F.col("full_name") == "")


def missing_name_count(flat: DataFrame) -> DataFrame:
    """Flat rows whose name is NULL or empty."""
    return flat.agg(F.lit("Profiles with Missing Essential Data").alias("check_name"), _count(_missing_name()).alias("count"))


def missing_name_sample(flat: DataFrame, n: int = 10) -> DataFrame:
    """The n such rows with the smallest ids."""
    return (
        flat.filter(_missing_name())
        .select(KEY, "full_name", "current_company", "current_title_from_workexp")
        .orderBy(F.col(KEY).asc_nulls_first())
        .limit(n)
    )


def current_job_coverage(flat: DataFrame) -> DataFrame:
    """Rows with a current company and with a current title."""
    return flat.agg(
        F.lit("Profiles with Current Job Info").alias("check_name"),
        F.count("current_company").cast("bigint").alias("with_current_company"),
        F.count("current_title_from_workexp").cast("bigint").alias("with_current_title"),
        F.count(F.lit(1)).cast("bigint").alias("total_profiles"),
    )


def work_experience_sample(flat: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest-id rows with a current company or past jobs."""
    rows = flat.filter(F.col("current_company").isNotNull() | F.col("past_experience").isNotNull())
    return (
        rows.select(
            KEY,
            "full_name",
            "current_company",
            "current_title_from_workexp",
            F.when(F.col("past_experience").isNotNull(), "Yes").otherwise("No").alias("has_past_experience"),
        )
        .orderBy(F.col(KEY).asc_nulls_first())
        .limit(n)
    )


def duplicate_ids(rows: DataFrame) -> DataFrame:
    """Rows minus distinct non-NULL ids; every NULL id counts as a duplicate."""
    return rows.agg(
        F.lit("Duplicate Original IDs").alias("check_name"),
        (F.count(F.lit(1)) - F.count_distinct(F.col(KEY))).cast("bigint").alias("duplicates"),
    )


def skills_coverage(flat: DataFrame) -> DataFrame:
    """Rows with non-empty skills, as a count and a percentage."""
    sums = flat.agg(_count(_has_text("skills")).alias("profiles_with_skills"), F.count(F.lit(1)).cast("bigint").alias("total_profiles"))
    return sums.select(
        F.lit("Skills Statistics").alias("report_name"),
        "profiles_with_skills",
        "total_profiles",
        _pct(F.col("profiles_with_skills"), F.col("total_profiles")).alias("percentage_with_skills"),
    )


def skill_pieces(flat: DataFrame) -> DataFrame:
    """Every comma-separated piece of every skills text, spaces trimmed."""
    pieces = flat.filter(_has_text("skills")).select(F.explode(F.split(F.col("skills"), ",")).alias("piece"))
    trimmed = pieces.select(F.trim(F.col("piece")).alias("skill"))
    return trimmed.filter(F.col("skill") != "")


def top_skills(flat: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent skill pieces; ties by skill in code point order."""
    counts = skill_pieces(flat).groupBy("skill").agg(F.count(F.lit(1)).cast("bigint").alias("frequency"))
    return counts.orderBy(F.col("frequency").desc(), F.col("skill").asc()).limit(k)


def approx_top_skills(flat: DataFrame, k: int = 20, max_items: int = 10000) -> DataFrame:
    """The most frequent skill pieces from one bounded-memory sketch pass."""
    top = skill_pieces(flat).agg(F.expr(f"approx_top_k(skill, {k}, {max_items})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("skill"), F.col("t.count").cast("bigint").alias("frequency")
    )


def _top_values(flat: DataFrame, column: str, out: str, k: int) -> DataFrame:
    rows = flat.filter(_has_text(column))
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(column).asc()).limit(k)


def top_companies(flat: DataFrame, k: int = 20) -> DataFrame:
    """Current companies with the most profiles."""
    return _top_values(flat, "current_company", "employee_count", k)


def top_locations(flat: DataFrame, k: int = 15) -> DataFrame:
    """Locations with the most profiles."""
    return _top_values(flat, "location", "profile_count", k)


def search_text_coverage(flat: DataFrame) -> DataFrame:
    """Rows with and without a search vector."""
    return flat.agg(
        F.lit("Search Text Status").alias("check_name"),
        F.count(F.lit(1)).cast("bigint").alias("total_profiles"),
        F.count("search_text").cast("bigint").alias("profiles_with_search_text"),
        _count(F.col("search_text").isNull()).alias("profiles_without_search_text"),
    )


def completeness_pct(flat: DataFrame) -> DataFrame:
    """Percent of rows carrying each main field; only skills treats '' as missing."""
    sums = flat.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("full_name").alias("name"),
        F.count("current_title").alias("title"),
        F.count("location").alias("location"),
        F.count("about_me").alias("about"),
        F.count("linkedin").alias("linkedin"),
        F.count_if(_has_text("skills")).alias("skills"),
    )
    n = F.col("n")
    return sums.select(
        F.lit("Data Completeness").alias("report_name"),
        _pct(F.col("name"), n).alias("pct_with_name"),
        _pct(F.col("title"), n).alias("pct_with_title"),
        _pct(F.col("location"), n).alias("pct_with_location"),
        _pct(F.col("about"), n).alias("pct_with_about_me"),
        _pct(F.col("linkedin"), n).alias("pct_with_linkedin"),
        _pct(F.col("skills"), n).alias("pct_with_skills"),
    )


def completeness_counts(flat: DataFrame) -> DataFrame:
    """Rows with names, companies and skills; the first three are the
    post-backfill summary."""
    return flat.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_profiles"),
        F.count("full_name").cast("bigint").alias("with_names"),
        F.count("current_company").cast("bigint").alias("with_companies"),
        _count(_has_text("skills")).alias("with_skills"),
    )


#: Reports that count a fixed set of columns, and these columns.
COUNTED_COLUMNS = [
    *[("completeness_counts", c) for c in ("total_profiles", "with_names", "with_companies", "with_skills")],
    *[("completeness_pct", f"pct_with_{c}") for c in ("name", "title", "location", "about_me", "linkedin", "skills")],
]


def report_values(flat: DataFrame) -> DataFrame:
    """``report`` and ``value`` for everything that a report counts a flat row for.

    Counting the rows of the result gives the frequencies of ``top_skills``, ``top_companies``
    and ``top_locations`` for all values, and the counts behind the completeness reports.
    """
    held = {
        "total_profiles": F.lit(True),
        "with_names": F.col("full_name").isNotNull(),
        "with_companies": F.col("current_company").isNotNull(),
        "with_skills": _has_text("skills"),
        "pct_with_name": F.col("full_name").isNotNull(),
        "pct_with_title": F.col("current_title").isNotNull(),
        "pct_with_location": F.col("location").isNotNull(),
        "pct_with_about_me": F.col("about_me").isNotNull(),
        "pct_with_linkedin": F.col("linkedin").isNotNull(),
        "pct_with_skills": _has_text("skills"),
    }

    def counted(report: str, value: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), value.alias("value"))

    single = [counted(report, F.when(held[column], F.lit(column))) for report, column in COUNTED_COLUMNS]
    single += [
        counted("top_companies", F.when(_has_text("current_company"), F.col("current_company"))),
        counted("top_locations", F.when(_has_text("location"), F.col("location"))),
    ]
    pieces = F.transform(F.split("skills", ","), lambda piece: counted("top_skills", F.nullif(F.trim(piece), F.lit(""))))
    values = F.concat(F.array(*single), F.coalesce(pieces, F.array().cast("array<struct<report string, value string>>")))
    return flat.select(F.explode(values).alias("v")).select("v.report", "v.value").filter(F.col("value").isNotNull())


def related_skills(flat: DataFrame) -> DataFrame:
    """How many profiles list two skills together, and each of them at all.

    A skill that a profile repeats counts once.  Pairs are formed inside a row and counted
    before the shuffle.
    """
    pieces = F.transform(F.split("skills", ","), lambda piece: F.trim(piece))
    listed = flat.select(F.array_sort(F.array_distinct(F.filter(pieces, lambda piece: piece != ""))).alias("skills"))
    single = listed.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    pairs = listed.select("skills", F.posexplode("skills").alias("pos", "skill_a"))
    pairs = pairs.select("skill_a", F.explode(F.slice("skills", F.col("pos") + 2, F.size("skills"))).alias("skill_b"))
    counts = pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("profiles"))
    for side in ("a", "b"):
        counts = counts.join(single.select(F.col("skill").alias(f"skill_{side}"), F.col("n").alias(f"profiles_{side}")), f"skill_{side}")
    return counts.select("skill_a", "skill_b", "profiles", "profiles_a", "profiles_b")


def label_status(flat: DataFrame) -> DataFrame:
    """Every row with 'No Label' or 'Has Label: <label>', in id order."""
    status = F.when(F.col("label").isNull(), "No Label").otherwise(F.concat(F.lit("Has Label: "), F.col("label")))
    return flat.select(KEY, "full_name", "current_company", "skills", "label", status.alias("label_status")).orderBy(
        F.col(KEY).asc_nulls_first()
    )


def label_coverage(flat: DataFrame) -> DataFrame:
    """Rows with and without a label ('' is a label)."""
    return flat.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_profiles"),
        F.count("label").cast("bigint").alias("profiles_with_labels"),
        _count(F.col("label").isNull()).alias("profiles_without_labels"),
    )


def column_profile(flat: DataFrame, columns: list[str] | None = None, top: int = 5) -> DataFrame:
    """Per column: exact distinct count and its ``top`` most common values.

    One unpivot feeds one ``(column, value)`` count; distinct counts and ranks
    come from that small result, so the table is read once.
    """
    columns = columns or PROFILED_COLUMNS
    cells = flat.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.*")
    counts = cells.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency")
    )
    # row_number <= top plans as a per-partition group limit before the
    # exchange, so no column's values meet in one task; the distinct counts
    # are a separate aggregate with one row per profiled column.
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())),
    ).filter(F.col("rank") <= top)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    return ranked.join(F.broadcast(distinct), "column_name").select(
        "column_name", "n_distinct", F.col("rank").cast("int").alias("rank"), "value", "frequency"
    )


def approx_distinct_values(flat: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column from HyperLogLog++ sketches."""
    columns = columns or PROFILED_COLUMNS
    sums = flat.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in columns])
    stacked = sums.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in columns])).alias("x")
    )
    return stacked.select("x.column_name", F.col("x.n").cast("double").alias("n_distinct_estimate"))


def label_completeness(flat: DataFrame) -> DataFrame:
    """Per batch label (NULL included): profiles and the percent with a name,
    a title, non-empty skills and a current company.  Labels are compared
    exactly; one partial-then-final aggregation."""
    sums = flat.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("full_name").alias("names"),
        F.count("current_title").alias("titles"),
        F.count_if(_has_text("skills")).alias("skills"),
        F.count("current_company").alias("companies"),
    )
    n = F.col("n")
    return sums.select(
        "label",
        n.cast("bigint").alias("total_profiles"),
        _pct(F.col("names"), n).alias("pct_with_name"),
        _pct(F.col("titles"), n).alias("pct_with_title"),
        _pct(F.col("skills"), n).alias("pct_with_skills"),
        _pct(F.col("companies"), n).alias("pct_with_current_company"),
    )


def recent_update_stats(flat: DataFrame, now: dt.datetime, window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Rows updated (not first inserted) in the window before ``now``, and the
    mean seconds from creation to last update."""
    since = F.lit(now - window).cast("timestamp")
    rows = flat.filter((F.col("last_updated") > since) & (F.col("created_at") != F.col("last_updated")))
    seconds = (F.unix_micros("last_updated") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return rows.agg(
        F.lit("Trigger Performance Check").alias("metric"),
        F.count(F.lit(1)).cast("bigint").alias("profiles_updated_last_hour"),
        F.avg(seconds).cast("double").alias("avg_processing_time_seconds"),
    )


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results over the flat-table chain of
# ``flatten.flat_sql`` (``f_flat`` is the flat table, ``f_resolved`` the
# source with resolved ids).  Percentages round half up in integer arithmetic.


def _pct_sql(part: str, total: str = "count(*)") -> str:
    return (
        f"CASE WHEN {total} > 0 THEN CAST(((20000 * ({part}) + {total}) // (2 * {total})) / 100.0 AS DECIMAL(5,2)) END"
    )


_NON_EMPTY = "profile IS NOT NULL AND NOT regexp_matches(profile, '^[ \\t\\n\\r]*\\{[ \\t\\n\\r]*\\}[ \\t\\n\\r]*$')"
_MISSING_ROWS = f"""SELECT original_id AS missing_original_id, json_extract_string(doc, '$.name') AS profile_name
FROM f_resolved
WHERE {_NON_EMPTY} AND original_id IS NOT NULL
  AND original_id NOT IN (SELECT original_id FROM f_flat WHERE original_id IS NOT NULL)"""

COUNT_RECONCILIATION_SQL = """SELECT 'Source vs Target Count' AS check_name,
       CAST((SELECT count(*) FROM profile_source WHERE profile IS NOT NULL) AS BIGINT) AS source_count,
       CAST((SELECT count(*) FROM f_flat) AS BIGINT) AS target_count,
       CAST((SELECT count(*) FROM profile_source WHERE profile IS NOT NULL) - (SELECT count(*) FROM f_flat) AS BIGINT)
           AS difference"""
MISSING_COUNT_SQL = f"SELECT 'Documents missing from the flat table' AS check_name, CAST(count(*) AS BIGINT) AS missing_count FROM ({_MISSING_ROWS})"
MISSING_PROFILES_SQL = f"SELECT * FROM ({_MISSING_ROWS}) ORDER BY missing_original_id, profile_name NULLS FIRST LIMIT 10"
MISSING_NAME_COUNT_SQL = """SELECT 'Profiles with Missing Essential Data' AS check_name, CAST(count(*) AS BIGINT) AS count
FROM f_flat WHERE full_name IS NULL OR full_name = ''"""
MISSING_NAME_SAMPLE_SQL = """SELECT original_id, full_name, current_company, current_title_from_workexp
FROM f_flat WHERE full_name IS NULL OR full_name = '' ORDER BY original_id LIMIT 10"""
CURRENT_JOB_COVERAGE_SQL = """SELECT 'Profiles with Current Job Info' AS check_name,
       CAST(count(current_company) AS BIGINT) AS with_current_company,
       CAST(count(current_title_from_workexp) AS BIGINT) AS with_current_title,
       CAST(count(*) AS BIGINT) AS total_profiles
FROM f_flat"""
WORK_EXPERIENCE_SAMPLE_SQL = """SELECT original_id, full_name, current_company, current_title_from_workexp,
       CASE WHEN past_experience IS NOT NULL THEN 'Yes' ELSE 'No' END AS has_past_experience
FROM f_flat WHERE current_company IS NOT NULL OR past_experience IS NOT NULL ORDER BY original_id LIMIT 10"""
DUPLICATE_IDS_SQL = """SELECT 'Duplicate Original IDs' AS check_name,
       CAST(count(*) - count(DISTINCT original_id) AS BIGINT) AS duplicates
FROM f_flat_rows WHERE NOT COALESCE(failed, FALSE)"""
SKILLS_COVERAGE_SQL = f"""SELECT 'Skills Statistics' AS report_name,
       CAST(count(*) FILTER (WHERE skills IS NOT NULL AND skills <> '') AS BIGINT) AS profiles_with_skills,
       CAST(count(*) AS BIGINT) AS total_profiles,
       {_pct_sql("count(*) FILTER (WHERE skills IS NOT NULL AND skills <> '')")} AS percentage_with_skills
FROM f_flat"""
TOP_SKILLS_SQL = """SELECT skill, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT trim(unnest(string_split(skills, ','))) AS skill FROM f_flat WHERE skills IS NOT NULL AND skills <> '')
WHERE skill <> ''
GROUP BY skill ORDER BY frequency DESC, skill LIMIT 20"""
RELATED_SKILLS_SQL = """, f_skills AS (
    SELECT DISTINCT original_id, skill
    FROM (SELECT original_id, trim(unnest(string_split(skills, ','))) AS skill FROM f_flat WHERE skills <> '')
    WHERE skill <> ''
), f_skill_counts AS (SELECT skill, count(*) AS n FROM f_skills GROUP BY skill)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS profiles, any_value(x.n) AS profiles_a, any_value(y.n) AS profiles_b
FROM f_skills a JOIN f_skills b ON a.original_id = b.original_id AND a.skill < b.skill
JOIN f_skill_counts x ON x.skill = a.skill JOIN f_skill_counts y ON y.skill = b.skill
GROUP BY a.skill, b.skill"""
TOP_COMPANIES_SQL = """SELECT current_company, CAST(count(*) AS BIGINT) AS employee_count
FROM f_flat WHERE current_company IS NOT NULL AND current_company <> ''
GROUP BY current_company ORDER BY employee_count DESC, current_company LIMIT 20"""
TOP_LOCATIONS_SQL = """SELECT location, CAST(count(*) AS BIGINT) AS profile_count
FROM f_flat WHERE location IS NOT NULL AND location <> ''
GROUP BY location ORDER BY profile_count DESC, location LIMIT 15"""
COMPLETENESS_PCT_SQL = f"""SELECT 'Data Completeness' AS report_name,
       {_pct_sql("count(full_name)")} AS pct_with_name,
       {_pct_sql("count(current_title)")} AS pct_with_title,
       {_pct_sql("count(location)")} AS pct_with_location,
       {_pct_sql("count(about_me)")} AS pct_with_about_me,
       {_pct_sql("count(linkedin)")} AS pct_with_linkedin,
       {_pct_sql("count(*) FILTER (WHERE skills IS NOT NULL AND skills <> '')")} AS pct_with_skills
FROM f_flat"""
COMPLETENESS_COUNTS_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_profiles,
       CAST(count(full_name) AS BIGINT) AS with_names,
       CAST(count(current_company) AS BIGINT) AS with_companies,
       CAST(count(*) FILTER (WHERE skills IS NOT NULL AND skills <> '') AS BIGINT) AS with_skills
FROM f_flat"""
BACKFILL_REPORT_SQL = f"""SELECT source_count, target_count, source_count - target_count AS failed_count,
       source_count - target_count > 0 AS warning
FROM (SELECT CAST((SELECT count(*) FROM profile_source WHERE {_NON_EMPTY}) AS BIGINT) AS source_count,
             CAST((SELECT count(*) FROM f_flat) AS BIGINT) AS target_count)"""
LABEL_STATUS_SQL = """SELECT original_id, full_name, current_company, skills, label,
       CASE WHEN label IS NULL THEN 'No Label' ELSE 'Has Label: ' || label END AS label_status
FROM f_flat ORDER BY original_id"""
LABEL_COVERAGE_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_profiles,
       CAST(count(label) AS BIGINT) AS profiles_with_labels,
       CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS profiles_without_labels
FROM f_flat"""
COLUMN_PROFILE_SQL = """, f_cells AS (
    SELECT 'full_name' AS column_name, full_name AS value FROM f_flat
    UNION ALL SELECT 'current_title', current_title FROM f_flat
    UNION ALL SELECT 'location', location FROM f_flat
    UNION ALL SELECT 'gender', gender FROM f_flat
    UNION ALL SELECT 'current_company', current_company FROM f_flat
    UNION ALL SELECT 'label', label FROM f_flat
), f_counts AS (
    SELECT column_name, value, count(*) AS frequency FROM f_cells WHERE value IS NOT NULL GROUP BY column_name, value
), f_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS rank,
           count(*) OVER (PARTITION BY column_name) AS n_distinct
    FROM f_counts
)
SELECT column_name, CAST(n_distinct AS BIGINT) AS n_distinct, CAST(rank AS INTEGER) AS rank, value,
       CAST(frequency AS BIGINT) AS frequency
FROM f_ranked WHERE rank <= 5"""
LABEL_COMPLETENESS_SQL = f"""SELECT label, CAST(count(*) AS BIGINT) AS total_profiles,
       {_pct_sql("count(full_name)")} AS pct_with_name,
       {_pct_sql("count(current_title)")} AS pct_with_title,
       {_pct_sql("count(*) FILTER (WHERE skills IS NOT NULL AND skills <> '')")} AS pct_with_skills,
       {_pct_sql("count(current_company)")} AS pct_with_current_company
FROM f_flat GROUP BY label"""
