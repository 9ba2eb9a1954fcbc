"""Flattening: JSON profile documents of two shapes into fixed columns.

The nested shape (``candidate{...}``, ``workexp[...]``) is tried first and the
legacy shape (``name``, ``headline``, ``work_experience[...]``) is the per-field
fallback.  Everything is a projection over one parse of the document: no
shuffle and no Python, so it runs at scan speed on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitae.functions.json import as_array, is_empty_object, parse_document, sub, txt
from vitae.functions.text import with_document_lexemes
from vitae.schema import LEXEME_COUNTS

# Text that casts to boolean true or false once trimmed and lower-cased: the
# non-empty prefixes of true/yes and false/no, plus on, off, of, 1 and 0.
TRUE_WORDS = ["t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"]
FALSE_WORDS = ["f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"]

# Legacy end-date text that marks a job as current, in any letter case.
CURRENT_END_DATE = "(?i)(current|present|ongoing)"

# Identity fields: (output column, nested path, legacy path).
IDENTITY_FIELDS = [
    ("full_name", "$.candidate.full_name", "$.name"),
    ("current_title", "$.candidate.title", "$.headline"),
    ("location", "$.candidate.location_raw", "$.location"),
    ("about_me", "$.candidate.about_me", "$.summary"),
    ("linkedin", "$.candidate.linkedin", "$.linkedin"),
    ("gender", "$.candidate.gender", "$.gender"),
]

DOC = "_doc"
JOBS = "_jobs"


def with_document(df: DataFrame, text: str = "profile") -> DataFrame:
    """Adds the parsed document as a VARIANT column."""
    return df.withColumn(DOC, parse_document(F.col(text)))


def resolved_id(row_id: Column, doc: Column) -> Column:
    """First non-NULL of the row id, the document's ``id`` and its ``original_id``."""
    return F.coalesce(row_id, txt(doc, "$.id"), txt(doc, "$.original_id"))


def resolve_id(src: DataFrame) -> DataFrame:
    """Source rows with ``original_id`` resolved from row id or document fields."""
    doc = parse_document(F.col("profile"))
    return src.select("id", "profile", "label", resolved_id(F.col("id"), doc).alias("original_id"))


def eligible_filter(original_id: Column, profile: Column) -> Column:
    """An id can be resolved and the document is present and not ``{}``."""
    return original_id.isNotNull() & profile.isNotNull() & ~is_empty_object(profile)


def eligible_profiles(src: DataFrame) -> DataFrame:
    """Source rows the sync may flatten; unparseable text is kept for later."""
    return _eligible_docs(src).select("id", "profile", "label", "original_id")


def identity_columns(doc: Column) -> list[Column]:
    """Name, title, location, about text, profile URL and gender."""
    return [F.coalesce(txt(doc, nested), txt(doc, legacy)).alias(name) for name, nested, legacy in IDENTITY_FIELDS]


def joined_text(value: Column) -> Column:
    """A value as one text: array elements joined with ', ', other values as text."""
    elements = as_array(value)
    present = F.array_compact(F.transform(elements, lambda e: F.try_variant_get(e, "$", "string")))
    return F.when(elements.isNotNull(), F.when(F.size(present) > 0, F.array_join(present, ", "))).otherwise(
        F.try_variant_get(value, "$", "string")
    )


def skills_text(doc: Column) -> Column:
    """Skills as one text."""
    return joined_text(sub(doc, "$.skills"))


def work_items(doc: Column) -> Column:
    """The work list: ``workexp`` when the key is present (even as null), else
    ``work_experience``; an array of VARIANT items, or NULL when not an array."""
    return as_array(F.coalesce(sub(doc, "$.workexp"), sub(doc, "$.work_experience")))


def _to_present(item: Column) -> Column:
    raw = txt(item, "$.duration.to_present")
    return F.lower(F.regexp_replace(raw, "^\\s+|\\s+$", ""))


def classify_item(item: Column, pos: Column) -> Column:
    """One work item as a struct: shape, company, title, dates and currency.

    Items with a ``duration`` key are nested: current when ``to_present`` is
    true or ``duration`` has no ``end_date`` key; an unreadable ``to_present``
    gives NULL and fails the profile.  Other items, non-objects included, are
    legacy: current when ``end_date`` is NULL, empty or says current, present
    or ongoing.
    """
    nested = sub(item, "$.duration").isNotNull()
    flag = _to_present(item)
    nested_current = (
        F.when(flag.isin(TRUE_WORDS), F.lit(True))
        .when(flag.isNotNull() & ~flag.isin(FALSE_WORDS), F.lit(None).cast("boolean"))
        .otherwise(sub(item, "$.duration.end_date").isNull())
    )
    end_date = txt(item, "$.end_date")
    legacy_current = end_date.isNull() | (end_date == "") | end_date.rlike(CURRENT_END_DATE)
    return F.struct(
        pos.alias("pos"),
        nested.alias("nested"),
        F.when(nested, txt(item, "$.company.name")).otherwise(txt(item, "$.company")).alias("company"),
        F.when(nested, txt(item, "$.projects[0].role_and_group.title")).otherwise(txt(item, "$.title")).alias("title"),
        F.when(~nested, txt(item, "$.start_date")).alias("start_date"),
        F.when(~nested, end_date).alias("end_date"),
        F.when(nested, nested_current).otherwise(legacy_current).alias("is_current"),
    )


def classified_jobs(doc: Column) -> Column:
    """Every work item classified, in list order."""
    return F.transform(work_items(doc), lambda item, pos: classify_item(item, pos))


def profile_fails(jobs: Column) -> Column:
    """A nested item has an unreadable ``to_present``."""
    return F.coalesce(F.exists(jobs, lambda j: j["is_current"].isNull()), F.lit(False))


def current_job_of(jobs: Column) -> Column:
    """The first current item, or NULL."""
    return F.get(F.filter(jobs, lambda j: j["is_current"]), 0)


def past_experience_of(jobs: Column) -> Column:
    """Non-current items as 'Title at Company', legacy ones with '(start - end)'."""
    past = F.filter(jobs, lambda j: ~j["is_current"])
    texts = F.transform(
        past,
        lambda j: F.concat(
            F.coalesce(j["title"], F.lit("")),
            F.lit(" at "),
            F.coalesce(j["company"], F.lit("")),
            F.when(
                ~j["nested"] & j["start_date"].isNotNull(),
                F.concat(F.lit(" ("), j["start_date"], F.lit(" - "), F.coalesce(j["end_date"], F.lit("")), F.lit(")")),
            ).otherwise(F.lit("")),
        ),
    )
    return F.when(F.size(past) > 0, F.array_join(texts, "; "))


def flatten_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds every flat field, plus ``_failed``, from the parsed document column.

    Expects ``_doc`` (see ``with_document``), ``original_id`` and ``label``.
    The classified work list is computed once and reused by later fields.
    """
    keep = list(keep or [])
    doc = F.col(DOC)
    staged = df.select(
        *keep,
        *identity_columns(doc),
        skills_text(doc).alias("skills"),
        txt(doc, "$.current_company").alias("_top_company"),
        classified_jobs(doc).alias(JOBS),
        doc.isNull().alias("_unparsed"),
    )
    jobs = F.col(JOBS)
    current = current_job_of(jobs)
    return staged.select(
        *keep,
        *[name for name, _, _ in IDENTITY_FIELDS],
        "skills",
        F.coalesce(current["company"], F.col("_top_company")).alias("current_company"),
        F.coalesce(current["title"], F.col("current_title")).alias("current_title_from_workexp"),
        past_experience_of(jobs).alias("past_experience"),
        (F.col("_unparsed") | profile_fails(jobs)).alias("_failed"),
    )


def rows_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without the flag.

    The filter runs inside a generator over a one-row array.  A plain filter
    on a column derived from the parsed document would be pushed below the
    projection that parses it, and the document would be parsed again for
    the filter; the generator keeps the parse in one place.
    """
    columns = [c for c in df.columns if c != flag]
    packed = F.filter(F.array(F.struct(*columns, F.col(flag).alias(flag))), lambda r: F.coalesce(r[flag], F.lit(False)))
    return df.select(F.inline(packed)).drop(flag)


def flatten_rows(src: DataFrame) -> DataFrame:
    """Every source row with its flat fields and two flags, parsed once.

    Output: original_id, id, profile, label, the eleven extracted fields,
    ``_eligible`` (an id resolves and the document is present and not ``{}``)
    and ``_failed`` (the text does not parse or a work item fails).  Search
    text is not built here.
    """
    parsed = with_document(src.select("id", "profile", "label"))
    resolved = parsed.withColumn("original_id", resolved_id(F.col("id"), F.col(DOC)))
    flagged = resolved.withColumn("_eligible", eligible_filter(F.col("original_id"), F.col("profile")))
    return flatten_columns(flagged, keep=["original_id", "id", "profile", "label", "_eligible"])


def good_rows(src: DataFrame) -> DataFrame:
    """Eligible rows that flatten without failing, repeats kept."""
    rows = flatten_rows(src).withColumn("_good", F.col("_eligible") & ~F.col("_failed"))
    return rows_where(rows, "_good").drop("_eligible", "_failed")


def with_search_text(flat: DataFrame) -> DataFrame:
    """Adds ``search_text``, the lexemes of the whole stored document, and how often each occurs."""
    return with_document_lexemes(flat.drop("search_text"), "full_jsonb", "search_text", LEXEME_COUNTS)


def flat_projection(rows: DataFrame) -> DataFrame:
    """Flat columns of ``flatten_rows`` output, without search text."""
    return rows.select(
        "original_id",
        *[name for name, _, _ in IDENTITY_FIELDS],
        "skills",
        "current_company",
        "current_title_from_workexp",
        "past_experience",
        F.col("profile").alias("full_jsonb"),
        "label",
    )


def flatten_profiles(src: DataFrame) -> DataFrame:
    """One flat row per eligible, non-failing source row; repeats kept."""
    flat = with_search_text(flat_projection(good_rows(src)))
    return flat.select(
        "original_id",
        *[name for name, _, _ in IDENTITY_FIELDS],
        "skills",
        "current_company",
        "current_title_from_workexp",
        "past_experience",
        "full_jsonb",
        "search_text",
        "label",
    )


def _eligible_docs(src: DataFrame) -> DataFrame:
    parsed = with_document(src.select("id", "profile", "label"))
    resolved = parsed.withColumn("original_id", resolved_id(F.col("id"), F.col(DOC)))
    flagged = resolved.withColumn("_eligible", eligible_filter(F.col("original_id"), F.col("profile")))
    return rows_where(flagged, "_eligible")


def extract_identity(src: DataFrame) -> DataFrame:
    """original_id and the six identity fields per eligible row."""
    return _eligible_docs(src).select("original_id", *identity_columns(F.col(DOC)))


def flatten_skills(src: DataFrame) -> DataFrame:
    """original_id and the joined skills text per eligible row."""
    return _eligible_docs(src).select("original_id", skills_text(F.col(DOC)).alias("skills"))


def work_history(src: DataFrame) -> DataFrame:
    """One row per work item: original_id, pos and the item as JSON text."""
    items = _eligible_docs(src).select("original_id", work_items(F.col(DOC)).alias("items"))
    return items.select("original_id", F.posexplode("items").alias("pos", "item")).select(
        "original_id", F.col("pos").cast("int").alias("pos"), F.to_json("item").alias("job")
    )


def _jobs(src: DataFrame) -> DataFrame:
    docs = _eligible_docs(src)
    return docs.select("original_id", F.explode(classified_jobs(F.col(DOC))).alias("j")).select(
        "original_id", "j.*"
    )


def classify_nested_jobs(src: DataFrame) -> DataFrame:
    """Nested-shape items: company name, first project title, currency."""
    return _jobs(src).filter("nested").select(
        "original_id", F.col("pos").cast("int").alias("pos"), "company", "title", "is_current"
    )


def classify_legacy_jobs(src: DataFrame) -> DataFrame:
    """Legacy-shape items (and non-object items): text fields and currency."""
    return _jobs(src).filter(~F.col("nested")).select(
        "original_id",
        F.col("pos").cast("int").alias("pos"),
        "company",
        "title",
        "start_date",
        "end_date",
        "is_current",
    )


def _non_failing_jobs(src: DataFrame) -> DataFrame:
    docs = _eligible_docs(src).select(
        "original_id", "id", "profile", "label", classified_jobs(F.col(DOC)).alias(JOBS), F.col(DOC)
    )
    flagged = docs.withColumn("_good", F.col(DOC).isNotNull() & ~profile_fails(F.col(JOBS)))
    return rows_where(flagged, "_good")


def current_job(src: DataFrame) -> DataFrame:
    """The first current work item of each non-failing eligible row."""
    cur = _non_failing_jobs(src).select("original_id", current_job_of(F.col(JOBS)).alias("c"))
    return cur.filter(F.col("c").isNotNull()).select(
        "original_id", F.col("c.pos").cast("int").alias("pos"), "c.company", "c.title"
    )


def current_position(src: DataFrame) -> DataFrame:
    """Current company and title with independent top-level fallbacks."""
    return good_rows(src).select("original_id", "current_company", "current_title_from_workexp")


def past_experience(src: DataFrame) -> DataFrame:
    """Past jobs of each non-failing eligible row as one text."""
    return good_rows(src).select("original_id", "past_experience")


# ----------------------------------------------------------------------------
# DuckDB SQL stating the same results, used to check these jobs.

_FLAT_TEMPLATE = "flat_profiles.sql"
SOURCE_RELATION = (
    "(SELECT id, profile, label, CAST(NULL AS STRUCT(seq BIGINT, ts TIMESTAMPTZ, op VARCHAR)) AS extra "
    "FROM profile_source)"
)
CHANGE_RELATION = (
    "(SELECT id, profile, label, {'seq': seq, 'ts': ts, 'op': op} AS extra "
    "FROM (SELECT DISTINCT ON (seq) * FROM profile_changes ORDER BY seq))"
)


def flat_sql(tail: str, changes: bool = False) -> str:
    """DuckDB SQL: the flat-table chain over profile_source (names ``f_*``),
    optionally the same chain over distinct changes (``c_*``), then ``tail``."""
    from pathlib import Path

    template = (Path(__file__).with_name(_FLAT_TEMPLATE)).read_text()
    chains = [template.replace("__P__", "f_").replace("__SOURCE__", SOURCE_RELATION)]
    if changes:
        chains.append(template.replace("__P__", "c_").replace("__SOURCE__", CHANGE_RELATION))
    return "WITH\n" + ",\n".join(chains) + "\n" + tail


RESOLVE_PROFILE_ID_SQL = "SELECT id, profile, label, original_id FROM f_resolved"
ELIGIBLE_PROFILES_SQL = "SELECT id, profile, label, original_id FROM f_eligible"
EXTRACT_IDENTITY_SQL = (
    "SELECT original_id, full_name, current_title, location, about_me, linkedin, gender FROM f_profiles"
)
FLATTEN_SKILLS_SQL = "SELECT original_id, skills FROM f_profiles"
CLASSIFY_NESTED_JOBS_SQL = """, f_jobs AS (
    SELECT original_id, jobs FROM f_rated
)
SELECT original_id, CAST(pos AS INTEGER) AS pos, j.company AS company, j.title AS title, j.is_current AS is_current
FROM (SELECT original_id, generate_subscripts(jobs, 1) - 1 AS pos, unnest(jobs) AS j FROM f_jobs)
WHERE j.nested"""
CLASSIFY_LEGACY_JOBS_SQL = """, f_jobs AS (
    SELECT original_id, jobs FROM f_rated
)
SELECT original_id, CAST(pos AS INTEGER) AS pos, j.company AS company, j.title AS title,
       j.start_date AS start_date, j.end_date AS end_date, j.is_current AS is_current
FROM (SELECT original_id, generate_subscripts(jobs, 1) - 1 AS pos, unnest(jobs) AS j FROM f_jobs)
WHERE NOT j.nested"""
CURRENT_JOB_SQL = """, f_cur AS (
    SELECT original_id,
           list_position(list_transform(jobs, lambda c: c.is_current), TRUE) - 1 AS pos,
           list_filter(jobs, lambda c: c.is_current)[1] AS c
    FROM f_rated
    WHERE doc IS NOT NULL AND NOT list_bool_or(list_transform(jobs, lambda c: c.is_current IS NULL))
)
SELECT original_id, CAST(pos AS INTEGER) AS pos, c.company AS company, c.title AS title FROM f_cur WHERE c IS NOT NULL"""
PAST_EXPERIENCE_SQL = "SELECT original_id, past_experience FROM f_flat_rows WHERE NOT COALESCE(failed, FALSE)"
CURRENT_POSITION_SQL = (
    "SELECT original_id, current_company, current_title_from_workexp FROM f_flat_rows WHERE NOT COALESCE(failed, FALSE)"
)
DEDUPE_PROFILES_SQL = """SELECT original_id, id, profile, label FROM (
    SELECT *, row_number() OVER (PARTITION BY original_id ORDER BY id IS NULL, profile, label IS NOT NULL, label) AS rn
    FROM f_flat_rows WHERE NOT COALESCE(failed, FALSE)
) WHERE rn = 1"""
SCAN_PROFILES_SQL = """SELECT id, profile, label,
       CASE WHEN doc IS NULL THEN NULL ELSE CASE json_type(doc)
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS doc_type
FROM f_src"""
