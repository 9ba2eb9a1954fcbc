-- DuckDB SQL stating the flat profile table, as a template of common table
-- expressions: __SOURCE__ is a relation (id, profile, label, extra) and every
-- name is prefixed with __P__, so one query can hold several chains.  The
-- chain ends in __P__flat_rows (every eligible row, with ``failed``) and
-- __P__flat (one row per original_id of a non-failing eligible document; the
-- dedupe winner has its own id, then the smallest profile text, then the
-- smallest label with NULL first).  Search lexemes are not computed here.
__P__src AS (
    SELECT id, profile, label, extra, CASE WHEN json_valid(profile) THEN profile END AS doc
    FROM __SOURCE__
),
__P__resolved AS (
    SELECT id, profile, label, extra, doc,
           COALESCE(id, json_extract_string(doc, '$.id'), json_extract_string(doc, '$.original_id')) AS original_id
    FROM __P__src
),
__P__eligible AS (
    SELECT * FROM __P__resolved
    WHERE original_id IS NOT NULL AND profile IS NOT NULL
      AND NOT regexp_matches(profile, '^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$')
),
__P__listed AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.workexp') IS NOT NULL THEN json_extract(doc, '$.workexp')
                ELSE json_extract(doc, '$.work_experience') END AS work
    FROM __P__eligible
),
__P__items AS (
    SELECT *,
           CASE WHEN json_type(work) = 'ARRAY' THEN json_extract(work, '$[*]') ELSE [] END AS jobs_json
    FROM __P__listed
),
__P__classified AS (
    SELECT *,
           list_transform(jobs_json, lambda j: {
               'nested': json_type(j, '$.duration') IS NOT NULL,
               'company': CASE WHEN json_type(j, '$.duration') IS NOT NULL
                               THEN json_extract_string(j, '$.company.name')
                               ELSE json_extract_string(j, '$.company') END,
               'title': CASE WHEN json_type(j, '$.duration') IS NOT NULL
                             THEN json_extract_string(j, '$.projects[0].role_and_group.title')
                             ELSE json_extract_string(j, '$.title') END,
               'start_date': json_extract_string(j, '$.start_date'),
               'end_date': json_extract_string(j, '$.end_date'),
               'flag': lower(regexp_replace(json_extract_string(j, '$.duration.to_present'), '^\s+|\s+$', '', 'g')),
               'end_absent': json_type(j, '$.duration.end_date') IS NULL
           }) AS raw_jobs
    FROM __P__items
),
__P__rated AS (
    SELECT *,
           list_transform(raw_jobs, lambda c: {
               'nested': c.nested, 'company': c.company, 'title': c.title,
               'start_date': c.start_date, 'end_date': c.end_date,
               'is_current': CASE
                   WHEN c.nested THEN CASE
                       WHEN c.flag IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN TRUE
                       WHEN c.flag IS NOT NULL AND c.flag NOT IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN NULL
                       ELSE c.end_absent END
                   ELSE c.end_date IS NULL OR c.end_date = '' OR regexp_matches(c.end_date, '(?i)(current|present|ongoing)')
               END
           }) AS jobs
    FROM __P__classified
),
__P__profiles AS (
    SELECT original_id, id, profile, label, extra,
           COALESCE(json_extract_string(doc, '$.candidate.full_name'), json_extract_string(doc, '$.name')) AS full_name,
           COALESCE(json_extract_string(doc, '$.candidate.title'), json_extract_string(doc, '$.headline')) AS current_title,
           COALESCE(json_extract_string(doc, '$.candidate.location_raw'), json_extract_string(doc, '$.location')) AS location,
           COALESCE(json_extract_string(doc, '$.candidate.about_me'), json_extract_string(doc, '$.summary')) AS about_me,
           COALESCE(json_extract_string(doc, '$.candidate.linkedin'), json_extract_string(doc, '$.linkedin')) AS linkedin,
           COALESCE(json_extract_string(doc, '$.candidate.gender'), json_extract_string(doc, '$.gender')) AS gender,
           CASE WHEN json_type(doc, '$.skills') = 'ARRAY' THEN
                    CASE WHEN len(list_filter(json_extract(doc, '$.skills[*]'), lambda e: json_type(e) <> 'NULL')) > 0
                         THEN array_to_string(list_transform(list_filter(json_extract(doc, '$.skills[*]'),
                                                                         lambda e: json_type(e) <> 'NULL'),
                                                             lambda e: json_extract_string(e, '$')), ', ') END
                ELSE json_extract_string(doc, '$.skills') END AS skills,
           json_extract_string(doc, '$.current_company') AS top_company,
           list_filter(jobs, lambda c: c.is_current)[1] AS cur,
           list_filter(jobs, lambda c: NOT c.is_current) AS past,
           doc IS NULL OR list_bool_or(list_transform(jobs, lambda c: c.is_current IS NULL)) AS failed
    FROM __P__rated
),
__P__flat_rows AS (
    SELECT original_id, id, profile, label, extra, failed,
           full_name, current_title, location, about_me, linkedin, gender, skills,
           COALESCE(cur.company, top_company) AS current_company,
           COALESCE(cur.title, current_title) AS current_title_from_workexp,
           CASE WHEN len(past) > 0 THEN array_to_string(list_transform(past, lambda c:
                    COALESCE(c.title, '') || ' at ' || COALESCE(c.company, '') ||
                    CASE WHEN NOT c.nested AND c.start_date IS NOT NULL
                         THEN ' (' || c.start_date || ' - ' || COALESCE(c.end_date, '') || ')' ELSE '' END), '; ')
           END AS past_experience,
           profile AS full_jsonb
    FROM __P__profiles
),
__P__flat AS (
    SELECT original_id, full_name, current_title, location, about_me, linkedin, gender, skills,
           current_company, current_title_from_workexp, past_experience, full_jsonb, label
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY original_id
                   ORDER BY id IS NULL, profile, label IS NOT NULL, label) AS rn
        FROM __P__flat_rows
        WHERE NOT COALESCE(failed, FALSE)
    ) WHERE rn = 1
)
