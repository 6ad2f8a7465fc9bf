-- Raw contribution lines that do not fit the layout.
WITH split_lines AS (
    SELECT *, regexp_replace(line, '\r$', '') AS text, string_split(regexp_replace(line, '\r$', ''), '|') AS f
    FROM bulk_lines
),
checked AS (
    SELECT *,
           CASE WHEN regexp_matches(text, '^\s*$') THEN 'empty'
                WHEN len(f) <> 21 THEN 'field_count'
                WHEN contains(text, '"') THEN 'quote'
                WHEN f[1] = '' THEN 'missing_cmte_id'
                WHEN (f[5] <> '' AND NOT (regexp_matches(f[5], '^-?[0-9]+$') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)) OR (f[21] <> '' AND NOT (regexp_matches(f[21], '^-?[0-9]+$') AND TRY_CAST(f[21] AS BIGINT) IS NOT NULL)) OR (f[15] <> '' AND NOT (regexp_matches(f[15], '^-?[0-9]+$') AND TRY_CAST(f[15] AS INTEGER) IS NOT NULL)) OR (f[18] <> '' AND NOT (regexp_matches(f[18], '^-?[0-9]+$') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL)) THEN 'bad_number'
           END AS reason
    FROM split_lines
)
SELECT line_id, file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
