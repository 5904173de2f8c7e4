"""DuckDB SQL equivalents of the queries in :mod:`tallygrove.queries.csv_folders`."""

_WITH_LISTED = r"""
WITH listed AS (
    SELECT DISTINCT *, regexp_replace(file_path, '/?[^/]*$', '') AS folder FROM csv_lines
    WHERE regexp_matches(file_path, '(^|/)[^./][^/]*\.csv$')
)"""

CSV_DISCOVER = f"""{_WITH_LISTED}
SELECT file_path, folder, row_number() OVER (PARTITION BY folder ORDER BY file_path)::INT AS file_rank,
       count(*) AS n_lines
FROM listed GROUP BY file_path, folder
"""

CSV_BAD_LINES = f"""{_WITH_LISTED}, measured AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
           len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS n_fields
    FROM listed WHERE trim(line_text, ' ') != ''
)
SELECT file_path, line_no, line_text,
       CASE WHEN row_number() OVER in_file > 1 AND NOT first(is_well_quoted) OVER in_file THEN 'header'
            WHEN NOT is_well_quoted THEN 'quoting'
            WHEN n_fields > first(n_fields) OVER in_file THEN 'too_many_fields' END AS reason
FROM measured WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no) QUALIFY reason IS NOT NULL
"""
