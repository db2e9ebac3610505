-- uses: csv_headers, csv_data_lines
WITH expected AS (
    SELECT *, table_name || '.csv' AS file_name
    FROM (SELECT export_id, unnest(['courses', 'assessments', 'vle', 'studentInfo', 'studentRegistration',
                                    'studentAssessment', 'studentVLE']) AS table_name
          FROM (SELECT DISTINCT export_id FROM csv_lines))),
files AS (
    SELECT export_id, file_name, len(csv_headers.header)::INT AS n_columns, count(*) FILTER (NOT malformed) AS n_rows,
           count(*) FILTER (malformed) AS bad_lines, sum(list_count(cells)) FILTER (NOT malformed) AS filled
    FROM csv_headers LEFT JOIN csv_data_lines USING (export_id, file_name) GROUP BY 1, 2, 3)
SELECT export_id, table_name, n_columns IS NOT NULL AS found, n_rows, n_columns, bad_lines,
       round_even((n_rows * n_columns - filled) * 10000 / nullif(n_rows * n_columns, 0), 0) / 100 AS missing_pct
FROM expected LEFT JOIN files USING (export_id, file_name)
