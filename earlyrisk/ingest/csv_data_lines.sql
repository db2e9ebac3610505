-- uses: csv_split_lines, csv_headers
SELECT export_id, file_name, line_no, header, fields IS NULL OR len(fields) > len(header) AS malformed,
       [CASE WHEN NOT list_contains(
            ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
             'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], field) THEN field END FOR field IN fields] AS cells
FROM csv_split_lines JOIN csv_headers USING (export_id, file_name)
WHERE NOT is_header AND line_text != ''
