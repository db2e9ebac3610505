-- uses: csv_headers, csv_data_lines
WITH cells AS (
    SELECT export_id, file_name, position::INT AS position, column_name, cells[position] AS cell
    FROM (SELECT export_id, file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS position FROM csv_headers)
    LEFT JOIN (FROM csv_data_lines WHERE NOT malformed) USING (export_id, file_name))
SELECT export_id, file_name, position, column_name,
       CASE WHEN column_name IN ('code_module', 'code_presentation', 'assessment_type', 'activity_type', 'gender', 'region',
                                 'highest_education', 'imd_band', 'age_band', 'disability', 'final_result') THEN 'string'
            WHEN count(cell) = 0 THEN 'unknown'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]*\.?[0-9]+|[0-9]+\.)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(cell) AS n_values
FROM cells GROUP BY 1, 2, 3, 4
