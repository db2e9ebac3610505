-- uses: combined_enrolments, encoded_enrolments, combined_csv_export
WITH stages AS (
    SELECT 'before' AS stage, *
    FROM (SELECT * EXCLUDE (gender, disability, age_band, highest_education, imd_band) FROM combined_enrolments)
    JOIN encoded_enrolments USING (id_student, code_module, code_presentation)
    UNION ALL BY NAME
    SELECT 'after' AS stage, * FROM combined_csv_export),
counts AS (SELECT stage, count(*) - count(COLUMNS(* EXCLUDE stage)) FROM stages GROUP BY stage)
SELECT *, (row_number() OVER (PARTITION BY stage ORDER BY missing_count DESC, column_name))::INT AS position
FROM counts UNPIVOT (missing_count FOR column_name IN (COLUMNS(* EXCLUDE stage)))
