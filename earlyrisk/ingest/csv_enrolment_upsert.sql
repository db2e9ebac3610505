-- uses: csv_read_enrolments
SELECT * EXCLUDE (export_id, line_no), export_id, count(*) OVER enrolment AS n_versions
FROM csv_read_enrolments
WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
WINDOW enrolment AS (PARTITION BY id_student, code_module, code_presentation)
QUALIFY row_number() OVER (enrolment ORDER BY export_id DESC, line_no DESC) = 1
