-- uses: encoded_enrolments
WITH unlisted AS (
    SELECT CASE WHEN coded.gender IS NULL THEN raw.gender END AS gender,
           CASE WHEN coded.disability IS NULL THEN raw.disability END AS disability,
           CASE WHEN coded.age_band = -1 THEN raw.age_band END AS age_band,
           CASE WHEN coded.highest_education = -1 THEN raw.highest_education END AS highest_education,
           CASE WHEN coded.imd_band = -1 THEN raw.imd_band END AS imd_band,
           CASE WHEN final_result NOT IN ('Distinction', 'Pass', 'Fail', 'Withdrawn') THEN final_result END AS final_result
    FROM student_info raw JOIN encoded_enrolments coded USING (id_student, code_module, code_presentation))
SELECT column_name, raw_value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM student_info) AS row_share
FROM unlisted UNPIVOT (raw_value FOR column_name IN (COLUMNS(*))) GROUP BY 1, 2
