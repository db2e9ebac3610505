-- uses: combined_enrolments, encoded_enrolments
SELECT combined.* REPLACE (
           coded.gender AS gender, coded.disability AS disability, coded.age_band AS age_band,
           coded.highest_education AS highest_education, coded.imd_band AS imd_band,
           coalesce(sum_click, 0) AS sum_click, coalesce(days_clicked, 0) AS days_clicked,
           coalesce(early_failed_assessment, 0) AS early_failed_assessment),
       passed_course
FROM combined_enrolments combined JOIN encoded_enrolments coded USING (id_student, code_module, code_presentation)
WHERE date_registration IS NOT NULL
