-- uses: encoded_enrolments
WITH moments AS (
    SELECT *, cutoff_pct * module_presentation_length::BIGINT / 100 AS cutoff
    FROM (SELECT *, unnest([10, 25, 50, 75]) AS cutoff_pct
          FROM student_info
          JOIN student_registration USING (id_student, code_module, code_presentation)
          LEFT JOIN courses USING (code_module, code_presentation))
    WHERE date_registration IS NOT NULL AND (date_unregistration IS NULL OR date_unregistration >= cutoff)),
clicks AS (
    SELECT id_student, code_module, code_presentation, cutoff_pct, sum(sum_click) AS total, count(DISTINCT date) AS days
    FROM moments JOIN student_vle USING (id_student, code_module, code_presentation)
    WHERE date <= cutoff GROUP BY 1, 2, 3, 4),
scores AS (
    SELECT id_student, code_module, code_presentation, cutoff_pct, max((score < 40)::INT) AS failed,
           sum(score * if(isnan(weight), NULL, weight)) / nullif(sum(if(isnan(weight), NULL, weight)), 0) AS mean
    FROM student_assessment JOIN assessments USING (id_assessment)
    JOIN moments USING (id_student, code_module, code_presentation)
    WHERE NOT isnan(score) AND assessment_type IS DISTINCT FROM 'Exam' AND date_submitted <= cutoff
    GROUP BY 1, 2, 3, 4)
SELECT cutoff_pct, passed_course, id_student || '_' || code_module || '_' || code_presentation AS enrolment_instance_id,
       date_registration, coded.gender, coded.age_band, region, coded.imd_band, coded.highest_education,
       coded.disability, studied_credits, num_of_prev_attempts,
       coalesce(total, 0)::BIGINT AS sum_click, coalesce(days, 0) AS days_clicked,
       (mean IS NOT NULL)::INT AS has_early_assessment, mean AS early_weighted_avg_score,
       coalesce(failed, 0) AS early_failed_assessment, code_module, code_presentation
FROM moments JOIN encoded_enrolments coded USING (id_student, code_module, code_presentation)
LEFT JOIN clicks USING (id_student, code_module, code_presentation, cutoff_pct)
LEFT JOIN scores USING (id_student, code_module, code_presentation, cutoff_pct)
