-- uses: encoded_enrolments
SELECT id_assessment, count(score) AS n_scores, count(DISTINCT id_student) AS n_students, avg(score) AS mean_score,
       median(score) AS median_score, avg((score < 40)::INT) AS fail_share,
       CASE WHEN count(DISTINCT score) FILTER (passed_course IS NOT NULL) > 1 AND count(DISTINCT passed_course) > 1
            THEN corr(score, passed_course) END AS pass_corr
FROM assessments LEFT JOIN (FROM student_assessment WHERE NOT isnan(score)) USING (id_assessment)
LEFT JOIN encoded_enrolments USING (id_student, code_module, code_presentation)
GROUP BY 1
