WITH due AS (
    SELECT id_assessment, code_module, code_presentation, date, module_presentation_length / 4 AS cutoff
    FROM assessments JOIN courses USING (code_module, code_presentation)
    WHERE date <= cutoff AND assessment_type IS DISTINCT FROM 'Exam'),
first_tries AS (SELECT id_student, id_assessment, min(date_submitted)::BIGINT AS day FROM student_assessment GROUP BY 1, 2)
SELECT id_student, code_module, code_presentation, count(id_assessment) AS n_due,
       count(*) FILTER (day <= cutoff) AS n_submitted, n_due - n_submitted AS n_missed,
       count(*) FILTER (day <= cutoff AND day > date) AS n_late,
       coalesce(sum(day - date) FILTER (day <= cutoff AND day > date), 0)::BIGINT AS days_late
FROM student_info LEFT JOIN due USING (code_module, code_presentation) LEFT JOIN first_tries USING (id_student, id_assessment)
GROUP BY 1, 2, 3
