WITH fates (table_name, reason) AS (
    SELECT 'student_vle',
           CASE WHEN module_presentation_length IS NULL THEN 'no_cutoff' WHEN date IS NULL THEN 'no_day'
                WHEN date > module_presentation_length / 4 THEN 'after_cutoff'
                WHEN id_student IS NULL THEN 'no_student' ELSE 'kept' END
    FROM student_vle LEFT JOIN courses USING (code_module, code_presentation)
    UNION ALL
    SELECT 'student_assessment',
           CASE WHEN module_presentation_length IS NULL THEN 'no_cutoff' WHEN assessment_type = 'Exam' THEN 'exam'
                WHEN date_submitted IS NULL THEN 'no_day'
                WHEN date_submitted > module_presentation_length / 4 THEN 'after_cutoff'
                WHEN score IS NULL OR isnan(score) THEN 'no_score' WHEN id_student IS NULL THEN 'no_student' ELSE 'kept' END
    FROM student_assessment LEFT JOIN assessments USING (id_assessment) LEFT JOIN courses USING (code_module, code_presentation)
    UNION ALL
    SELECT 'student_info',
           CASE WHEN date_unregistration < coalesce(module_presentation_length / 4, 'Infinity') THEN 'withdrew_early'
                WHEN date_registration IS NULL THEN 'no_registration_day' ELSE 'kept' END
    FROM student_info LEFT JOIN student_registration USING (id_student, code_module, code_presentation)
    LEFT JOIN courses USING (code_module, code_presentation)),
reasons (table_name, reason) AS (
    SELECT 'student_vle', unnest(['no_cutoff', 'no_day', 'after_cutoff', 'no_student', 'kept'])
    UNION ALL
    SELECT 'student_assessment', unnest(['no_cutoff', 'exam', 'no_day', 'after_cutoff', 'no_score', 'no_student', 'kept'])
    UNION ALL
    SELECT 'student_info', unnest(['withdrew_early', 'no_registration_day', 'kept']))
SELECT table_name, reason, count(fates.reason) AS n_rows FROM reasons LEFT JOIN fates USING (table_name, reason) GROUP BY 1, 2
