WITH checks (table_name, check_name, violations) AS (
    SELECT 'student_vle', 'null_key', count(*) FROM student_vle
    WHERE id_student IS NULL OR code_module IS NULL OR code_presentation IS NULL
    UNION ALL
    SELECT 'student_vle', 'repeated_row', count(*) - count(DISTINCT student_vle) FROM student_vle
    UNION ALL
    SELECT 'student_vle', 'unknown_course', count(code_module || code_presentation)
    FROM student_vle ANTI JOIN courses USING (code_module, code_presentation)
    UNION ALL
    SELECT 'student_vle', 'unknown_site', count(id_site) FROM student_vle ANTI JOIN vle USING (id_site)
    UNION ALL
    SELECT 'student_vle', 'unknown_enrolment', count(id_student || code_module || code_presentation)
    FROM student_vle ANTI JOIN student_info USING (id_student, code_module, code_presentation)
    UNION ALL
    SELECT 'student_assessment', 'null_key', count(*) FROM student_assessment WHERE id_assessment IS NULL OR id_student IS NULL
    UNION ALL
    SELECT 'student_assessment', 'repeated_row', count(*) - count(DISTINCT student_assessment) FROM student_assessment
    UNION ALL
    SELECT 'student_assessment', 'unknown_assessment', count(id_assessment)
    FROM student_assessment ANTI JOIN assessments USING (id_assessment)
    UNION ALL
    SELECT 'student_info', 'repeated_key', count(*) - count(DISTINCT (id_student, code_module, code_presentation))
    FROM student_info
    UNION ALL
    SELECT 'student_info', 'unknown_course', count(code_module || code_presentation)
    FROM student_info ANTI JOIN courses USING (code_module, code_presentation)
    UNION ALL
    SELECT 'student_info', 'no_registration', count(id_student || code_module || code_presentation)
    FROM student_info ANTI JOIN student_registration USING (id_student, code_module, code_presentation)
    UNION ALL
    SELECT 'student_registration', 'repeated_key', count(*) - count(DISTINCT (id_student, code_module, code_presentation))
    FROM student_registration
    UNION ALL
    SELECT 'student_registration', 'unknown_enrolment', count(id_student || code_module || code_presentation)
    FROM student_registration ANTI JOIN student_info USING (id_student, code_module, code_presentation)
    UNION ALL
    SELECT 'assessments', 'unknown_course', count(code_module || code_presentation)
    FROM assessments ANTI JOIN courses USING (code_module, code_presentation)
    UNION ALL
    SELECT 'courses', 'repeated_key', count(*) - count(DISTINCT (code_module, code_presentation)) FROM courses),
sizes (table_name, n_rows) AS (
    SELECT 'student_vle', count(*) FROM student_vle
    UNION ALL SELECT 'student_assessment', count(*) FROM student_assessment
    UNION ALL SELECT 'student_info', count(*) FROM student_info
    UNION ALL SELECT 'student_registration', count(*) FROM student_registration
    UNION ALL SELECT 'assessments', count(*) FROM assessments
    UNION ALL SELECT 'courses', count(*) FROM courses)
SELECT table_name, check_name, n_rows, violations FROM checks JOIN sizes USING (table_name)
