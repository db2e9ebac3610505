WITH cells (table_name, n_columns, texts, numbers) AS (
    SELECT 'assessments', 6,
           [code_module, code_presentation, assessment_type]::VARCHAR[],
           [id_assessment, date, if(isnan(weight), NULL, weight)]::DOUBLE[]
    FROM assessments
    UNION ALL
    SELECT 'courses', 3,
           [code_module, code_presentation]::VARCHAR[],
           [module_presentation_length]::DOUBLE[]
    FROM courses
    UNION ALL
    SELECT 'student_assessment', 6,
           []::VARCHAR[],
           [id_assessment, id_student, date_submitted, is_banked, if(isnan(score), NULL, score), date_loaded]::DOUBLE[]
    FROM student_assessment
    UNION ALL
    SELECT 'student_info', 12,
           [code_module, code_presentation, gender, region, highest_education, imd_band, age_band, disability,
            final_result]::VARCHAR[],
           [id_student, num_of_prev_attempts, studied_credits]::DOUBLE[]
    FROM student_info
    UNION ALL
    SELECT 'student_registration', 5,
           [code_module, code_presentation]::VARCHAR[],
           [id_student, date_registration, date_unregistration]::DOUBLE[]
    FROM student_registration
    UNION ALL
    SELECT 'student_vle', 7,
           [code_module, code_presentation]::VARCHAR[],
           [id_student, id_site, date, sum_click, date_loaded]::DOUBLE[]
    FROM student_vle
    UNION ALL
    SELECT 'vle', 6,
           [code_module, code_presentation, activity_type]::VARCHAR[],
           [id_site, week_from, week_to]::DOUBLE[]
    FROM vle)
SELECT table_name, (row_number() OVER (ORDER BY table_name))::INT AS position, count(*) AS n_rows, n_columns,
       round_even(sum(n_columns - list_count(texts) - list_count(numbers)) * 10000 / sum(n_columns), 0) / 100 AS missing_pct,
       sum(coalesce(strlen(array_to_string(texts, '')), 0) + 8 * list_count(numbers))::BIGINT AS payload_bytes,
       round_even(payload_bytes * 100 / 1048576, 0) / 100 AS size_mib
FROM cells GROUP BY table_name, n_columns
