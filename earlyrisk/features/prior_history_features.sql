WITH clicks AS (SELECT id_student, code_presentation, sum(sum_click) AS total FROM student_vle GROUP BY 1, 2)
SELECT own.id_student, own.code_module, own.code_presentation, record.*,
       (SELECT coalesce(sum(total), 0)::BIGINT FROM clicks
        WHERE clicks.id_student = own.id_student AND clicks.code_presentation < own.code_presentation) AS prior_clicks,
       count(*) OVER (PARTITION BY own.id_student, own.code_presentation) - 1 AS parallel_enrolments
FROM student_info own, LATERAL (
    SELECT count(*) AS prior_enrolments, count(*) FILTER (past.final_result IN ('Pass', 'Distinction')) AS prior_passes,
           count(*) FILTER (past.final_result = 'Withdrawn') AS prior_withdrawals,
           max(past.code_presentation) AS last_presentation
    FROM student_info past WHERE past.id_student = own.id_student AND past.code_presentation < own.code_presentation) record
