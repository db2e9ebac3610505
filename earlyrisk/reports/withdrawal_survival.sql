WITH ends AS (
    SELECT code_module, coalesce(date_unregistration <= module_presentation_length, false) AS withdrew,
           greatest(CASE WHEN withdrew THEN date_unregistration ELSE module_presentation_length END, 0) AS day
    FROM student_registration JOIN courses USING (code_module, code_presentation)
    WHERE module_presentation_length IS NOT NULL),
days AS (
    SELECT code_module, day,
           (SELECT count(*) FROM ends later WHERE later.code_module = ends.code_module AND later.day >= ends.day) AS at_risk,
           count(*) AS withdrawals
    FROM ends WHERE withdrew GROUP BY 1, 2)
SELECT *, product(1 - withdrawals / at_risk) OVER (PARTITION BY code_module ORDER BY day) AS survival FROM days
