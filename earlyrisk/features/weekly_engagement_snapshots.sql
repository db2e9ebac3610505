-- uses: early_activity
WITH active AS (
    SELECT id_student, code_module, code_presentation, floor(date / 7)::INT AS week,
           sum(sum_click) AS clicks, count(DISTINCT date) AS days
    FROM early_activity GROUP BY 1, 2, 3, 4),
weeks AS (
    SELECT id_student, code_module, code_presentation, week,
           coalesce(clicks, 0)::BIGINT AS week_clicks, coalesce(days, 0) AS week_days
    FROM student_info
    JOIN (SELECT DISTINCT code_module, code_presentation, week FROM active) USING (code_module, code_presentation)
    LEFT JOIN active USING (id_student, code_module, code_presentation, week))
SELECT *, (sum(week_clicks) OVER to_date)::BIGINT AS clicks_to_date, (sum(week_days) OVER to_date)::BIGINT AS days_to_date,
       week_clicks - coalesce(max(week_clicks) OVER (to_date RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS click_change
FROM weeks WINDOW to_date AS (PARTITION BY id_student, code_module, code_presentation ORDER BY week)
