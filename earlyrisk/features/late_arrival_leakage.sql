-- uses: combined_csv_export, early_activity, early_submissions
WITH clicks AS (
    SELECT id_student, code_module, code_presentation,
           count(*) FILTER (date_loaded > early_cutoff) AS late,
           sum(sum_click) FILTER (date_loaded <= early_cutoff) AS total,
           count(DISTINCT date) FILTER (date_loaded <= early_cutoff) AS days
    FROM early_activity GROUP BY 1, 2, 3),
scores AS (
    SELECT id_student, code_module, code_presentation, count(*) FILTER (NOT known) AS late,
           sum(weighted_score) FILTER (known) / nullif(sum(weight) FILTER (known), 0) AS mean,
           max(failed_assessment) FILTER (known) AS failed
    FROM (SELECT *, date_loaded <= module_presentation_length / 4 AS known
          FROM early_submissions JOIN courses USING (code_module, code_presentation))
    GROUP BY 1, 2, 3)
SELECT enrolment_instance_id, coalesce(clicks.late, 0) AS late_click_rows, coalesce(scores.late, 0) AS late_submissions,
       sum_click, coalesce(total, 0)::BIGINT AS known_sum_click, days_clicked, coalesce(days, 0) AS known_days_clicked,
       early_weighted_avg_score, mean AS known_avg_score, early_failed_assessment, coalesce(failed, 0) AS known_failed
FROM combined_csv_export
LEFT JOIN clicks USING (id_student, code_module, code_presentation)
LEFT JOIN scores USING (id_student, code_module, code_presentation)
WHERE clicks.late > 0 OR scores.late > 0
