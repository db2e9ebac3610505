-- uses: numeric_predictor_values
SELECT DISTINCT feature, value::BIGINT AS threshold, count(*) OVER up_to AS flagged,
       (sum(1 - passed_course) OVER up_to)::BIGINT AS flagged_fail, avg(1 - passed_course) OVER up_to AS precision,
       sum(1 - passed_course) OVER up_to / nullif(sum(1 - passed_course) OVER whole, 0) AS recall,
       sum(passed_course) OVER up_to / nullif(sum(passed_course) OVER whole, 0) AS false_alarm_rate
FROM numeric_predictor_values WHERE feature IN ('sum_click', 'days_clicked') AND passed_course IS NOT NULL
WINDOW whole AS (PARTITION BY feature), up_to AS (whole ORDER BY value)
