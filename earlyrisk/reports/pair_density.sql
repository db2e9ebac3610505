-- uses: numeric_predictor_values
WITH ranges AS (
    SELECT *, min(value) OVER (PARTITION BY feature) AS lo, max(value) OVER (PARTITION BY feature) AS hi
    FROM numeric_predictor_values WHERE is_key AND value IS NOT NULL AND passed_course IS NOT NULL),
bins AS (
    SELECT *, list_position(['early_weighted_avg_score', 'sum_click', 'days_clicked', 'date_registration'], feature) AS place,
           CASE WHEN hi = lo THEN 0 ELSE least(floor(20 * (value - lo) / (hi - lo)), 19) END::INT AS bin
    FROM ranges)
SELECT a.feature AS var_a, b.feature AS var_b, a.passed_course, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM bins a JOIN bins b USING (enrolment_instance_id) WHERE a.place < b.place GROUP BY 1, 2, 3, 4, 5
