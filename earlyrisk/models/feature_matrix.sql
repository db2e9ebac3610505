-- uses: enrolment_features, numeric_predictor_values
WITH levels AS (
    SELECT DISTINCT name, level FROM student_info UNPIVOT (level FOR name IN (region, code_module, code_presentation))),
indicators AS (
    SELECT *, 12 + row_number() OVER (ORDER BY list_position(['region', 'code_module', 'code_presentation'], name), level) AS place
    FROM (FROM levels QUALIFY level > min(level) OVER (PARTITION BY name)))
SELECT enrolment_instance_id, passed_course,
       list_position(['date_registration', 'gender', 'age_band', 'imd_band', 'highest_education', 'disability',
                      'studied_credits', 'num_of_prev_attempts', 'sum_click', 'days_clicked', 'has_early_assessment',
                      'early_weighted_avg_score', 'early_failed_assessment'], feature) - 1 AS feature_index,
       feature, value
FROM numeric_predictor_values
UNION ALL
SELECT enrolment_instance_id, passed_course, place::INT, name || '_' || level, (own IS NOT DISTINCT FROM level)::DOUBLE
FROM (FROM enrolment_features UNPIVOT INCLUDE NULLS (own FOR name IN (region, code_module, code_presentation)))
JOIN indicators USING (name)
