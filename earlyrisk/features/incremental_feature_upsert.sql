-- uses: enrolment_features, early_activity, early_submissions
WITH arrivals AS (
    SELECT id_student || '_' || code_module || '_' || code_presentation AS enrolment_instance_id,
           max(CASE WHEN date_loaded < 30 THEN 1 WHEN date_loaded < 60 THEN 2 ELSE 3 END) AS last_load
    FROM (FROM early_activity UNION ALL BY NAME FROM early_submissions) GROUP BY 1)
SELECT features.*, last_load FROM enrolment_features features LEFT JOIN arrivals USING (enrolment_instance_id)
