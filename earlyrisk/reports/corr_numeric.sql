-- uses: enrolment_features, numeric_predictor_values
WITH cells AS (
    SELECT enrolment_instance_id, feature, value FROM numeric_predictor_values
    UNION ALL
    SELECT enrolment_instance_id, 'passed_course', passed_course FROM enrolment_features),
pairs AS (
    SELECT a.feature AS col_a, b.feature AS col_b, a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (enrolment_instance_id))
SELECT col_a, col_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM pairs GROUP BY 1, 2
