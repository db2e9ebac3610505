-- uses: feature_matrix
WITH candidates AS (
    SELECT feature, count(*) AS n, corr(value, passed_course) AS corr
    FROM feature_matrix WHERE value IS NOT NULL AND passed_course IS NOT NULL
    GROUP BY 1 HAVING min(value) < max(value) AND min(passed_course) < max(passed_course))
SELECT (row_number() OVER (ORDER BY round(abs(corr), 9) DESC, feature))::INT AS position, *
FROM candidates QUALIFY position <= 10
