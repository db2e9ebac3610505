-- uses: numeric_predictor_values
WITH points AS (
    SELECT feature AS variable, passed_course, value, count(*) OVER (PARTITION BY feature) AS n_all
    FROM numeric_predictor_values WHERE is_key AND value IS NOT NULL AND passed_course IS NOT NULL),
grid AS (
    SELECT *, lo - 3 * h + grid_index * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT variable, passed_course, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo, max(value) AS hi,
                 unnest(range(200))::INT AS grid_index
          FROM points GROUP BY 1, 2 HAVING lo < hi)),
curves AS (
    SELECT variable, passed_course, grid_index, x, sum(exp(-0.5 * ((x - value) / h) ** 2) / (n_all * h * sqrt(2 * pi()))) AS height
    FROM grid JOIN points USING (variable, passed_course) GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE height, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM curves
