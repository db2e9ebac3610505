-- uses: numeric_predictor_values
SELECT feature, passed_course, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS sd, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM numeric_predictor_values WHERE passed_course IS NOT NULL GROUP BY 1, 2
