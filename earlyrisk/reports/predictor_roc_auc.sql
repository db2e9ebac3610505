-- uses: numeric_predictor_values
SELECT feature, count(value) FILTER (passed_course = 1) AS n_pass, count(value) FILTER (passed_course = 0) AS n_fail,
       (avg(mid_rank) FILTER (passed_course = 1 AND value IS NOT NULL) - (n_pass + 1) / 2) / nullif(n_fail, 0) AS roc_auc
FROM (SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
      FROM numeric_predictor_values WHERE passed_course IS NOT NULL
      WINDOW by_value AS (PARTITION BY feature ORDER BY value NULLS LAST))
GROUP BY 1
