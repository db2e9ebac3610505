-- uses: numeric_predictor_values
WITH comparisons AS (
    SELECT *, lag(code_presentation) OVER in_time AS previous_presentation, lag(n) OVER in_time AS n_previous
    FROM (SELECT code_module, code_presentation, feature, count(value) AS n
          FROM numeric_predictor_values WHERE is_key GROUP BY 1, 2, 3)
    WINDOW in_time AS (PARTITION BY code_module, feature ORDER BY code_presentation)
    QUALIFY previous_presentation IS NOT NULL),
gaps AS (
    SELECT c.*, abs(count(value) FILTER (v.code_presentation = c.code_presentation) OVER up_to / nullif(n, 0)
                    - count(value) FILTER (v.code_presentation = previous_presentation) OVER up_to / nullif(n_previous, 0)) AS gap
    FROM comparisons c JOIN numeric_predictor_values v USING (code_module, feature)
    WHERE v.code_presentation IN (c.code_presentation, previous_presentation)
    WINDOW up_to AS (PARTITION BY c.code_module, c.code_presentation, c.feature ORDER BY value))
SELECT code_module, code_presentation, feature, previous_presentation, n, n_previous, max(gap) AS ks_distance
FROM gaps GROUP BY 1, 2, 3, 4, 5, 6
