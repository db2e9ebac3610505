-- uses: early_activity
WITH gaps AS (
    SELECT *, date::BIGINT - lag(date) OVER (PARTITION BY id_student, code_module, code_presentation ORDER BY date) - 1 AS gap
    FROM (SELECT DISTINCT id_student, code_module, code_presentation, early_cutoff, date
          FROM early_activity WHERE id_student IS NOT NULL)),
streaks AS (
    SELECT *, max(date) FILTER (gap IS DISTINCT FROM 0)
                  OVER (PARTITION BY id_student, code_module, code_presentation ORDER BY date) AS streak_start
    FROM gaps)
SELECT id_student, code_module, code_presentation, min(date) AS first_day, max(date) AS last_day,
       max(date::BIGINT - streak_start + 1) AS longest_streak, coalesce(max(gap), 0) AS longest_gap,
       floor(max(early_cutoff))::BIGINT - max(date) AS days_silent
FROM streaks GROUP BY 1, 2, 3
