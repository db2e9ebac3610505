-- uses: labelled_enrolments
WITH levels AS (
    SELECT factor, level, count(level) AS size,
           count(level) FILTER (passed_course = 0) AS fails, count(level) FILTER (passed_course = 1) AS passes
    FROM (SELECT passed_course,
                 COLUMNS(['gender', 'age_band', 'region', 'imd_band', 'highest_education', 'disability',
                          'num_of_prev_attempts', 'has_early_assessment', 'early_failed_assessment', 'code_module',
                          'code_presentation'])::VARCHAR
          FROM labelled_enrolments)
    UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE passed_course)))
    GROUP BY 1, 2),
expected AS (
    SELECT *, size * sum(fails) OVER whole / nullif(sum(size) OVER whole, 0) AS e_fails, size - e_fails AS e_passes
    FROM levels WINDOW whole AS (PARTITION BY factor))
SELECT factor, sum(size)::BIGINT AS n, count(level) AS n_levels,
       CASE WHEN n_levels > 1 AND sum(fails) > 0 AND sum(passes) > 0
            THEN sum((fails - e_fails) ** 2 / e_fails + (passes - e_passes) ** 2 / e_passes) FILTER (size > 0) END AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM expected GROUP BY 1
