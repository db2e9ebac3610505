-- uses: labelled_enrolments, click_quartile_bins
WITH levels AS (
    SELECT enrolment_instance_id, passed_course, unnest(range(6)) AS place,
           unnest(['early_failed_assessment', 'num_of_prev_attempts', 'click_bin', 'imd_band', 'code_module',
                   'code_presentation']) AS factor,
           unnest([early_failed_assessment::VARCHAR, num_of_prev_attempts::VARCHAR, click_bin, imd_band::VARCHAR,
                   code_module, code_presentation]) AS level
    FROM labelled_enrolments JOIN click_quartile_bins USING (enrolment_instance_id))
SELECT a.factor AS factor_a, a.level AS level_a, b.factor AS factor_b, b.level AS level_b, count(*) AS n,
       count(*) FILTER (a.passed_course = 0) AS fail_count, avg(1 - a.passed_course) AS fail_rate,
       fail_rate / (SELECT nullif(avg(1 - passed_course), 0) FROM labelled_enrolments) AS lift
FROM levels a JOIN levels b USING (enrolment_instance_id)
WHERE a.place < b.place AND a.level IS NOT NULL AND b.level IS NOT NULL GROUP BY 1, 2, 3, 4
