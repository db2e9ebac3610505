-- uses: labelled_enrolments, click_quartile_bins
SELECT click_bin, count(*) FILTER (passed_course = 0) AS fail_count, count(*) FILTER (passed_course = 1) AS pass_count,
       round_even(fail_count / count(*) * 100, 0) / 100 AS fail_rate,
       round_even(pass_count / count(*) * 100, 0) / 100 AS pass_rate
FROM labelled_enrolments JOIN click_quartile_bins USING (enrolment_instance_id) GROUP BY 1
