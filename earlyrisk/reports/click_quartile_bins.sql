-- uses: enrolment_features
WITH binned AS (
    SELECT *, CASE WHEN sum_click <= edges[2] THEN 1 WHEN sum_click <= edges[3] THEN 2
                   WHEN sum_click <= edges[4] THEN 3 ELSE 4 END AS bin
    FROM (SELECT *, (SELECT quantile_cont(sum_click::DOUBLE, [0, 0.25, 0.5, 0.75, 1]) FROM enrolment_features) AS edges
          FROM enrolment_features))
SELECT enrolment_instance_id, sum_click, 'Q' || bin AS click_bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge,
       CASE passed_course WHEN 1 THEN 'Pass (%)' WHEN 0 THEN 'Fail (%)' END AS passed_course_label
FROM binned
