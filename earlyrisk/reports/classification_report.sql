-- uses: labelled_enrolments
WITH classes AS (
    SELECT CASE class WHEN 0 THEN 'fail' ELSE 'pass' END AS scope,
           coalesce(avg(hit) FILTER (prediction = class), 0) AS precision,
           coalesce(avg(hit) FILTER (passed_course = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (passed_course = class) AS support, avg(hit) AS accuracy
    FROM (SELECT passed_course, 1 - early_failed_assessment AS prediction, (prediction = passed_course)::INT AS hit,
                 unnest([0, 1]) AS class
          FROM labelled_enrolments)
    GROUP BY class)
FROM classes
UNION ALL
SELECT 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy) FROM classes
UNION ALL
SELECT 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support), weighted_avg(f1, support),
       sum(support)::BIGINT, max(accuracy)
FROM classes
