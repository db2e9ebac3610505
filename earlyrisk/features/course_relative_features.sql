-- uses: enrolment_features
SELECT enrolment_instance_id, code_module, code_presentation,
       CASE WHEN min(clicks) OVER peers < max(clicks) OVER peers
            THEN (clicks - avg(clicks) OVER peers) / stddev_samp(clicks) OVER peers END AS click_z,
       (rank() OVER by_clicks - 1 + count(*) OVER by_clicks) / 2 / count(*) OVER peers AS click_percentile,
       CASE WHEN min(score) OVER peers < max(score) OVER peers
            THEN (score - avg(score) OVER peers) / stddev_samp(score) OVER peers END AS score_z,
       CASE WHEN score IS NOT NULL
            THEN (rank() OVER by_score - 1 + count(*) OVER by_score) / 2 / count(score) OVER peers END AS score_percentile
FROM (SELECT *, sum_click AS clicks, round(early_weighted_avg_score, 6) AS score FROM enrolment_features)
WINDOW peers AS (PARTITION BY code_module, code_presentation),
       by_clicks AS (peers ORDER BY clicks), by_score AS (peers ORDER BY score NULLS LAST)
