-- uses: early_activity
SELECT *, sum_click / nullif(sum(sum_click) OVER (PARTITION BY id_student, code_module, code_presentation), 0) AS click_share
FROM (SELECT id_student, clicks.code_module, clicks.code_presentation, coalesce(activity_type, 'unknown') AS activity_type,
             coalesce(sum(sum_click), 0)::BIGINT AS sum_click, count(DISTINCT date) AS days_clicked,
             count(DISTINCT id_site) AS n_sites
      FROM early_activity clicks LEFT JOIN vle USING (id_site)
      WHERE id_student IS NOT NULL GROUP BY 1, 2, 3, 4)
