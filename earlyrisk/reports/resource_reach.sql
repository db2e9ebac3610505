-- uses: labelled_enrolments, early_activity
SELECT id_site, count(*) FILTER (visited) AS n_visitors, count(passed_course) FILTER (visited IS NULL) AS n_others,
       avg(passed_course) FILTER (visited) AS visitor_pass_rate, avg(passed_course) FILTER (visited IS NULL) AS other_pass_rate,
       rank() OVER (PARTITION BY code_module, code_presentation ORDER BY n_visitors DESC) AS reach_rank
FROM vle LEFT JOIN labelled_enrolments USING (code_module, code_presentation)
LEFT JOIN (SELECT DISTINCT id_student, code_module, code_presentation, id_site, true AS visited FROM early_activity)
    USING (id_student, code_module, code_presentation, id_site)
GROUP BY id_site, code_module, code_presentation
