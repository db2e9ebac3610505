-- uses: labelled_enrolments
SELECT *, n_active / n_enrolments AS active_share, sum_click / n_enrolments AS mean_clicks
FROM (SELECT code_module, code_presentation, passed_course, floor(date / 7)::INT AS week, n_enrolments,
             count(DISTINCT id_student) AS n_active, coalesce(sum(student_vle.sum_click), 0)::BIGINT AS sum_click
      FROM (SELECT *, count(*) OVER (PARTITION BY code_module, code_presentation, passed_course) AS n_enrolments
            FROM labelled_enrolments)
      JOIN student_vle USING (id_student, code_module, code_presentation)
      WHERE date IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
