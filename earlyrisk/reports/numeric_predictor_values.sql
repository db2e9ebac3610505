-- uses: enrolment_features
SELECT *, feature IN ('early_weighted_avg_score', 'sum_click', 'days_clicked', 'date_registration') AS is_key
FROM (SELECT enrolment_instance_id, code_module, code_presentation, passed_course,
             COLUMNS(* EXCLUDE (enrolment_instance_id, code_module, code_presentation, passed_course, region))::DOUBLE
      FROM enrolment_features)
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (enrolment_instance_id, code_module, code_presentation, passed_course))))
