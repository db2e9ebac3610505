-- uses: engagement_features, assessment_features
SELECT info.*, date_registration, date_unregistration, module_presentation_length,
       module_presentation_length / 4 AS early_cutoff,
       sum_click, days_clicked, early_weighted_avg_score, early_failed_assessment,
       id_student || '_' || code_module || '_' || code_presentation AS enrolment_instance_id,
       (early_weighted_avg_score IS NOT NULL)::INT AS has_early_assessment
FROM student_info info
LEFT JOIN student_registration USING (id_student, code_module, code_presentation)
LEFT JOIN courses USING (code_module, code_presentation)
LEFT JOIN engagement_features USING (id_student, code_module, code_presentation)
LEFT JOIN assessment_features USING (id_student, code_module, code_presentation)
WHERE date_unregistration IS NULL OR date_unregistration >= module_presentation_length / 4
