SELECT id_assessment, id_student, code_module, code_presentation, assessment_type, date_submitted, date_loaded, score,
       if(isnan(assessments.weight), NULL, assessments.weight) AS weight,
       (score < 40)::INT AS failed_assessment,
       score * if(isnan(assessments.weight), NULL, assessments.weight) AS weighted_score
FROM student_assessment JOIN assessments USING (id_assessment) JOIN courses USING (code_module, code_presentation)
WHERE NOT isnan(score) AND assessment_type IS DISTINCT FROM 'Exam' AND date_submitted <= module_presentation_length / 4
