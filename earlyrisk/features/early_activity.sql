SELECT clicks.*, module_presentation_length / 4 AS early_cutoff
FROM student_vle clicks JOIN courses USING (code_module, code_presentation)
WHERE date <= module_presentation_length / 4
