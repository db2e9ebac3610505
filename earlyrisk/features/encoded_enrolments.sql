SELECT id_student, code_module, code_presentation,
       CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender,
       CASE disability WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS disability,
       coalesce(list_position(['0-35', '35-55', '55<= '], age_band) - 1, -1) AS age_band,
       coalesce(list_position(
           ['No Formal quals', 'Lower Than A Level', 'A Level or Equivalent', 'HE Qualification',
            'Post Graduate Qualification'], highest_education) - 1, -1) AS highest_education,
       coalesce(list_position(
           ['0-10%', '10-20%', '20-30%', '30-40%', '40-50%', '50-60%', '60-70%', '70-80%', '80-90%', '90-100%',
            'Unknown'], coalesce(imd_band, 'Unknown')) - 1, -1) AS imd_band,
       (final_result IN ('Pass', 'Distinction'))::INT AS passed_course
FROM student_info
