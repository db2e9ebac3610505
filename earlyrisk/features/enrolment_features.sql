-- uses: combined_csv_export
SELECT passed_course, enrolment_instance_id, date_registration, gender, age_band, region, imd_band, highest_education,
       disability, studied_credits, num_of_prev_attempts, sum_click, days_clicked, has_early_assessment,
       early_weighted_avg_score, early_failed_assessment, code_module, code_presentation
FROM combined_csv_export
