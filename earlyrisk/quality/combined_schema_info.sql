-- uses: combined_enrolments
WITH declared AS (
    SELECT split_part(entry, ' ', 1) AS column_name, (place - 1)::INT AS position, split_part(entry, ' ', 2) AS data_type
    FROM unnest(['id_student bigint', 'code_module string', 'code_presentation string', 'gender string', 'region string',
                 'highest_education string', 'imd_band string', 'age_band string', 'num_of_prev_attempts int',
                 'studied_credits int', 'disability string', 'final_result string', 'date_registration int',
                 'date_unregistration int', 'module_presentation_length int', 'early_cutoff double', 'sum_click bigint',
                 'days_clicked bigint', 'early_weighted_avg_score double', 'early_failed_assessment int',
                 'enrolment_instance_id string', 'has_early_assessment int']) WITH ORDINALITY entries (entry, place)),
filled AS (FROM (SELECT count(COLUMNS(*)) FROM combined_enrolments) UNPIVOT (non_null FOR column_name IN (COLUMNS(*))))
SELECT *, (SELECT count(*) FROM combined_enrolments) AS n_rows FROM declared JOIN filled USING (column_name)
