-- uses: csv_data_lines
WITH texts AS (
    SELECT export_id, line_no,
           cells[list_position(header, 'id_student')] AS id_student,
           cells[list_position(header, 'code_module')] AS code_module,
           cells[list_position(header, 'code_presentation')] AS code_presentation,
           cells[list_position(header, 'gender')] AS gender,
           cells[list_position(header, 'region')] AS region,
           cells[list_position(header, 'highest_education')] AS highest_education,
           cells[list_position(header, 'imd_band')] AS imd_band,
           cells[list_position(header, 'age_band')] AS age_band,
           cells[list_position(header, 'num_of_prev_attempts')] AS num_of_prev_attempts,
           cells[list_position(header, 'studied_credits')] AS studied_credits,
           cells[list_position(header, 'disability')] AS disability,
           cells[list_position(header, 'final_result')] AS final_result
    FROM csv_data_lines WHERE file_name = 'studentInfo.csv' AND NOT malformed),
typed AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(id_student, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS id_student,
               try_cast(regexp_extract(num_of_prev_attempts, '^([+-]?[0-9]+)(\.0)?$', 1) AS INT) AS num_of_prev_attempts,
               try_cast(regexp_extract(studied_credits, '^([+-]?[0-9]+)(\.0)?$', 1) AS INT) AS studied_credits),
           list_count([id_student, num_of_prev_attempts, studied_credits]) AS numbers_given
    FROM texts)
SELECT * EXCLUDE numbers_given FROM typed WHERE list_count([id_student, num_of_prev_attempts, studied_credits]) = numbers_given
