-- uses: csv_data_lines
WITH texts AS (
    SELECT export_id, malformed,
           [cells[list_position(header, name)] FOR name IN ['id_student', 'id_site', 'date', 'sum_click']] AS given,
           [regexp_extract(cell, '^([+-]?[0-9]+)(\.0)?$', 1) FOR cell IN given] AS digits
    FROM csv_data_lines WHERE file_name IN ('studentVLE.csv', 'studentVle.csv')),
typed AS (
    SELECT export_id,
           [try_cast(digits[1] AS BIGINT), try_cast(digits[2] AS BIGINT),
            try_cast(digits[3] AS INT), try_cast(digits[4] AS INT)] AS numbers,
           CASE WHEN malformed THEN 'malformed' WHEN list_count(numbers) < list_count(given) THEN 'bad_number'
                ELSE 'loaded' END AS status
    FROM texts)
SELECT export_id, status, count(*) AS n_lines, coalesce(sum(numbers[4]) FILTER (status = 'loaded'), 0)::BIGINT AS sum_click
FROM typed GROUP BY 1, 2
