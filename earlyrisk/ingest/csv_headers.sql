-- uses: csv_split_lines
SELECT export_id, file_name, coalesce(fields, []) AS header FROM csv_split_lines WHERE is_header
