SELECT *, line_no = min(line_no) OVER (PARTITION BY export_id, file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
                  FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')] END AS fields
FROM csv_lines
