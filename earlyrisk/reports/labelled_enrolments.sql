-- uses: combined_csv_export
SELECT * FROM combined_csv_export WHERE passed_course IS NOT NULL
