-- uses: typed_lines
SELECT * EXCLUDE (line_no) FROM typed_lines
