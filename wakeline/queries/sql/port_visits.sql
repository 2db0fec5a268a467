-- uses: visit_spans
SELECT * EXCLUDE (first_no, last_no) FROM visit_spans
