-- uses: out_of_domain_rows
SELECT count(*) AS unknown_count, count(*) = 0 AS all_recognised FROM out_of_domain_rows
