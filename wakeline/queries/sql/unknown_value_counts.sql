-- uses: out_of_domain_rows
SELECT coalesce('''' || harbor_size || '''', 'nan') AS shown_as, hex(harbor_size) AS value_hex, count(*) AS n
FROM out_of_domain_rows GROUP BY ALL
