-- uses: project_ports
SELECT * REPLACE (if(regexp_full_match(harbor_size, '[\s\v\x85\p{Z}]*'), NULL, harbor_size) AS harbor_size)
FROM project_ports
