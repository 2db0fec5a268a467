-- uses: out_of_domain_rows
SELECT port_id, port_name, harbor_size,
    CASE WHEN harbor_size IS NULL THEN 'null' WHEN harbor_size = '' THEN 'empty'
        WHEN regexp_full_match(harbor_size, '[\s\v\x85\p{Z}]+') THEN 'white_space' ELSE 'other' END AS size_kind,
    coalesce(harbor_size, '') = '' AS null_or_empty,
    hex(harbor_size) AS size_hex,
    count(*) OVER (PARTITION BY harbor_size) AS same_value_ports
FROM out_of_domain_rows
