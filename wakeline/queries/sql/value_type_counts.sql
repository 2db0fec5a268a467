SELECT if(harbor_size IS NULL, 'null', 'string') AS value_type, count(*) AS n FROM ports GROUP BY ALL
