-- uses: accepted_lines
WITH converted AS (
    SELECT *,
        [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS number,
        [if(regexp_full_match(f, '[+-]?(\d+\.?0*|\.0+)'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS whole
    FROM accepted_lines
)
SELECT whole[1] AS mmsi,
    if(length(fields[2]) = 19 AND fields[2] NOT LIKE '0000%', try_strptime(fields[2], '%Y-%m-%dT%H:%M:%S'), NULL) AS ts,
    number[3] AS lat, number[4] AS lon, number[5] AS sog, number[6] AS cog, number[7] AS heading,
    fields[8] AS vessel_name, fields[9] AS imo, fields[10] AS call_sign,
    try_cast(whole[11] AS INT) AS vessel_type, try_cast(whole[12] AS INT) AS status,
    number[13] AS length, number[14] AS width, number[15] AS draft,
    try_cast(whole[16] AS INT) AS cargo, fields[17] AS transceiver_class,
    file_date, file_id, line_no
FROM converted
