-- The well-formed lines of files with the right header, as lists of fields in which missing values are null.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM ais_csv_lines
    WHERE line_no > 1 AND file_id IN (
        SELECT file_id FROM ais_csv_lines
        WHERE line_no = 1 AND regexp_replace(line_text, '^\x{FEFF}', '') =
            'MMSI,BaseDateTime,LAT,LON,SOG,COG,Heading,VesselName,IMO,CallSign,VesselType,Status,Length,Width,Draft,Cargo,TransceiverClass'
    )
)
SELECT file_id, line_no, file_date, [
    if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
    FOR field IN [if(w LIKE '"%', replace(w[2:-2], '""', '"'), w) FOR w IN written]
] AS fields
FROM split
WHERE len(written) = 17 AND array_to_string(written, ',') = line_text
