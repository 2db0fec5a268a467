-- Every value of every raw report, as text.
FROM (SELECT file_date, COLUMNS(* EXCLUDE (file_date))::VARCHAR FROM ais_pings)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (file_date))))
