FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (file_date))) FROM ais_pings)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
