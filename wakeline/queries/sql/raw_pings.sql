-- The reports with their times as plain UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM ais_pings
