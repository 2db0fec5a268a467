-- uses: speed_inconsistency
SELECT o.mmsi, o.ts, o.lat, o.lon, i.km AS km_in, o.km AS km_out,
    2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(o.end_lat - i.lat) / 2), 2)
        + cos(radians(i.lat)) * cos(radians(o.end_lat)) * pow(sin(radians(o.end_lon - i.lon) / 2), 2)))) AS km_direct
FROM speed_inconsistency i
JOIN speed_inconsistency o ON o.mmsi = i.mmsi AND o.ts = i.end_ts AND o.lat = i.end_lat AND o.lon = i.end_lon
WHERE NOT (km_direct >= 1 AND km_direct / 1.852 * 3600 > 60 * (i.elapsed_s + o.elapsed_s))
