-- uses: valid_pings
WITH placed AS (
    SELECT mmsi, ts, lat, lon, file_date, row_number() OVER (
        PARTITION BY mmsi, ts, lat, lon
        ORDER BY sog, cog, heading, vessel_name, imo, call_sign, vessel_type, status, length, width, draft, cargo,
            transceiver_class, file_date
    ) AS place
    FROM valid_pings
),
offers AS (SELECT mmsi, ts, lat, lon, file_date, min(place) AS place FROM placed GROUP BY ALL),
weighed AS (
    SELECT o.*, min(e.place) AS stored_place
    FROM offers o
    LEFT JOIN offers e ON e.mmsi = o.mmsi AND e.ts = o.ts AND e.lat = o.lat AND e.lon = o.lon AND e.file_date < o.file_date
    GROUP BY ALL
),
counted AS (
    SELECT file_date, ts::DATE AS ping_date,
        count(*) FILTER (stored_place IS NULL) AS inserted,
        count(*) FILTER (place < stored_place) AS replaced,
        count(*) FILTER (place > stored_place) AS unchanged
    FROM weighed GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY ping_date ORDER BY file_date))::BIGINT AS stored_rows FROM counted
