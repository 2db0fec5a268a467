-- uses: sailed_chords, labelled_pings
WITH legs AS (
    SELECT mmsi, start_s, end_s, x, y, z, dx / elapsed_s AS vx, dy / elapsed_s AS vy, dz / elapsed_s AS vz
    FROM sailed_chords WHERE implied_kn > 0.5 AND NOT near_port AND NOT ends_near_port
), pairs AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b,
        greatest(a.start_s, b.start_s) AS from_s, least(a.end_s, b.end_s) - from_s AS shared_s,
        b.x + b.vx * (from_s - b.start_s) - a.x - a.vx * (from_s - a.start_s) AS px, b.vx - a.vx AS wx,
        b.y + b.vy * (from_s - b.start_s) - a.y - a.vy * (from_s - a.start_s) AS py, b.vy - a.vy AS wy,
        b.z + b.vz * (from_s - b.start_s) - a.z - a.vz * (from_s - a.start_s) AS pz, b.vz - a.vz AS wz
    FROM legs a JOIN legs b ON a.start_s <= b.end_s AND b.start_s <= a.end_s
    WHERE a.mmsi - b.mmsi < 0
), quadratics AS (
    -- After t seconds, the squared distance is a t^2 + 2 b t + c.
    SELECT *, wx * wx + wy * wy + wz * wz AS a, px * wx + py * wy + pz * wz AS b, px * px + py * py + pz * pz AS c,
        if(a = 0, 0, greatest(0, least(shared_s, -b / a))) AS t
    FROM pairs
), spells AS (
    SELECT mmsi_a, mmsi_b, sqrt(pow(px + wx * t, 2) + pow(py + wy * t, 2) + pow(pz + wz * t, 2)) AS km,
        sqrt(greatest(0, b * b - a * (c - 0.25))) AS root,
        from_s + if(a = 0, 0, greatest(0, (-b - root) / a)) AS near_from,
        from_s + if(a = 0, shared_s, least(shared_s, (-b + root) / a)) AS near_until
    FROM quadratics WHERE km <= 0.5
), marked AS (
    SELECT *, near_from > 1e-6 + max(near_until) OVER (
        PARTITION BY mmsi_a, mmsi_b ORDER BY near_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS starts
    FROM spells
), meetings AS (
    SELECT mmsi_a, mmsi_b, make_timestamp(round(min(near_from))::BIGINT * 1000000) AS ts,
        make_timestamp(round(max(near_until))::BIGINT * 1000000) AS end_ts, min(km) AS closest_km
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY near_from) AS no FROM marked)
    GROUP BY mmsi_a, mmsi_b, no
)
SELECT mmsi_a, mmsi_b, m.ts, end_ts, date_diff('second', m.ts, end_ts) AS duration_s, closest_km, lat, lon
FROM meetings m JOIN labelled_pings p ON mmsi = mmsi_a AND p.ts <= m.ts
WHERE duration_s >= 900
QUALIFY ping_no = max(ping_no) OVER (PARTITION BY mmsi_a, mmsi_b, m.ts)
