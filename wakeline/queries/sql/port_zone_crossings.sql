-- uses: sailed_chords, port_radius
WITH moves AS (
    -- n is perpendicular to the plane of the move's great circle.
    SELECT mmsi, ts, lat, lon, end_ts, implied_kn, km, x, y, z, dx, dy, dz,
        y * dz - z * dy AS nx, z * dx - x * dz AS ny, x * dy - y * dx AS nz
    FROM sailed_chords WHERE km > 0
), pairs AS (
    -- p leads from the move's start to the port.
    SELECT *, 2 * 6371.0088 * sin(radius_km / 2 / 6371.0088) AS reach,
        6371.0088 * cos(radians(port_lat)) * cos(radians(port_lon)) - x AS px,
        6371.0088 * cos(radians(port_lat)) * sin(radians(port_lon)) - y AS py,
        6371.0088 * sin(radians(port_lat)) - z AS pz
    FROM moves JOIN port_radius ON port_lat BETWEEN lat - (km + 10) / 111 AND lat + (km + 10) / 111
    WHERE locatable
)
SELECT mmsi, ts, lat, lon, end_ts, implied_kn, port_id, port_name, radius_km,
    6371.0088 * asin(least(1, abs(px * nx + py * ny + pz * nz) / sqrt(nx * nx + ny * ny + nz * nz) / 6371.0088))
        AS closest_km
FROM pairs
WHERE closest_km <= radius_km
    AND sqrt(px * px + py * py + pz * pz) > reach
    AND sqrt(pow(px - dx, 2) + pow(py - dy, 2) + pow(pz - dz, 2)) > reach
    AND (y * pz - z * py) * nx + (z * px - x * pz) * ny + (x * py - y * px) * nz > 0
    AND ((y + py) * (dz - pz) - (z + pz) * (dy - py)) * nx + ((z + pz) * (dx - px) - (x + px) * (dz - pz)) * ny
        + ((x + px) * (dy - py) - (y + py) * (dx - px)) * nz > 0
