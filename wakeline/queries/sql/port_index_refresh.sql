-- uses: project_ports
WITH listings AS (
    SELECT *, DATE '2024-01-01' AS edition_date FROM project_ports UNION ALL BY NAME SELECT * FROM port_editions
),
compared AS (
    SELECT *, (port_name, port_lat, port_lon, harbor_size) AS listing,
        lag(listing) OVER (PARTITION BY port_id ORDER BY edition_date) AS previous
    FROM listings
)
SELECT port_id, port_name, port_lat, port_lon, harbor_size,
    (CASE harbor_size WHEN 'Large' THEN 10 WHEN 'Medium' THEN 5 WHEN 'Small' THEN 2 ELSE 1 END)::DOUBLE AS radius_km,
    min(edition_date) OVER port AS first_listed,
    edition_date AS last_listed,
    edition_date = max(edition_date) OVER () AS active,
    count(previous) FILTER (previous IS DISTINCT FROM listing) OVER port AS changes
FROM compared
WINDOW port AS (PARTITION BY port_id)
QUALIFY edition_date = max(edition_date) OVER port
