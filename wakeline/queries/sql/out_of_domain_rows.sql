-- uses: project_ports
SELECT * FROM project_ports WHERE coalesce(harbor_size, '') NOT IN ('Very Small', 'Small', 'Medium', 'Large')
