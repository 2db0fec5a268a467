-- uses: project_ports
SELECT * FROM project_ports WHERE coalesce(harbor_size, '') = ''
