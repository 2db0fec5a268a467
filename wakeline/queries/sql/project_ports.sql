SELECT port_id, port_name, port_lat, port_lon, harbor_size FROM ports
