-- uses: loitering_by_setting
SELECT * EXCLUDE (setting) FROM loitering_by_setting WHERE setting = 'tiered'
