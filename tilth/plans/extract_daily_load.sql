SELECT * EXCLUDE (response_id, year, position) FROM $unpacked_daily
