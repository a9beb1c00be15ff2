SELECT * EXCLUDE (landed_at) FROM {{parts/first_deliveries}}
