WITH ${listed_headers}
SELECT * EXCLUDE (landed_at) FROM listed_headers
