SELECT unnest(generate_series(min(received_at), max(received_at) + INTERVAL 900 SECOND, INTERVAL 900 SECOND)) AS check_at
FROM heartbeats
