SELECT worker, received_at,
       lead(received_at) OVER (PARTITION BY worker ORDER BY received_at) AS next_at
FROM (SELECT DISTINCT worker, received_at FROM heartbeats)
