-- Workers silent for more than 10 seconds at check instants every 15 minutes.
WITH p AS ({{receipt_pairs}}), c AS ({{check_grid}})
SELECT c.check_at, p.worker, p.received_at AS last_seen,
       (epoch_us(c.check_at) - epoch_us(p.received_at)) / 1e6 AS silent_seconds
FROM c JOIN p ON c.check_at >= p.received_at AND (p.next_at IS NULL OR c.check_at < p.next_at)
WHERE (epoch_us(c.check_at) - epoch_us(p.received_at)) / 1e6 > 10
