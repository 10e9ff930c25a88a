-- Known workers split into active and inactive (10 second timeout) every 15 minutes.
WITH p AS ({{receipt_pairs}}), c AS ({{check_grid}}),
last AS (
  SELECT c.check_at, p.worker, p.received_at
  FROM c JOIN p ON c.check_at >= p.received_at AND (p.next_at IS NULL OR c.check_at < p.next_at)
)
SELECT c.check_at,
       count(l.worker) FILTER (WHERE (epoch_us(c.check_at) - epoch_us(l.received_at)) / 1e6 <= 10) AS active,
       count(l.worker) FILTER (WHERE (epoch_us(c.check_at) - epoch_us(l.received_at)) / 1e6 > 10) AS inactive
FROM c LEFT JOIN last l ON c.check_at = l.check_at
GROUP BY c.check_at
