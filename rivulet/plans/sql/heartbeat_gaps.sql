-- Per-worker heartbeat rhythm under a 10 second timeout.
WITH p AS ({{receipt_pairs}})
SELECT worker, count(*) AS beats, min(received_at) AS first_seen, max(received_at) AS last_seen,
       max(epoch_us(next_at) - epoch_us(received_at)) / 1e6 AS longest_gap_seconds,
       count(*) FILTER (WHERE (epoch_us(next_at) - epoch_us(received_at)) / 1e6 > 10) AS silences
FROM p GROUP BY worker
