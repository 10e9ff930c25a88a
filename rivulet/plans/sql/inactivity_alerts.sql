-- One alert per silence longer than 10 seconds, up to the table's last receipt.
WITH p AS ({{receipt_pairs}}), e AS (SELECT max(received_at) AS t_end FROM heartbeats)
SELECT worker, received_at AS silent_from, received_at + INTERVAL 10 SECOND AS alert_at, next_at AS resumed_at
FROM p, e
WHERE (epoch_us(coalesce(next_at, t_end)) - epoch_us(received_at)) / 1e6 > 10
