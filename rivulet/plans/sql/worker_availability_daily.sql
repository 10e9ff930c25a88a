-- Observed time of each worker and day.
WITH p AS ({{receipt_pairs}}), e AS (SELECT max(received_at) AS t_end FROM heartbeats),
s AS (SELECT worker, received_at AS a, coalesce(next_at, t_end) AS b, least(received_at + INTERVAL 10 SECOND, coalesce(next_at, t_end)) AS x FROM p, e),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, date_trunc('day', b)::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM s)
SELECT worker, CAST(day AS DATE) AS day,
       sum(greatest(epoch_us(least(x::TIMESTAMP, day + INTERVAL 1 DAY)) - epoch_us(greatest(a::TIMESTAMP, day)), 0)) / 1e6 AS active_seconds,
       sum(greatest(epoch_us(least(b::TIMESTAMP, day + INTERVAL 1 DAY)) - epoch_us(greatest(x::TIMESTAMP, day)), 0)) / 1e6 AS inactive_seconds,
       count(*) FILTER (x < b AND date_trunc('day', x)::TIMESTAMP = day) AS outages
FROM d GROUP BY ALL
