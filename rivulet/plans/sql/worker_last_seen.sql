-- Latest receipt per worker, also as UTC text.
SELECT worker, max(received_at) AS last_seen,
       strftime(max(received_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS last_seen_text
FROM heartbeats GROUP BY worker
