-- Every input line exactly once.
SELECT line_id, channel, received_at, line FROM socket_lines
