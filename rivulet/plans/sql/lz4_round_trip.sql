-- Every line read back unchanged.
SELECT line_id, line FROM socket_lines
