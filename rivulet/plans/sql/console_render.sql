-- Order events rendered with the default label '$'.
SELECT '$> ' || concat_ws(',', coalesce(stream, 'null'), coalesce(CAST("user" AS VARCHAR), 'null'),
                          coalesce(product, 'null'), coalesce(CAST(amount AS VARCHAR), 'null')) AS text
FROM order_events
