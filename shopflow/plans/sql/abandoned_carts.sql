WITH known AS (SELECT * FROM decoded WHERE CustomerId <> '' AND event_time IS NOT NULL),
adds AS (SELECT CustomerId, event_time, et->'AddToCart'->>'ProductId' AS pid,
                CASE WHEN json_type(et->'AddToCart'->'Price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     THEN (et->'AddToCart'->>'Price')::DECIMAL(24,6) END AS price
         FROM known WHERE json_type(et->'AddToCart'->'ProductId') = 'VARCHAR'),
latest AS (SELECT CustomerId, pid, max(event_time) AS t FROM adds GROUP BY ALL),
gone AS (SELECT CustomerId, event_time, et->'RemoveFromCart'->>'ProductId' AS pid FROM known
         UNION ALL
         SELECT CustomerId, event_time, unnest(json_extract_string(et, '$.Purchase[*].ProductId')) FROM known),
abandoned AS (SELECT l.*, (SELECT max(price) FROM adds a WHERE a.CustomerId = l.CustomerId AND a.pid = l.pid AND a.event_time = l.t) AS price
              FROM latest l WHERE NOT EXISTS (
                  SELECT 1 FROM gone g WHERE g.CustomerId = l.CustomerId AND g.pid = l.pid AND g.event_time >= l.t))
SELECT CustomerId, list(pid ORDER BY pid) AS products, coalesce(sum(price), 0)::DOUBLE AS value, max(t) AS last_added
FROM abandoned GROUP BY CustomerId
