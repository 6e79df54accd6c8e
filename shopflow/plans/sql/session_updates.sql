WITH b AS (SELECT CustomerId, batch_id, count(*) AS n, bool_or(is_logout) AS closed
           FROM batched WHERE CustomerId IS NOT NULL GROUP BY ALL),
s AS (SELECT *, coalesce(count(*) FILTER (closed) OVER (PARTITION BY CustomerId ORDER BY batch_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sid FROM b)
SELECT batch_id, CustomerId,
       (sum(n) OVER (PARTITION BY CustomerId, sid ORDER BY batch_id ROWS UNBOUNDED PRECEDING))::BIGINT AS totalEvents,
       NOT closed AS LoggedIn
FROM s
