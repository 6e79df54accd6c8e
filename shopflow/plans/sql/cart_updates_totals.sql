WITH c AS (
  SELECT CustomerId, batch_id,
         CASE WHEN json_type(et->'AddToCart'->'Price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN (et->'AddToCart'->>'Price')::DOUBLE END AS price
  FROM batched
  WHERE json_type(et->'AddToCart') = 'OBJECT' AND json_type(et->'AddToCart'->'ProductId') = 'VARCHAR'
    AND CustomerId IS NOT NULL),
b AS (SELECT CustomerId, batch_id, count(*) AS n, sum(coalesce(price::DECIMAL(38,2), 0)) AS cents
      FROM c GROUP BY ALL)
SELECT batch_id, CustomerId,
       (sum(cents) OVER w)::DOUBLE AS totalPrice, (sum(n) OVER w)::BIGINT AS totalItems
FROM b WINDOW w AS (PARTITION BY CustomerId ORDER BY batch_id ROWS UNBOUNDED PRECEDING)
