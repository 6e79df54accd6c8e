WITH c AS (
  SELECT CustomerId, event_time, et->'AddToCart'->>'ProductId' AS pid,
         CASE WHEN json_type(et->'AddToCart'->'Price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN (et->'AddToCart'->>'Price')::DOUBLE END AS price
  FROM decoded
  WHERE json_type(et->'AddToCart') = 'OBJECT' AND json_type(et->'AddToCart'->'ProductId') = 'VARCHAR'
    AND CustomerId IS NOT NULL)
SELECT CustomerId, sum(coalesce(price::DECIMAL(38,2), 0))::DOUBLE AS totalPrice, count(*) AS totalItems,
       list({'ProductId': pid, 'Price': price}
            ORDER BY event_time DESC NULLS LAST, pid DESC NULLS LAST, price DESC NULLS LAST) AS ProductList
FROM c GROUP BY CustomerId
