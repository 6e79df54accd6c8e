SELECT ts_text AS "timestamp", CustomerId, Source, et->'AddToCart'->>'ProductId' AS ProductId,
       CASE WHEN json_type(et->'AddToCart'->'Price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN (et->'AddToCart'->>'Price')::DOUBLE END AS Price
FROM decoded
WHERE json_type(et->'AddToCart') = 'OBJECT' AND json_type(et->'AddToCart'->'ProductId') = 'VARCHAR'
