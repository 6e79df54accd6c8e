WITH single AS (
  SELECT CASE kind WHEN 'ProductView' THEN et->'ProductView'->>'ProductId'
                   WHEN 'AddToCart' THEN et->'AddToCart'->>'ProductId' END AS ProductId,
         (kind = 'ProductView')::BIGINT AS views, (kind = 'AddToCart')::BIGINT AS adds,
         0::BIGINT AS purchase_lines, 0::BIGINT AS quantity
  FROM decoded WHERE kind IN ('ProductView', 'AddToCart')),
bought AS (
  SELECT it->>'ProductId' AS ProductId, 0::BIGINT, 0::BIGINT, 1::BIGINT,
         CASE WHEN regexp_full_match(it->>'Quantity', '[+-]?[0-9]+') THEN (it->>'Quantity')::BIGINT ELSE 0 END
  FROM (SELECT unnest(json_extract(et, '$.Purchase[*]')) AS it FROM decoded
        WHERE json_type(et->'Purchase') = 'ARRAY'))
SELECT ProductId, sum(views)::BIGINT AS views, sum(adds)::BIGINT AS adds,
       sum(purchase_lines)::BIGINT AS purchase_lines, sum(quantity)::BIGINT AS quantity
FROM (SELECT * FROM single UNION ALL SELECT * FROM bought) WHERE ProductId IS NOT NULL GROUP BY ProductId
