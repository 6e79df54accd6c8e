WITH baskets AS (
  SELECT line_id, list_distinct(list_filter([x->>'ProductId' FOR x IN json_extract(et, '$.Purchase[*]')], lambda p: p IS NOT NULL)) AS b
  FROM decoded WHERE json_type(et->'Purchase') = 'ARRAY'),
items AS (SELECT line_id, unnest(b) AS p FROM baskets)
SELECT a.p AS product_a, c.p AS product_b, count(*) AS baskets
FROM items a JOIN items c ON a.line_id = c.line_id AND a.p < c.p
GROUP BY ALL
