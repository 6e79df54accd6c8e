WITH seen AS (SELECT CustomerId, event_time, unnest([et->'ProductView', et->'AddToCart']) AS p FROM usable),
shown AS (SELECT CustomerId, p->>'ProductId' AS ProductId, event_time AS shown_at, min((p->>'Price')::DECIMAL(24,6)) AS price
          FROM seen WHERE p->>'ProductId' IS NOT NULL AND regexp_full_match(p->>'Price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') GROUP BY ALL),
items AS (SELECT line_id, CustomerId, event_time, unnest(json_extract(et, '$.Purchase[*]')) AS p,
                 generate_subscripts(json_extract(et, '$.Purchase[*]'), 1)::INT AS item
          FROM usable WHERE json_type(et->'Purchase') = 'ARRAY'),
priced AS (SELECT line_id, item, CustomerId, p->>'ProductId' AS ProductId, event_time, (p->>'Price')::DECIMAL(24,6) AS charged
           FROM items WHERE p->>'ProductId' IS NOT NULL AND regexp_full_match(p->>'Price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT line_id, item, i.CustomerId, i.ProductId, charged::DOUBLE AS charged, price::DOUBLE AS shown, shown_at,
       CASE WHEN price IS NOT NULL THEN greatest(charged - price, 0)::DOUBLE END AS overcharge
FROM priced i ASOF LEFT JOIN shown s
  ON i.CustomerId = s.CustomerId AND i.ProductId = s.ProductId AND i.event_time >= s.shown_at
