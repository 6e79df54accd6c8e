-- First copies of the lines that name a customer and a time, with the amount of purchases.
SELECT d.line_id, d.arrived_at, CustomerId, event_time, kind, is_logout, et,
       json_type(et->'Purchase') = 'ARRAY' AND json_array_length(et->'Purchase') > 0 AS bought,
       list_sum(list_transform(CASE WHEN json_type(et->'Purchase') = 'ARRAY' THEN json_extract(et, '$.Purchase[*]') END,
           lambda it: CASE WHEN regexp_full_match(it->>'Price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                            AND regexp_full_match(it->>'Quantity', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                           THEN (it->>'Price')::DECIMAL(18,6) * (it->>'Quantity')::DECIMAL(18,6) ELSE 0 END)) AS amount
FROM decoded d
WHERE coalesce(CustomerId, '') <> '' AND event_time IS NOT NULL
  AND line_id IN (SELECT arg_min(line_id, (arrived_at, file_name, line_no)) FROM log_lines GROUP BY line)
