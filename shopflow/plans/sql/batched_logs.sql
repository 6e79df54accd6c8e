-- Decoded lines tagged with the micro-batch of their arrival time.
SELECT d.*, b.batch_id FROM decoded d
JOIN (SELECT arrived_at, (row_number() OVER (ORDER BY arrived_at) - 1)::BIGINT AS batch_id
      FROM (SELECT DISTINCT arrived_at FROM log_lines)) b USING (arrived_at)
