SELECT file_name, min(arrived_at) AS arrived_at, min(batch_id) AS batch_id, count(*) AS lines,
       count(*) FILTER (NOT is_json) AS malformed_lines
FROM batched GROUP BY file_name
