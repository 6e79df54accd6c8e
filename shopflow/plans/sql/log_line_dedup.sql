SELECT arg_min(line_id, (arrived_at, file_name, line_no)) AS line_id,
       arg_min(file_name, (arrived_at, file_name, line_no)) AS file_name,
       min(arrived_at) AS arrived_at, line
FROM log_lines GROUP BY line
