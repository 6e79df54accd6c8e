SELECT line_id, event_time FROM decoded
