-- One row per log line with its decoded envelope, kind, logout flag and event time.
SELECT line_id, file_name, arrived_at, line_no, line, ok AS is_json,
       CASE WHEN ok THEN j->>'timestamp' END AS ts_text,
       CASE WHEN ok THEN j->>'CustomerId' END AS CustomerId,
       CASE WHEN ok THEN j->>'Source' END AS Source,
       CASE WHEN ok AND json_type(j->'EventType') = 'OBJECT' THEN j->'EventType' END AS et,
       CASE WHEN ok AND json_type(j->'EventType') = 'OBJECT' AND len(json_keys(j->'EventType')) = 1
            THEN json_keys(j->'EventType')[1] END AS kind,
       coalesce(ok AND j->>'Source' = 'LoggedOut', false) AS is_logout,
       CASE WHEN ok AND regexp_full_match(j->>'timestamp', '(\d{1,2}):(\d{1,2}):(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?')
             AND try_strptime(printf('%s-%s-%s', regexp_extract(j->>'timestamp', '^\d+:\d+:(\d+)', 1),
                                     regexp_extract(j->>'timestamp', '^\d+:(\d+)', 1),
                                     regexp_extract(j->>'timestamp', '^(\d+)', 1)), '%Y-%m-%d') IS NOT NULL
             AND regexp_extract(j->>'timestamp', ' (\d+)', 1)::INT <= 23
             AND regexp_extract(j->>'timestamp', ' \d+:(\d+)', 1)::INT <= 59
             AND regexp_extract(j->>'timestamp', ' \d+:\d+:(\d+)', 1)::INT <= 59
            THEN make_timestamp(regexp_extract(j->>'timestamp', '^\d+:\d+:(\d+)', 1)::INT,
                                regexp_extract(j->>'timestamp', '^\d+:(\d+)', 1)::INT,
                                regexp_extract(j->>'timestamp', '^(\d+)', 1)::INT,
                                regexp_extract(j->>'timestamp', ' (\d+)', 1)::INT,
                                regexp_extract(j->>'timestamp', ' \d+:(\d+)', 1)::INT,
                                regexp_extract(j->>'timestamp', ' \d+:\d+:(\d+)', 1)::INT)
                 + to_microseconds(coalesce(rpad(regexp_extract(j->>'timestamp', '\.(\d+)$', 1), 6, '0'), '0')::BIGINT)
       END AS event_time
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS j,
             coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END::JSON) = 'OBJECT', false) AS ok
      FROM log_lines)
