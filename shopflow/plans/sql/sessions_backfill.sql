WITH e AS (SELECT CustomerId, event_time AS ts, is_logout AS lo FROM decoded
           WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT *, row_number() OVER w AS nth, (lag(ts) OVER w IS NULL OR lag(lo) OVER w
                 OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000)::INT AS opens
      FROM e WINDOW w AS (PARTITION BY CustomerId ORDER BY ts, lo)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY CustomerId ORDER BY nth
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT CustomerId, sid::BIGINT AS session_index, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS totalEvents, arg_max(lo, (ts, lo)) AS LoggedOut
FROM s GROUP BY CustomerId, sid
