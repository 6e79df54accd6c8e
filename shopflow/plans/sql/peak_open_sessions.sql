WITH f AS (SELECT *, row_number() OVER w AS nth, (lag(event_time) OVER w IS NULL OR lag(is_logout) OVER w
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000)::INT AS opens
           FROM usable WINDOW w AS (PARTITION BY CustomerId ORDER BY event_time, is_logout)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY CustomerId ORDER BY nth ROWS UNBOUNDED PRECEDING) AS sid FROM f),
sessions AS (SELECT min(event_time) AS a, max(event_time) AS b FROM s GROUP BY CustomerId, sid),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS h FROM sessions),
instants AS (SELECT DISTINCT date_trunc('hour', a) AS h, a AS t FROM sessions
             UNION SELECT h, h FROM hours),
counts AS (SELECT h, t, (SELECT count(*) FROM sessions WHERE a <= t AND b >= t) AS n FROM instants)
SELECT {'start': h, 'end': h + INTERVAL 1 HOUR} AS "window", max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at
FROM counts GROUP BY h
