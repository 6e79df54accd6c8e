WITH f AS (SELECT *, row_number() OVER w AS nth, (lag(event_time) OVER w IS NULL OR lag(is_logout) OVER w
                  OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000)::INT AS opens
           FROM usable WINDOW w AS (PARTITION BY CustomerId ORDER BY event_time, is_logout, coalesce(bought, false) DESC)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY CustomerId ORDER BY nth ROWS UNBOUNDED PRECEDING) AS sid FROM f),
sessions AS (SELECT min(event_time)::DATE AS day, bool_or(coalesce(bought, false)) AS buys FROM s GROUP BY CustomerId, sid),
firsts AS (SELECT min(event_time)::DATE AS day FROM usable GROUP BY CustomerId)
SELECT day, count(*) AS events, count(DISTINCT CustomerId) AS customers,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_customers,
       (SELECT count(*) FROM sessions s WHERE s.day = d.day) AS sessions,
       (SELECT count(*) FROM sessions s WHERE s.day = d.day AND buys) AS buying_sessions,
       count(*) FILTER (bought) AS purchases, coalesce(sum(amount) FILTER (bought), 0)::DOUBLE AS revenue
FROM (SELECT *, event_time::DATE AS day FROM usable) d GROUP BY day
