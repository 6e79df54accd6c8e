WITH loads AS (SELECT arrived_at::DATE AS load_day, event_time::DATE AS day, count(*) AS n, sum(amount) AS revenue
               FROM usable WHERE bought GROUP BY ALL)
SELECT load_day, day, n AS added_purchases, revenue::DOUBLE AS added_revenue,
       (SELECT sum(n) FROM loads e WHERE e.day = l.day AND e.load_day <= l.load_day)::BIGINT AS purchases,
       (SELECT sum(revenue) FROM loads e WHERE e.day = l.day AND e.load_day <= l.load_day)::DOUBLE AS revenue
FROM loads l
